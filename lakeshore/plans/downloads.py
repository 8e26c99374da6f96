"""Package-download analytics and the download table's storage layouts.

The download records are the largest input (one row per file download) and
one project may hold a large share of them.  Every report here is a filter
plus a grouped count: the filters and nested-column reads reach the Parquet
scan, and the count is combined map-side, so a hot project never
concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.operators.relational import count_by_time, min_max, top_k
from lakeshore.operators.tables import delete_where
from lakeshore.session import configure, read_table, run_database, run_folder, staged
from lakeshore.sinks.files import avro_schema, avro_sink
from lakeshore.sources.files import avro_scan
from lakeshore.sources.jdbc import jdbc_sink

SHOWN = ["timestamp", "country_code", "project", "url"]

# ------------------------------------------------------------------ reports


def downloads_min_max_time(records: DataFrame) -> DataFrame:
    """Earliest and latest download time."""
    return min_max(records, "timestamp")


def downloads_count_by_time(records: DataFrame, unit: str = "day") -> DataFrame:
    """Rows per UTC period, ordered by period start."""
    return count_by_time(records, "timestamp", unit)


def downloads_first_rows(records: DataFrame, project: str = "certkit", country: str = "DE",
                         n: int = 10) -> DataFrame:
    """The ``n`` earliest downloads of one project from one country, ranked."""
    rows = records.filter((F.col("project") == project) & (F.col("country_code") == country))
    ranked = top_k(rows.select(*SHOWN), ["timestamp", "url"], n, rank="rank")
    return ranked.select(F.col("rank").cast("int"), "timestamp", "url", "country_code", "project")


BY_COUNTRY_KEYS = ["country_code", "project", "python_version"]
BY_OS_KEYS = ["os_name", "os_version"]


def download_fields(records: DataFrame) -> DataFrame:
    """The five fields the per-country and per-system counts read, flattened."""
    return records.select(
        "country_code", "project",
        F.col("details.python").alias("python_version"),
        F.col("details.system.name").alias("os_name"),
        F.col("details.rustc_version").alias("os_version"))


def _python_rows(fields: DataFrame, prefix: str) -> Column:
    return F.col("python_version").startswith(prefix)


def _system_rows(fields: DataFrame, os_name: str) -> Column:
    return (F.col("os_name") == os_name) & F.col("os_version").isNotNull()


def _count_keyed(rows: DataFrame, keys: list[str], alias: str) -> tuple[DataFrame, DataFrame]:
    """Grouped counts of rows with complete keys, and the rows with a null key."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    counts = rows.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias(alias))
    return counts, rows.filter(~complete)


def by_country_from_fields(fields: DataFrame, prefix: str = "3.10") -> tuple[DataFrame, DataFrame]:
    rows = fields.filter(_python_rows(fields, prefix)).select(*BY_COUNTRY_KEYS)
    return _count_keyed(rows, BY_COUNTRY_KEYS, "no_of_downloads")


def by_os_from_fields(fields: DataFrame, os_name: str = "Windows") -> DataFrame:
    rows = fields.filter(_system_rows(fields, os_name)).select(*BY_OS_KEYS)
    return _count_keyed(rows, BY_OS_KEYS, "no_f_downloads")[0]


def downloads_by_country(records: DataFrame, prefix: str = "3.10") -> tuple[DataFrame, DataFrame]:
    """Downloads per country, project and Python version starting with ``prefix``.

    The prefix test is exact and case-sensitive ('3.100' qualifies, '3.1'
    does not).  Returns (counts, qualifying rows with a null key).
    """
    return by_country_from_fields(download_fields(records), prefix)


def downloads_by_os(records: DataFrame, os_name: str = "Windows") -> DataFrame:
    """Downloads per system name and compiler version, for one exact system
    name and records that carry a compiler version (``os_version`` holds
    the compiler version)."""
    return by_os_from_fields(download_fields(records), os_name)


BY_COUNTRY_AVRO = avro_schema("agg_downloads", {
    "country_code": "string", "project": "string", "python_version": "string",
    "no_of_downloads": "int"})
BY_OS_COLUMN_TYPES = "os_name VARCHAR(20), os_version VARCHAR(20), no_f_downloads INT"


def downloads_etl(records: DataFrame, avro_path: str, rejects_path: str, jdbc_url: str,
                  jdbc_table: str, prefix: str = "3.10", os_name: str = "Windows") -> DataFrame:
    """One read of the records feeding two branches and their sinks.

    Only the rows either branch can use, and only the five fields they
    read, are staged in the shared folder for the two writes, so the source
    is scanned once.  The by-country counts go to Avro files, rows
    with a null key to ``rejects_path``, and the by-OS counts are appended
    to a remote table.  Returns the by-country rows as written.
    """
    fields = download_fields(records)
    with staged(fields.filter(_python_rows(fields, prefix) | _system_rows(fields, os_name)), "download_fields") as shared:
        by_country, rejects = by_country_from_fields(shared, prefix)
        avro_sink(by_country, avro_path, BY_COUNTRY_AVRO)
        rejects.write.mode("errorifexists").parquet(rejects_path)
        jdbc_sink(by_os_from_fields(shared, os_name), jdbc_url, jdbc_table, BY_OS_COLUMN_TYPES)
    return avro_scan(records.sparkSession, avro_path)


def write_by_country(records: DataFrame, avro_path: str, rejects_path: str, prefix: str = "3.10") -> DataFrame:
    """Per-country counts written as Avro records ``agg_downloads``; qualifying
    rows with a null key go to ``rejects_path``.  Returns the rows written."""
    counts, rejects = downloads_by_country(records, prefix)
    avro_sink(counts, avro_path, BY_COUNTRY_AVRO)
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return avro_scan(records.sparkSession, avro_path)


def append_by_os(records: DataFrame, jdbc_url: str, jdbc_table: str, os_name: str = "Windows") -> DataFrame:
    """Per-system counts appended to a remote table created if absent.
    Returns the rows appended."""
    counts = downloads_by_os(records, os_name)
    jdbc_sink(counts, jdbc_url, jdbc_table, BY_OS_COLUMN_TYPES)
    return counts


# ------------------------------------------------------------- table layouts


def reload_day(records: DataFrame, table: str, day: dt.date) -> DataFrame:
    """Make one day's load repeatable: drop the stored day, then append it again.

    The table is partitioned by ``day``, so the delete is a partition drop
    (no data rewritten) and rows whose day is null are never touched.
    """
    spark = records.sparkSession
    delete_where(spark, table, F.col("day") == F.lit(day), partition={"day": day})
    todays = records.filter(F.to_date("timestamp") == F.lit(day)).withColumn("day", F.to_date("timestamp"))
    todays.select(*spark.table(table).columns).write.insertInto(table, overwrite=False)
    return spark.table(table)


def rows_per_day(table: DataFrame, column: str = "day") -> DataFrame:
    return table.groupBy(F.col(column).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))


# ------------------------------------------------------------------ runners


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(configure(spark), root, "download_records")


def run_downloads_min_max_time(spark: SparkSession, root: str) -> DataFrame:
    return downloads_min_max_time(_records(spark, root)).select(
        F.col("min_timestamp"), F.col("max_timestamp"))


def run_downloads_count_by_time(spark: SparkSession, root: str) -> DataFrame:
    return downloads_count_by_time(_records(spark, root), "day")


def run_downloads_first_rows(spark: SparkSession, root: str) -> DataFrame:
    return downloads_first_rows(_records(spark, root))


def run_downloads_by_country(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "downloads_by_country")
    return write_by_country(_records(spark, root), f"{out}/avro", f"{out}/rejects")


def run_downloads_by_os(spark: SparkSession, root: str) -> DataFrame:
    return downloads_by_os(_records(spark, root))


def run_downloads_partition_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store the downloads partitioned by UTC month and read them back with the month."""
    db = run_database(spark, "downloads")
    table = layout.partition_by_time(_records(spark, root), "timestamp", "month", f"{db}.downloads_by_month")
    return table.select(*SHOWN, "bucket")


def _day_table(spark: SparkSession, root: str) -> str:
    db = run_database(spark, "downloads")
    name = f"{db}.downloads_by_day"
    layout.partition_and_cluster(_records(spark, root), "timestamp", ["country_code"], name)
    return name


def run_downloads_partition_day_cluster_country(spark: SparkSession, root: str) -> DataFrame:
    """Store the downloads by UTC day, sorted by country within each day, and read them back."""
    return spark.table(_day_table(spark, root)).select(*SHOWN, "day")


def run_downloads_cluster_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the downloads clustered by project and country, and read them back."""
    db = run_database(spark, "downloads")
    table = layout.cluster_by(_records(spark, root), ["project", "country_code"], f"{db}.downloads_clustered")
    return table.select(*SHOWN)


PRUNE_LOWER = dt.datetime(2024, 2, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
PRUNE_UPPER = dt.datetime(2024, 2, 20, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def run_downloads_pruned_scan(spark: SparkSession, root: str) -> DataFrame:
    """Downloads between 2024-02-10 and 2024-02-20 read from the month-partitioned table."""
    db = run_database(spark, "downloads")
    name = f"{db}.downloads_by_month"
    layout.partition_by_time(_records(spark, root), "timestamp", "month", name)
    return layout.pruned_scan(spark, name, PRUNE_LOWER, PRUNE_UPPER).select(*SHOWN)


EXPIRY_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def run_downloads_expire_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Drop day partitions older than 30 days at 2024-04-01 and report what remains."""
    name = _day_table(spark, root)
    layout.expire_partitions(spark, name, EXPIRY_AS_OF, days=30)
    return rows_per_day(spark.table(name))


def run_downloads_require_partition_filter(spark: SparkSession, root: str) -> DataFrame:
    """Downloads of 2024-03-01 read from a day-partitioned table that requires a partition bound."""
    name = _day_table(spark, root)
    layout.require_partition_filter(spark, name)
    day = dt.date(2024, 3, 1)
    return layout.scan_partitioned(spark, name, day, day, on="day").select(
        "timestamp", "country_code", "project")


def run_downloads_table_options(spark: SparkSession, root: str) -> DataFrame:
    """Set and change the day-partitioned table's options and report them."""
    name = _day_table(spark, root)
    layout.set_table_options(spark, name, {
        layout.DESCRIPTION: "Package downloads by day",
        layout.EXPIRATION_DAYS: 30,
        layout.REQUIRE_FILTER: True,
    })
    layout.set_table_options(spark, name, {layout.EXPIRATION_DAYS: 60})
    return layout.table_options(spark, name, [layout.DESCRIPTION, layout.EXPIRATION_DAYS,
                                              layout.REQUIRE_FILTER])


RELOAD_DAY = dt.date(2024, 2, 29)


def run_downloads_delete_day(spark: SparkSession, root: str) -> DataFrame:
    """Reload 2024-02-29 into the day-partitioned downloads table and report rows per day."""
    name = _day_table(spark, root)
    reload_day(_records(spark, root), name, RELOAD_DAY)
    return rows_per_day(spark.table(name))


def run_downloads_etl_from_avro(spark: SparkSession, avro_records: str, jdbc_url: str) -> DataFrame:
    """The whole downloads job over Avro record files at ``avro_records``."""
    configure(spark)
    out = run_folder(spark, "downloads_etl")
    return downloads_etl(avro_scan(spark, avro_records), f"{out}/by_country", f"{out}/rejects",
                         jdbc_url, "downloads_by_os")


# ------------------------------------------- equivalent SQL (DuckDB dialect)
# Each states the same result over the raw ``download_records`` table.

MIN_MAX_TIME_SQL = """
SELECT min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp FROM download_records"""

COUNT_BY_DAY_SQL = """
SELECT date_trunc('day', "timestamp") AS bucket, count(*) AS row_count
FROM download_records GROUP BY 1 ORDER BY 1"""

FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", url) AS INTEGER) AS rank,
       "timestamp", url, country_code, project
FROM download_records WHERE project = 'certkit' AND country_code = 'DE'
ORDER BY "timestamp", url LIMIT 10"""

BY_COUNTRY_SQL = """
SELECT country_code, project, details.python AS python_version, CAST(count(*) AS INTEGER) AS no_of_downloads
FROM download_records
WHERE starts_with(details.python, '3.10') AND country_code IS NOT NULL
GROUP BY 1, 2, 3"""

BY_OS_SQL = """
SELECT details.system.name AS os_name, details.rustc_version AS os_version,
       CAST(count(*) AS INTEGER) AS no_f_downloads
FROM download_records
WHERE details.system.name = 'Windows' AND details.rustc_version IS NOT NULL
GROUP BY 1, 2"""

PARTITION_BY_MONTH_SQL = """
SELECT "timestamp", country_code, project, url, date_trunc('month', "timestamp") AS bucket
FROM download_records"""

CLUSTER_BY_PROJECT_SQL = """
SELECT "timestamp", country_code, project, url FROM download_records"""

PARTITION_DAY_SQL = """
SELECT "timestamp", country_code, project, url, CAST("timestamp" AS DATE) AS day
FROM download_records"""

PRUNED_SCAN_SQL = """
SELECT "timestamp", country_code, project, url FROM download_records
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-02-10 00:00:00+00' AND TIMESTAMPTZ '2024-02-20 23:59:59.999999+00'"""

EXPIRE_PARTITIONS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS row_count FROM download_records
WHERE CAST("timestamp" AS DATE) + INTERVAL 30 DAY > TIMESTAMP '2024-04-01 00:00:00'
GROUP BY 1"""

REQUIRE_FILTER_SQL = """
SELECT "timestamp", country_code, project FROM download_records
WHERE CAST("timestamp" AS DATE) = DATE '2024-03-01'"""

DELETE_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS row_count FROM download_records GROUP BY 1"""

TABLE_OPTIONS_SQL = """
SELECT * FROM (VALUES ('description', 'Package downloads by day'),
                      ('partition_expiration_days', '60'),
                      ('require_partition_filter', 'true')) t(option_name, option_value)"""

INGEST_HOUR_SQL = """
SELECT "timestamp", project,
       CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 2 HOUR AS ingest_hour
FROM download_records"""


def downloads_by_system_family(records: DataFrame) -> DataFrame:
    """Downloads per case-folded system name and Python minor version.

    'Windows', 'windows' and 'WINDOWS' fold together; '3.10.12' and '3.10'
    give '3.10', '2.7.18' gives '2.7'.  A missing system name or Python
    version is its own group (null).
    """
    minor = F.regexp_extract(F.col("details.python"), r"^(\d+\.\d+)", 1)
    return (records.select(F.lower("details.system.name").alias("system_family"),
                           F.when(minor != "", minor).alias("python_minor"))
            .groupBy("system_family", "python_minor")
            .agg(F.count(F.lit(1)).alias("downloads")))


def run_downloads_by_system_family(spark: SparkSession, root: str) -> DataFrame:
    return downloads_by_system_family(_records(spark, root))


BY_SYSTEM_FAMILY_SQL = """
SELECT lower(details.system.name) AS system_family,
       nullif(regexp_extract(details.python, '^(\\d+\\.\\d+)', 1), '') AS python_minor,
       count(*) AS downloads
FROM download_records GROUP BY 1, 2"""


# ----------------------------------------------------- countries and months


def downloads_by_country_month(spark: SparkSession, table: str, first: dt.date | None = None,
                               last: dt.date | None = None) -> DataFrame:
    """Downloads per UTC month and country from a month-partitioned table.

    With ``first`` or ``last`` (any day of a month, both months included) only
    the partitions of those months are read.
    """
    start = first and dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
    end = last and dt.datetime(last.year, last.month, 1, tzinfo=dt.timezone.utc)
    stored = layout.scan_partitioned(spark, table, start, end, on="bucket")
    return stored.groupBy(F.to_date("bucket").alias("month"), "country_code").agg(F.count("*").alias("downloads"))


def run_downloads_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Store the downloads by UTC month and count them per month and country."""
    name = f"{run_database(spark, 'downloads')}.downloads_by_month"
    layout.partition_by_time(_records(spark, root), "timestamp", "month", name)
    return downloads_by_country_month(spark, name)


BY_COUNTRY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timestamp AT TIME ZONE 'UTC') AS DATE) AS month, country_code, count(*) AS downloads
FROM download_records GROUP BY 1, 2"""


def version_key(version: Column) -> Column:
    """Orders versions made of numbers and dots: group by group as whole numbers of any length, a missing group being 0."""
    groups = F.split(F.regexp_replace(version, r"(\.0+)+$", ""), r"\.")
    return F.transform(groups, lambda x: F.struct(F.length(F.ltrim(x, F.lit("0"))).alias("digits"), F.ltrim(x, F.lit("0")).alias("number")))


def outdated_release_downloads(records: DataFrame) -> DataFrame:
    """Downloads per project and week, and how many took a release older than the newest one seen by then.

    Versions other than numbers joined by dots are left out.  Downloads are
    counted per version first, so a very popular project is a few rows.
    """
    version = F.col("file.version")
    counts = (records.where(version.rlike(r"^[0-9]+(\.[0-9]+)*$"))
              .groupBy("project", F.to_date(F.date_trunc("week", "timestamp")).alias("week"), version.alias("version"))
              .agg(F.count("*").alias("n")).withColumn("key", version_key(F.col("version"))))
    # Of equal versions written differently, the text that sorts first ranks highest.
    rank = F.dense_rank().over(Window.partitionBy("project").orderBy("key", F.desc("version")))
    so_far = Window.partitionBy("project").orderBy("week").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.struct("rank", "version", "key")).over(so_far)
    return (counts.withColumn("rank", rank).withColumn("newest", newest).groupBy("project", "week", F.col("newest.version").alias("newest_version"))
            .agg(F.sum("n").alias("downloads"), F.sum(F.when(F.col("key") < F.col("newest.key"), F.col("n")).otherwise(0)).alias("outdated_downloads")))


def run_outdated_release_downloads(spark: SparkSession, root: str) -> DataFrame:
    """How many downloads of each project still take an outdated release, week by week."""
    return outdated_release_downloads(read_table(configure(spark), root, "download_records"))


OUTDATED_RELEASES_SQL = """
WITH r AS (
  SELECT project, CAST(date_trunc('week', timestamp AT TIME ZONE 'UTC') AS DATE) AS week, file.version AS version, count(*) AS n
  FROM download_records WHERE regexp_full_match(file.version, '[0-9]+(\\.[0-9]+)*') GROUP BY 1, 2, 3),
k AS (SELECT *, list_transform(string_split(regexp_replace(version, '(\\.0+)+$', ''), '.'), lambda x: CAST(x AS HUGEINT)) AS key FROM r),
w AS (SELECT a.project, a.week, max(b.key) AS newest FROM (SELECT DISTINCT project, week FROM k) a
      JOIN k b ON a.project IS NOT DISTINCT FROM b.project AND b.week <= a.week GROUP BY 1, 2)
SELECT w.project, w.week, (SELECT min(version) FROM k b WHERE b.project IS NOT DISTINCT FROM w.project AND b.week <= w.week AND b.key = w.newest) AS newest_version,
       CAST(sum(n) AS BIGINT) AS downloads, CAST(coalesce(sum(n) FILTER (key < newest), 0) AS BIGINT) AS outdated_downloads
FROM w JOIN k ON w.project IS NOT DISTINCT FROM k.project AND w.week = k.week GROUP BY w.project, w.week, w.newest"""
