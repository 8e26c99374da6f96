"""Row counts of tables per run, kept beside those of earlier runs, how much each table grew, and growth out of the ordinary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.tables import create_table
from lakeshore.session import configure, is_scratch, read_table, run_database, run_folder, setting, staged
from lakeshore.sources import catalog

SNAPSHOT_DDL = "table_name STRING, record_count BIGINT, stats_collect_date DATE"


def record_counts(spark: SparkSession, tables: Mapping[str, DataFrame], run_date: dt.date, store: str) -> None:
    """Store the row count of every table under the run's date, replacing an earlier run of that date.

    The counts are computed and staged before anything stored is replaced;
    the snapshots of other dates stay.
    """
    create_table(spark, store, SNAPSHOT_DDL, mode="if_absent", partitioned_by=["stats_collect_date"])
    counts = reduce(DataFrame.union, [rows.agg(F.count("*").alias("record_count")).select(F.lit(name).alias("table_name"), "record_count")
                                      for name, rows in tables.items()])
    with (staged(counts.withColumn("stats_collect_date", F.lit(run_date)), "table_counts") as rows,
          setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")):
        rows.select(*spark.table(store).columns).write.insertInto(store, overwrite=True)


def table_growth(spark: SparkSession, store: str) -> DataFrame:
    """Per table and run date: the row count, that of the table's run before, and the rows added since (null at first)."""
    runs = Window.partitionBy("table_name").orderBy("stats_collect_date")
    return (spark.table(store).select("table_name", "stats_collect_date", "record_count")
            .withColumn("previous_count", F.lag("record_count").over(runs))
            .withColumn("added_count", F.col("record_count") - F.col("previous_count")))


def run_table_growth(spark: SparkSession, root: str, database: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Count the tables of a folder, store the counts beside those of earlier runs, and report the growth."""
    configure(spark)
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(folder)
    names = sorted(x.getPath().getName().removesuffix(".parquet") for x in files if x.getPath().getName().endswith(".parquet"))
    store = f"{database or run_database(spark, 'growth')}.table_counts"
    record_counts(spark, {name: read_table(spark, root, name) for name in names}, run_date or dt.datetime.now(dt.timezone.utc).date(), store)
    return table_growth(spark, store)


def run_stats_snapshot(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Record rows, last change and size of every table in every lasting database of the catalog; ``root`` is not read."""
    configure(spark)
    db = database or run_database(spark, "stats")
    scratch = [r[0] for r in catalog.catalog_schemas(spark).collect() if is_scratch(spark, r[0])]
    return catalog.stats_snapshot_all(spark, dt.datetime.now(dt.timezone.utc).date(), f"{db}.table_stats", run_folder(spark, "stats_staging"), exclude=scratch)


TABLE = ["dataset_name", "table_name"]
WEEKS = 8        # earlier weeks that show a table's usual growth
LEAST_WEEKS = 4  # of them that must have statistics
SPREADS = 8.0    # distance from the usual growth, in median distances,
SHARE = 0.5      # and as a share of the usual growth, beyond which a run is reported


def median_of(values: Column) -> Column:
    """The median of an array without nulls; null for an empty one."""
    low, high = [F.get(F.sort_array(values), F.floor(middle / 2).cast("int")) for middle in (F.size(values) - 1, F.size(values))]
    return (low + high) / 2.0


def growth_alerts(statistics: DataFrame, weeks: int = WEEKS, least_weeks: int = LEAST_WEEKS, spreads: float = SPREADS,
                  share: float = SHARE) -> DataFrame:
    """Runs in which a table grew unlike it usually does.

    ``statistics`` has one row count per table and date (repeated rows count
    once).  Growth is the change since the table's previous date.  What is
    usual is the median change between the same two days of the week in
    earlier weeks, so tables that load once a week or rest at weekends are
    not reported for it.  Rows without a table name or date are left out.

    The counts of earlier weeks come from window frames, so a table's rows
    are brought together once and never multiplied by the number of weeks.
    """
    counts = (statistics.select(*TABLE, "stats_collect_date", "record_count").dropna(subset=[*TABLE, "stats_collect_date"])
              .dropDuplicates([*TABLE, "stats_collect_date"]).withColumn("day", F.unix_date("stats_collect_date")))
    order = Window.partitionBy(*TABLE).orderBy("day")
    past = [F.max("record_count").over(order.rangeBetween(-7 * week, -7 * week)) for week in range(1, weeks + 1)]
    runs = (counts.withColumns({"past": F.array(*past), "previous_date": F.lag("stats_collect_date").over(order),
                                "growth": F.col("record_count") - F.lag("record_count").over(order)})
            .withColumn("past_before", F.lag("past").over(order)).where("previous_date IS NOT NULL"))
    changes = F.array_compact(F.zip_with("past", "past_before", lambda now, before: now - before))
    run = [*TABLE, "stats_collect_date", "previous_date", "record_count", "growth"]
    return (runs.select(*run, changes.alias("changes"))
            .where(F.size("changes") >= least_weeks).withColumn("usual_growth", median_of(F.col("changes")))
            .withColumn("spread", median_of(F.zip_with("changes", F.array_repeat("usual_growth", F.size("changes")), lambda x, usual: F.abs(x - usual))))
            .where((F.abs(F.col("growth") - F.col("usual_growth")) > spreads * F.col("spread"))
                   & (F.abs(F.col("growth") - F.col("usual_growth")) > share * F.abs("usual_growth")))
            .select(*run, "usual_growth"))


def run_table_growth_alert(spark: SparkSession, root: str) -> DataFrame:
    """Runs in which a table's growth departed from its usual growth, over the stored table statistics."""
    configure(spark)
    return growth_alerts(read_table(spark, root, "stats_history"))


GROWTH_ALERT_SQL = """
WITH s AS (SELECT DISTINCT dataset_name, table_name, stats_collect_date AS d, record_count AS n FROM stats_history),
r AS (SELECT *, lag(d) OVER w AS p, n - lag(n) OVER w AS growth FROM s WINDOW w AS (PARTITION BY dataset_name, table_name ORDER BY d)),
c AS (SELECT r.*, a.n - b.n AS change FROM r, range(1, 9) AS k(k), s AS a, s AS b
      WHERE a.dataset_name = r.dataset_name AND a.table_name = r.table_name AND a.d = r.d - CAST(7 * k AS INT)
        AND b.dataset_name = r.dataset_name AND b.table_name = r.table_name AND b.d = r.p - CAST(7 * k AS INT)),
u AS (SELECT dataset_name, table_name, d, p, n, growth, median(change) AS usual, list(change) AS changes FROM c GROUP BY ALL HAVING count(*) >= 4),
v AS (SELECT u.*, (SELECT median(abs(x - usual)) FROM unnest(changes) AS t(x)) AS spread FROM u)
SELECT dataset_name, table_name, d AS stats_collect_date, p AS previous_date, n AS record_count, growth, CAST(usual AS DOUBLE) AS usual_growth
FROM v WHERE abs(growth - usual) > 8 * spread AND abs(growth - usual) > abs(usual) / 2"""
