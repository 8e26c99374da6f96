"""Catalog listings and dated table-statistics snapshots.

The tables of a database are counted many to a job, so that a plan never
grows with the catalog; one more job lists all their data files in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.tables import create_table, truncate_load
from lakeshore.sources.listing import file_listings

TABLES_PER_JOB = 50
STATS_DDL = ("dataset_name STRING, table_name STRING, stats_collect_date DATE, record_count BIGINT, "
             "last_modified_time TIMESTAMP, size_in_gb DOUBLE")
STATS_COLUMNS = ["dataset_name", "table_name", "stats_collect_date", "record_count",
                 "last_modified_time", "size_in_gb"]


def catalog_schemas(spark: SparkSession) -> DataFrame:
    """The databases (datasets) of the session catalog."""
    return spark.sql("SHOW DATABASES").select(F.col("namespace").alias("dataset_name"))


def base_tables(spark: SparkSession, dataset: str) -> list[str]:
    """Names of the base tables (views excluded) of one database."""
    return [t.name for t in spark.catalog.listTables(dataset)
            if not t.isTemporary and (t.tableType or "").upper() != "VIEW"]


def _location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").filter(F.col("col_name") == "Location")
    return rows.select("data_type").first()[0]


class TablesNotRead(Exception):
    """Some tables could not be read; the statistics of all others were recorded."""


def row_counts(spark: SparkSession, dataset: str, tables: Sequence[str], unread: dict[str, Exception]) -> dict[str, int]:
    """Rows per table.  Where a job over many tables fails, each is read by itself, and failures go to ``unread``."""
    counts: dict[str, int] = {}
    for at in range(0, len(tables), TABLES_PER_JOB):
        group = tables[at:at + TABLES_PER_JOB]
        try:
            counts |= dict(reduce(DataFrame.union, [
                spark.table(f"`{dataset}`.`{t}`").agg(F.count("*").alias("n")).select(F.lit(t), "n") for t in group]).collect())
        except Exception as error:
            if len(tables) == 1:
                unread[f"{dataset}.{group[0]}"] = error
            else:
                for table in group:
                    counts |= row_counts(spark, dataset, [table], unread)
    return counts


FILE_COUNTS_DDL = "table_name STRING, file_path STRING, changed TIMESTAMP, row_count BIGINT"


def row_counts_by_file(spark: SparkSession, dataset: str, tables: Sequence[str], store: str) -> dict[str, int]:
    """Rows per table, reading only files that are new or changed since the last count.

    ``store`` keeps the rows of every data file; files that are gone drop out
    of it.  Files are listed without being opened.
    """
    create_table(spark, store, FILE_COUNTS_DDL)
    key = ["table_name", "file_path", "changed"]
    names = {t: f"{dataset}.{t}" for t in tables}
    of_file = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("changed")]
    live = reduce(DataFrame.union, [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(_location(spark, f"`{dataset}`.`{t}`"))
        .select(F.lit(name).alias("table_name"), *of_file) for t, name in names.items()])
    new = live.join(spark.table(store), key, "left_anti")
    since = {r[0]: r[1] for r in new.groupBy("table_name").agg(F.min("changed")).collect()}
    counted = live.join(spark.table(store), key).select(*key, "row_count")
    for table, name in names.items():
        if name in since:
            rows = spark.table(f"`{dataset}`.`{table}`").where(F.col("_metadata.file_modification_time") >= F.lit(since[name]))
            found = rows.groupBy(*of_file).agg(F.count("*").alias("row_count"))
            counted = counted.union(new.where(F.col("table_name") == name).join(found, key[1:], "left")
                                    .select(*key, F.coalesce("row_count", F.lit(0))))
    others = spark.table(store).where(~F.col("table_name").isin(list(names.values())))
    truncate_load(counted.union(others), store)
    held = dict(spark.table(store).groupBy("table_name").agg(F.sum("row_count")).collect())
    return {t: held.get(name, 0) for t, name in names.items()}


def table_stats(spark: SparkSession, dataset: str, as_of: dt.date, unread: dict[str, Exception] | None = None,
                file_counts: str | None = None) -> DataFrame:
    """Per base table: row count, last change and size (decimal GB) of its data files.

    Everything is computed before this returns.  A table that cannot be read
    fails here, or is left out and added to ``unread`` where that is given.
    Only one row per table reaches the driver.  With ``file_counts``, a table
    that keeps the rows of every file, only changed files are read.
    """
    failed: dict[str, Exception] = {} if unread is None else unread
    names = base_tables(spark, dataset)
    if file_counts and names:
        counts = row_counts_by_file(spark, dataset, names, file_counts)
    else:
        counts = row_counts(spark, dataset, names, failed)
    if failed and unread is None:
        raise next(iter(failed.values()))
    tables = list(counts)
    files = file_listings(spark, {t: _location(spark, f"`{dataset}`.`{t}`") for t in tables})
    data_files = files.filter(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[_.]"))
    sizes = {table: (changed, size) for table, changed, size in data_files.groupBy("label").agg(
        F.unix_micros(F.max("modification_time")), F.sum("size")).collect()}
    rows = [(t, counts[t], *sizes.get(t, (None, 0))) for t in tables]
    return spark.createDataFrame(rows, "table_name string, record_count long, changed long, size long").select(
        F.lit(dataset).alias("dataset_name"), "table_name", F.lit(as_of).cast("date").alias("stats_collect_date"),
        "record_count", F.timestamp_micros("changed").alias("last_modified_time"),
        (F.col("size") / F.lit(1_000_000_000.0)).alias("size_in_gb"))


def ensure_stats_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({STATS_DDL}) USING parquet "
              "PARTITIONED BY (stats_collect_date, dataset_name)")


def replace_snapshot(spark: SparkSession, stats: DataFrame, table: str, as_of: dt.date,
                     datasets: Sequence[str], staging: str) -> None:
    """Replace the (as_of, dataset) rows of ``table`` with ``stats``.

    The new rows are computed and staged first; only then are the old
    partitions dropped and the new ones written, so a failure while
    computing never leaves the day empty.  Snapshots of other days stay.
    """
    ensure_stats_table(spark, table)
    stats.select(*STATS_COLUMNS).write.parquet(staging)
    staged = spark.read.parquet(staging)
    for ds in datasets:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION "
                  f"(stats_collect_date = DATE '{as_of.isoformat()}', dataset_name = '{ds}')")
    target_cols = spark.table(table).columns
    staged.select(*target_cols).write.insertInto(table, overwrite=False)


def stats_snapshot(spark: SparkSession, datasets: Sequence[str], as_of: dt.date, table: str,
                   staging: str, skip_failures: bool) -> list[str]:
    """Record the statistics of ``datasets``; returns the datasets recorded.

    With ``skip_failures``, databases that cannot be listed are skipped.
    Tables that cannot be read raise an error once all others are recorded.
    """
    parts, done, unread = [], [], {}
    for ds in datasets:
        try:
            base_tables(spark, ds)
        except Exception:
            if not skip_failures:
                raise
            continue
        parts.append(table_stats(spark, ds, as_of, unread))
        done.append(ds)
    if parts:
        replace_snapshot(spark, reduce(DataFrame.unionByName, parts), table, as_of, done, staging)
    if unread:
        raise TablesNotRead(f"not read: {', '.join(unread)}") from next(iter(unread.values()))
    return done


def stats_snapshot_all(spark: SparkSession, as_of: dt.date, table: str, staging: str,
                       exclude: Sequence[str] = ()) -> DataFrame:
    """Today's statistics of every base table in every database; a database
    whose listing fails is skipped.  Returns the day's snapshot rows."""
    datasets = [r[0] for r in catalog_schemas(spark).collect() if r[0] not in set(exclude)]
    stats_snapshot(spark, datasets, as_of, table, staging, skip_failures=True)
    return spark.table(table).filter(F.col("stats_collect_date") == F.lit(as_of)).select(*STATS_COLUMNS)


def stats_snapshot_selected(spark: SparkSession, names_csv: str, as_of: dt.date, table: str,
                            staging: str) -> DataFrame:
    """Statistics for the databases named in a comma-separated list (split on
    ',' without trimming; only exact names match).  Errors propagate.

    Returns the recorded rows with ``status`` 'SUCCESS' when at least one
    database matched, else null.
    """
    wanted = names_csv.split(",")
    existing = {r[0] for r in catalog_schemas(spark).collect()}
    matched = [n for n in dict.fromkeys(wanted) if n in existing]
    done = stats_snapshot(spark, matched, as_of, table, staging, skip_failures=False)
    status = "SUCCESS" if done else None
    rows = spark.table(table).filter(
        (F.col("stats_collect_date") == F.lit(as_of)) & F.col("dataset_name").isin(*done) if done
        else F.lit(False))
    return rows.select(*STATS_COLUMNS, F.lit(status).cast("string").alias("status"))
