"""Object generations from storage notifications: history, liveness, restore, purge.

Every step is an aggregate that combines rows map-side before its shuffle,
or a join adaptive execution can split: events and their redeliveries
collapse per generation, and an object's highest generation is a grouped
maximum joined back to its generations.  An object with a very large number
of generations therefore never lands whole in one task, as it would in a
per-object window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.tables import append_rows, create_table_as
from lakeshore.session import setting, staged, utc

FINALIZE = "OBJECT_FINALIZE"
GONE = ("OBJECT_DELETE", "OBJECT_ARCHIVE")
OBJECT = ["bucket", "name"]
GENERATION = ["bucket", "name", "generation"]
HISTORY_COLUMNS = ["bucket", "name", "generation", "content_ref", "size", "storage_class",
                   "time_created", "gone"]


def generation_history(events: DataFrame) -> DataFrame:
    """One row per generation that has a finalize event.

    ``gone`` is true when the generation has a delete or archive event.
    Everything taken from the events is a maximum, which a redelivered event
    cannot change.
    """
    is_final = F.col("event_type") == FINALIZE
    final_time = F.when(is_final, F.col("event_time"))
    gens = events.groupBy(*GENERATION).agg(
        F.max(is_final.cast("int")).alias("_has_final"),
        F.coalesce(F.max(F.col("event_type").isin(*GONE).cast("int")), F.lit(0)).cast("boolean").alias("gone"),
        F.max_by(F.struct("content_ref", "size", "storage_class", "time_created"), final_time).alias("_f"),
    )
    return gens.filter(F.col("_has_final") == 1).select(
        *GENERATION, "_f.content_ref", "_f.size", "_f.storage_class", "_f.time_created", "gone")


def highest_generations(events: DataFrame) -> DataFrame:
    """Each object's highest generation with a finalize event, straight from
    the notifications: a maximum is unaffected by redeliveries, so this needs
    no de-duplication and reads only four columns."""
    return (events.filter(F.col("event_type") == FINALIZE)
            .groupBy(*OBJECT).agg(F.max("generation").alias("_top")))


def with_liveness(history: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """Add ``is_live``: the object's highest generation, unless it is gone.

    ``top`` (bucket, name, _top) may come from ``highest_generations``;
    otherwise it is computed from ``history``.
    """
    if top is None:
        top = history.groupBy(*OBJECT).agg(F.max("generation").alias("_top"))
    return (history.join(top, OBJECT, "inner")
            .withColumn("is_live", (F.col("generation") == F.col("_top")) & ~F.col("gone"))
            .drop("_top"))


def version_list(history: DataFrame, top: DataFrame | None = None) -> DataFrame:
    return with_liveness(history, top).select(
        *GENERATION, "content_ref", "size", "time_created", "is_live")


def live_objects(history: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """The current generation of every live object."""
    return with_liveness(history, top).filter("is_live").select(
        *GENERATION, "storage_class", "size", "content_ref", "time_created")


def version_restore(history: DataFrame, requests: DataFrame) -> DataFrame:
    """New generations copying the requested ones, numbered after each object's highest.

    ``requests`` holds (bucket, name, generation) of the generations to
    restore; several of one object are numbered in their old order.
    """
    top = history.groupBy(*OBJECT).agg(F.max("generation").alias("_top"))
    chosen = history.join(requests.select(*GENERATION), GENERATION, "left_semi")
    return chosen.join(top, OBJECT, "inner").select(
        "bucket", "name", (F.col("_top") + F.row_number().over(Window.partitionBy(*OBJECT).orderBy("generation"))).alias("generation"),
        F.col("generation").alias("restored_from"), "content_ref", "size",
        "storage_class", "time_created")


def version_purge(history: DataFrame, requests: DataFrame) -> DataFrame:
    """The history without the requested (bucket, name, generation) rows."""
    return history.join(requests.select(*GENERATION), GENERATION, "left_anti")


def store_history(history: DataFrame, table: str) -> DataFrame:
    """Store a history table partitioned by bucket, so a purge rewrites only
    the buckets it touches."""
    return create_table_as(history.select(*HISTORY_COLUMNS).hint("rebalance", "bucket"), table,
                           partitioned_by=["bucket"])


def append_restored(restored: DataFrame, table: str, restored_at) -> None:
    """Append restored generations to a stored history table."""
    rows = restored.select("bucket", "name", "generation", "content_ref", "size", "storage_class",
                           F.lit(utc(restored_at)).cast("timestamp").alias("time_created"),
                           F.lit(False).alias("gone"))
    append_rows(rows, table)


def rewrite_purged(table: str, requests: DataFrame) -> DataFrame:
    """Rewrite a stored history table without the requested generations.

    Only the bucket partitions that a request names are rewritten, all in one
    write.  Their survivors are staged in the shared folder first, since a
    table cannot be overwritten while it is being read.  A bucket that loses
    all its generations is dropped.
    """
    spark = requests.sparkSession
    stored = spark.table(table)
    affected = requests.select("bucket").distinct()
    survivors = version_purge(stored.join(affected, "bucket", "left_semi"), requests)
    with staged(survivors, "history_purge") as kept, setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        emptied = affected.join(kept, "bucket", "left_anti").join(stored, "bucket", "left_semi").collect()
        kept.select(*stored.columns).write.insertInto(table, overwrite=True)
        # One entry per emptied bucket partition: catalog-sized, not data.
        for (bucket,) in emptied:
            name = bucket.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (bucket = '{name}')")
    return spark.table(table)
