"""Object inventory, version history and lifecycle planning from storage notifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.times import whole_days_between
from lakeshore.operators import history as h
from lakeshore.session import configure, read_table, run_database, run_folder, utc

# Lifecycle rules: (priority, storage class it applies to, minimum age in
# days, action, target class).  A delete rule has no target class.
DEFAULT_RULES = [
    (1, "STANDARD", 365, "SetStorageClass", "NEARLINE"),
    (1, "NEARLINE", 730, "SetStorageClass", "COLDLINE"),
]
RULE_SCHEMA = "priority int, storage_class string, min_age_days int, action string, target_class string"


def lifecycle_plan(live: DataFrame, as_of: dt.datetime, rules=DEFAULT_RULES) -> DataFrame:
    """The action due for each live object under age rules; objects are not moved.

    Age is whole days from creation to ``as_of``.  Class matching is exact.
    When several rules apply, the one with the lowest priority number wins
    (give delete rules priority 0).  The rule list is a handful of rows the
    caller supplies, so it is broadcast to every task.
    """
    spark = live.sparkSession
    rule_df = spark.createDataFrame(list(rules), RULE_SCHEMA)
    aged = live.withColumn("age_days", whole_days_between("time_created", F.lit(utc(as_of)).cast("timestamp")))
    matched = aged.join(F.broadcast(rule_df), "storage_class", "inner").filter(
        F.col("age_days") >= F.col("min_age_days"))
    best = matched.groupBy("bucket", "name").agg(
        F.min_by(F.struct("generation", "storage_class", "age_days", "action", "target_class"),
                 F.col("priority")).alias("r"))
    return best.select("bucket", "name", "r.generation", "r.storage_class", "r.age_days",
                       "r.action", "r.target_class")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return h.generation_history(read_table(configure(spark), root, "object_events"))


def _live(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(configure(spark), root, "object_events")
    return h.live_objects(h.generation_history(events), h.highest_generations(events))


def run_object_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The live objects of each bucket, from the storage notifications."""
    return _live(spark, root)


def run_version_list(spark: SparkSession, root: str) -> DataFrame:
    """Every generation of every object, with the live one marked."""
    events = read_table(configure(spark), root, "object_events")
    return h.version_list(h.generation_history(events), h.highest_generations(events))


LIFECYCLE_AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def run_lifecycle_plan(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle_plan(_live(spark, root), LIFECYCLE_AS_OF)


def restore_lowest_requests(history: DataFrame) -> DataFrame:
    """Restore requests for the lowest generation of every object with two or more."""
    return (history.groupBy(*h.OBJECT)
            .agg(F.min("generation").alias("generation"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2).select(*h.GENERATION))


def purge_old_requests(history: DataFrame, before: dt.datetime) -> DataFrame:
    """Purge requests for generations created before ``before`` that are not their object's highest."""
    top = history.groupBy(*h.OBJECT).agg(F.max("generation").alias("_top"))
    return (history.join(top, h.OBJECT).filter(
        (F.col("time_created") < F.lit(utc(before)).cast("timestamp")) & (F.col("generation") < F.col("_top")))
        .select(*h.GENERATION))


def run_version_restore(spark: SparkSession, root: str) -> DataFrame:
    """New generations restoring the lowest generation of objects that have several."""
    history = _history(spark, root)
    db = run_database(spark, "objects")
    table = f"{db}.object_history"
    stored = h.store_history(history, table)
    restored = h.version_restore(stored, restore_lowest_requests(stored))
    # Stage the new rows: they are computed from the table they are appended to.
    staging = run_folder(spark, "restored_generations")
    restored.write.parquet(staging)
    staged = spark.read.parquet(staging)
    h.append_restored(staged, table, LIFECYCLE_AS_OF)
    return staged.select("bucket", "name", "generation", "restored_from", "content_ref", "size")


PURGE_BEFORE = dt.datetime(2023, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def run_version_purge(spark: SparkSession, root: str) -> DataFrame:
    """The object history after purging old, superseded generations."""
    history = _history(spark, root)
    db = run_database(spark, "objects")
    table = f"{db}.object_history"
    stored = h.store_history(history, table)
    requests = purge_old_requests(stored, PURGE_BEFORE)
    staging = run_folder(spark, "history_before_purge")
    h.with_liveness(stored).select(*h.GENERATION, "is_live").write.parquet(staging)
    remaining = h.rewrite_purged(table, requests)
    return spark.read.parquet(staging).join(remaining.select(*h.GENERATION), h.GENERATION, "left_semi")


_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM object_events),
g AS (
  SELECT bucket, name, generation,
         max(CASE WHEN event_type = 'OBJECT_FINALIZE' THEN 1 END) AS has_final,
         coalesce(max(CASE WHEN event_type IN ('OBJECT_DELETE', 'OBJECT_ARCHIVE') THEN 1 END), 0) = 1 AS gone,
         arg_max(content_ref, CASE WHEN event_type = 'OBJECT_FINALIZE' THEN event_time END) AS content_ref,
         arg_max(size, CASE WHEN event_type = 'OBJECT_FINALIZE' THEN event_time END) AS size,
         arg_max(storage_class, CASE WHEN event_type = 'OBJECT_FINALIZE' THEN event_time END) AS storage_class,
         arg_max(time_created, CASE WHEN event_type = 'OBJECT_FINALIZE' THEN event_time END) AS time_created
  FROM e GROUP BY 1, 2, 3),
h AS (
  SELECT *, generation = max(generation) OVER (PARTITION BY bucket, name) AND NOT gone AS is_live
  FROM g WHERE has_final = 1)
"""

VERSION_LIST_SQL = _HISTORY_SQL + """
SELECT bucket, name, generation, content_ref, size, time_created, is_live FROM h"""

OBJECT_INVENTORY_SQL = _HISTORY_SQL + """
SELECT bucket, name, generation, storage_class, size, content_ref, time_created FROM h WHERE is_live"""

LIFECYCLE_PLAN_SQL = _HISTORY_SQL + """,
a AS (SELECT *, CAST(floor(epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00' - time_created) / 86400000000) AS INTEGER)
             AS age_days FROM h WHERE is_live)
SELECT bucket, name, generation, storage_class, age_days, 'SetStorageClass' AS action,
       CASE WHEN storage_class = 'STANDARD' THEN 'NEARLINE' ELSE 'COLDLINE' END AS target_class
FROM a
WHERE (storage_class = 'STANDARD' AND age_days >= 365) OR (storage_class = 'NEARLINE' AND age_days >= 730)"""

VERSION_RESTORE_SQL = _HISTORY_SQL + """,
o AS (SELECT bucket, name, min(generation) AS lo, max(generation) AS hi, count(*) AS n FROM h GROUP BY 1, 2)
SELECT h.bucket, h.name, o.hi + 1 AS generation, h.generation AS restored_from, h.content_ref, h.size
FROM h JOIN o ON h.bucket = o.bucket AND h.name = o.name AND h.generation = o.lo
WHERE o.n >= 2"""

VERSION_PURGE_SQL = _HISTORY_SQL + """,
o AS (SELECT bucket, name, max(generation) AS hi FROM h GROUP BY 1, 2)
SELECT h.bucket, h.name, h.generation, h.is_live
FROM h JOIN o ON h.bucket = o.bucket AND h.name = o.name
WHERE NOT (h.time_created < TIMESTAMPTZ '2023-01-01 00:00:00+00' AND h.generation < o.hi)"""


def storage_by_class(live: DataFrame) -> DataFrame:
    """Live objects and their bytes per bucket and storage class (class text as given)."""
    return live.groupBy("bucket", "storage_class").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))


def run_object_storage_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Live objects and bytes per bucket and storage class, from the storage notifications."""
    return storage_by_class(_live(spark, root))


STORAGE_BY_CLASS_SQL = _HISTORY_SQL + """
SELECT bucket, storage_class, count(*) AS objects, sum(size) AS bytes FROM h WHERE is_live GROUP BY 1, 2"""


def storage_daily_usage(events: DataFrame) -> DataFrame:
    """Generations and bytes that each bucket held per storage class at the end of every UTC day.

    A generation is stored from its creation to its first delete event.
    Changes are summed per day before they are added up, so the work after
    the first grouping grows with days and buckets only.
    """
    final = F.when(F.col("event_type") == "OBJECT_FINALIZE", F.col("event_time"))
    deleted = F.min(F.when(F.col("event_type") == "OBJECT_DELETE", F.to_date("event_time")))
    stored = (events.groupBy("bucket", "name", "generation")
              .agg(F.max_by(F.struct("storage_class", "size", F.to_date("time_created").alias("created")), final).alias("f"),
                   F.max(final).alias("finalized"), deleted.alias("deleted"))
              .where("finalized IS NOT NULL AND (deleted IS NULL OR deleted > f.created)"))
    change = F.explode(F.array_compact(F.array(
        F.struct(F.col("f.created").alias("day"), F.lit(1).alias("n"), F.col("f.size").alias("size")),
        F.when(F.col("deleted").isNotNull(), F.struct(F.col("deleted").alias("day"), F.lit(-1).alias("n"), (-F.col("f.size")).alias("size"))))))
    group = ["bucket", "storage_class"]
    daily = (stored.select("bucket", "f.storage_class", change.alias("c")).groupBy(*group, "c.day")
             .agg(F.sum("c.n").alias("n"), F.sum("c.size").alias("size")))
    days = Window.partitionBy(*group).orderBy("day")
    last = events.agg(F.to_date(F.max("event_time")).alias("last"))  # one row
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.col("last"))
    return (daily.join(F.broadcast(last)).select(*group, "day", until.alias("until"), F.sum("n").over(days).alias("generations"),
                                                 F.sum("size").over(days).alias("stored_bytes"))
            .where("generations > 0 AND day <= until")
            .select(F.explode(F.sequence("day", "until")).alias("day"), *group, "generations", "stored_bytes"))


def run_storage_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """What each bucket held per storage class at the end of every day, rebuilt from the notifications."""
    return storage_daily_usage(read_table(configure(spark), root, "object_events"))


STORAGE_DAILY_SQL = """
WITH g AS (
  SELECT bucket, name, generation, arg_max(storage_class, event_time) FILTER (event_type = 'OBJECT_FINALIZE') AS storage_class,
         arg_max(size, event_time) FILTER (event_type = 'OBJECT_FINALIZE') AS size,
         arg_max(time_created, event_time) FILTER (event_type = 'OBJECT_FINALIZE') AS created,
         min(event_time) FILTER (event_type = 'OBJECT_DELETE') AS deleted
  FROM object_events GROUP BY 1, 2, 3 HAVING count(*) FILTER (event_type = 'OBJECT_FINALIZE') > 0),
d AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('day', min(created AT TIME ZONE 'UTC')) FROM g),
                                         (SELECT max(event_time) AT TIME ZONE 'UTC' FROM object_events), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, bucket, storage_class, count(*) AS generations, CAST(sum(size) AS BIGINT) AS stored_bytes
FROM d JOIN g ON created AT TIME ZONE 'UTC' < day + 1 AND (deleted IS NULL OR deleted AT TIME ZONE 'UTC' >= day + 1) GROUP BY 1, 2, 3"""
