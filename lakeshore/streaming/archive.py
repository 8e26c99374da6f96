"""A lasting archive of messages: each once, stored by day, in few files however long the stream runs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.tables import create_table, finish_replacing, in_values, replace_partitions
from lakeshore.session import configure, run_database, run_folder
from lakeshore.streaming.jobs import table_file_stream

MESSAGE = ["message_id", "publish_time", "data"]
DAY, COPY = "publish_day", "copy"  # a day's rows lie in one copy; merging writes the next and drops the old one
MOST_FILES = 32                    # files of a day before they are merged


def current_copies(spark: SparkSession, table: str) -> dict[dt.date | None, int]:
    """The copy that holds each stored day, from the table's partition names."""
    found: dict[dt.date | None, int] = {}
    for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        day, copy = (x.split("=", 1)[1] for x in name.split("/"))
        day = None if day.startswith("__") else dt.date.fromisoformat(day)
        found[day] = max(found.get(day, 0), int(copy))
    return found


def add_messages(batch: DataFrame, table: str) -> None:
    """Add the messages that the archive lacks.

    A message's copies share its publish time, so only the days of the batch
    are read.  Messages of an attempt that stopped half-way are found there
    and not added again.
    """
    spark = batch.sparkSession
    rows = batch.select(*MESSAGE, F.to_date("publish_time").alias(DAY)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        copies = current_copies(spark, table)
        days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
        places = spark.createDataFrame([(x, copies.get(x, 0)) for x in days], f"day date, {COPY} int")
        stored = spark.table(table).where(in_values(DAY, days)).select(*[F.col(x).alias(f"stored_{x}") for x in MESSAGE])
        same = reduce(Column.__and__, [F.col(x).eqNullSafe(F.col(f"stored_{x}")) for x in MESSAGE])
        new = rows.join(stored, same, "left_anti").join(F.broadcast(places), F.col(DAY).eqNullSafe(F.col("day")))
        new.select(*spark.table(table).columns).hint("rebalance", DAY).write.insertInto(table)
    finally:
        rows.unpersist()


def merge_files(spark: SparkSession, table: str, days: list[dt.date | None], most_files: int = MOST_FILES) -> None:
    """Write the days that lie in many files anew, each into few; a stop loses and repeats nothing."""
    files = (spark.table(table).where(in_values(DAY, days)).groupBy(DAY, COPY)
             .agg(F.count_distinct("_metadata.file_path").alias("n")).where(F.col("n") > most_files))
    old = [{DAY: r[DAY], COPY: r[COPY]} for r in files.collect()]
    if old:
        rows = spark.table(table).where(in_values(DAY, [x[DAY] for x in old])).withColumn(COPY, F.col(COPY) + 1)
        replace_partitions(rows.hint("rebalance", DAY), table, old)


def archive_job(messages: DataFrame, table: str, checkpoint: str, most_files: int = MOST_FILES, available_now: bool = True):
    """Keep every message of a stream once, by UTC day of publication, however late or often it is delivered.

    Messages equal in id, publish time and data are one.  A day is written
    anew once it has more than ``most_files`` files; a higher limit copies
    busy days less often.
    """
    create_table(messages.sparkSession, table, f"message_id STRING, publish_time TIMESTAMP, data STRING, {DAY} DATE, {COPY} INT",
                 partitioned_by=[DAY, COPY])

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        finish_replacing(spark, table)
        add_messages(batch, table)
        merge_files(spark, table, [r[0] for r in batch.select(F.to_date("publish_time")).distinct().collect()], most_files)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_policy_message_archive(spark: SparkSession, root: str, database: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every delivered policy message once, by day of publication, from the stream of deliveries."""
    configure(spark)
    table = f"{database or run_database(spark, 'archive')}.policy_messages"
    archive_job(table_file_stream(spark, root, "policy_deliveries"), table,
                checkpoint or run_folder(spark, "archive_checkpoint")).awaitTermination()
    return spark.table(table).drop(COPY)


MESSAGE_ARCHIVE_SQL = """
SELECT DISTINCT message_id, publish_time, data, CAST(publish_time AS DATE) AS publish_day FROM policy_deliveries"""
