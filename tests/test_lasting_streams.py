"""Streams that run for long: merged files, stops at any point, repeated deliveries.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from lakeshore.session import run_database, run_folder
from lakeshore.streaming import archive

UTC = dt.timezone.utc


def test_archive_keeps_each_message_once_in_few_files(spark):
    folder, table, progress = run_folder(spark, "messages"), f"{run_database(spark, 'archive')}.m", run_folder(spark, "archive_progress")
    schema, sent = "message_id string, publish_time timestamp, data string", []
    for load in range(7):
        new = [(f"m{load}-{i}", dt.datetime(2024, 1, 1 + i, 23, 59, tzinfo=UTC), None if i else f"text {load}") for i in range(2)]
        repeated = [sent[0], (sent[0][0], sent[0][1], "other text")] if sent else []
        sent += new
        spark.createDataFrame(new + new[:1] + repeated, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        archive.archive_job(stream, table, progress, most_files=3).awaitTermination()
    rows = [tuple(r)[:3] for r in spark.table(table).collect()]
    assert len(rows) == len(set(rows)) == len(sent) + 1
    files = spark.table(table).select("publish_day", "_metadata.file_path").distinct().groupBy("publish_day").count().collect()
    assert len(files) == 2 and all(r["count"] <= 3 for r in files)
    batch = spark.createDataFrame(sent, schema)
    archive.add_messages(batch, table)  # a replayed batch
    assert spark.table(table).count() == len(rows)
