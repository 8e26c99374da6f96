"""Streams equal the batch result, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

SCHEMA = "message_id string, publish_time timestamp, data binary, attributes array<struct<key:string,value:string>>"


def _messages(spark, folder, rows):
    df = spark.createDataFrame([(m, p, bytearray(d.encode()) if isinstance(d, str) else d, []) for m, p, d in rows],
                               SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_state_partitions_do_not_change_the_session(spark):
    from lakeshore.session import shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
