"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from lakeshore.functions import (
    after_first,
    array_field_join,
    array_field_sum,
    base64_to_bytes,
    before_first,
    bytes_to_text,
    range_bucket,
    split_part,
    strip_trailing,
    str_concat,
    whole_days_between,
)
from lakeshore.plans.audit import job_type_of


def test_split_part_is_literal_and_null_safe(spark):
    df = spark.createDataFrame([("a.b.c",), ("a",), (None,), ("x|y",)], "s string")
    got = [r[0] for r in df.select(split_part("s", ".", 1)).collect()]
    assert got == ["b", None, None, None]
    assert df.select(split_part("s", "|", 1)).collect()[3][0] == "y"


def test_strip_trailing_removes_a_set_of_characters(spark):
    df = spark.createDataFrame([("jobservice.insertjob",), ("storage.getblob",), ("bob",), ("x",)], "s string")
    assert [r[0] for r in df.select(strip_trailing("s", "job")).collect()] == [
        "jobservice.insert", "storage.getbl", "", "x"]


def test_job_type_of_long_and_short_methods(spark):
    df = spark.createDataFrame([("google.cloud.warehouse.v2.JobService.InsertJob",), ("storage.getBlob",)], "m string")
    assert [r[0] for r in df.select(job_type_of(F.col("m"))).collect()] == ["jobservice.insert", "storage.getbl"]


def test_names_split_on_first_hash(spark):
    df = spark.createDataFrame([("Customer#0001",), ("Plain",), ("a#b#c",), (None,)], "n string")
    rows = df.select(before_first("n", "#"), after_first("n", "#"),
                     str_concat(before_first("n", "#"), after_first("n", "#"))).collect()
    assert [tuple(r) for r in rows] == [("Customer", "0001", "Customer0001"), ("Plain", "", "Plain"),
                                        ("a", "b#c", "ab#c"), (None, None, None)]


def test_range_bucket_examples(spark):
    df = spark.createDataFrame([(-1,), (0,), (9999,), (10000,), (None,), (10 ** 15,)], "x bigint")
    got = [r[0] for r in df.select(range_bucket("x", 0, 10 ** 14, 10000)).collect()]
    assert got == [0, 1, 1, 2, None, 10 ** 10]


def test_array_field_sum_and_join_null_rules(spark):
    schema = "c array<struct<amount double, full_name string>>"
    df = spark.createDataFrame([
        ([(-1.5, "a"), (None, None), (-2.0, "b")],), ([],), (None,), ([(None, None)],)], schema)
    rows = df.select(array_field_sum("c", "amount"), array_field_join("c", "full_name")).collect()
    assert [tuple(r) for r in rows] == [(-3.5, "a,b"), (None, None), (None, None), (None, None)]


def test_exact_array_sum_keeps_decimal_scale(spark):
    df = spark.createDataFrame([([(0.1,), (0.2,)],)], "c array<struct<amount double>>")
    value = df.select(array_field_sum("c", "amount", cast="decimal(27,9)")).first()[0]
    assert str(value) == "0.300000000"


def test_payload_decoding_rejects_bad_base64_and_utf8(spark):
    # Made-up payloads for the test, two of them deliberately corrupt.
    good = base64.b64encode("é{}".encode()).decode()
    bad_utf8 = base64.b64encode(b"\xff\xfe").decode()
    df = spark.createDataFrame([(good,), ("%%%",), (bad_utf8,), (None,)], "d string")
    got = [r[0] for r in df.select(bytes_to_text(base64_to_bytes("d"))).collect()]
    assert got == ["é{}", None, None, None]


def test_whole_days_round_down(spark):
    df = spark.sql("SELECT TIMESTAMP'2023-04-01 00:00:01' AS a, TIMESTAMP'2024-04-01 00:00:00' AS b")
    assert df.select(whole_days_between("a", "b")).first()[0] == 365
