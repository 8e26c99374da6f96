"""Inputs that once gave wrong results.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from lakeshore import functions as fn
from lakeshore.functions.payloads import parse_json
from lakeshore.operators import history, layout
from lakeshore.operators.extend import udaf_group_reduce
from lakeshore.operators.relational import array_collect
from lakeshore.plans import audit, census, customers
from lakeshore.session import configure, is_scratch, run_database, run_folder

UTC = dt.timezone.utc


def test_text_is_json_only_when_it_is_one_whole_value(spark):
    cases = {'{"a":1}': True, '\t{"a":1}\n': True, '{"a":1,"a":2}': True, "[1,2]": True, "7": True, "null": True, '"x"': True,
             '{"a":1}x': False, "404 page not found": False, "1,2": False, '{"a":1} {"b":2}': False, '{"a":1': False, "": False, "]": False}
    configure(spark)
    rows = spark.createDataFrame(list(cases.items()), "t string, ok boolean")
    assert rows.where(fn.is_json("t") != F.col("ok")).select("t").collect() == []
    assert rows.where(parse_json("t").isNull() & F.col("ok")).count() == 0


def test_bodies_land_on_one_line_each(spark):
    bodies = spark.createDataFrame([('{"a": 1,\r\n "b": 2\n}\n',), ("404 page not found",), ('{"a":1}x',)], "body string")
    landed = audit.api_payload_landing(bodies, "body", run_folder(spark, "bodies")).collect()
    assert [r["body"] for r in landed] == ['{"a": 1,  "b": 2 }']


def test_audit_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("x",)], "line string")
    plan = audit.audit_entries(audit.classify_audit_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 1


def test_hourly_partitions_expire_by_the_tables_own_setting(spark):
    name = f"{run_database(spark, 'expiry')}.hourly"
    loads = [(i, dt.datetime(2024, 3, 28 + i // 24, i % 24, 30, tzinfo=UTC)) for i in range(0, 96, 6)]
    rows = spark.createDataFrame(loads, "id int, at timestamp")
    layout.partition_by_ingest_time(rows, F.col("at"), name, expiration_days=3)
    gone = layout.expire_partitions(spark, name, dt.datetime(2024, 4, 1))
    assert len(gone) == 5  # starts from 28 March 00:00 to 29 March 00:00
    assert spark.table(name).count() == 11
    assert layout.expire_partitions(spark, name, dt.datetime(2024, 4, 1)) == []


def test_required_filter_accepts_only_the_partition_or_source_column(spark):
    name = f"{run_database(spark, 'filter')}.t"
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC))], "id int, at timestamp")
    layout.partition_by_time(rows, "at", "day", name)
    layout.require_partition_filter(spark, name)
    with pytest.raises(layout.PartitionFilterRequired):
        layout.scan_partitioned(spark, name, lower=0, on="id")
    assert layout.scan_partitioned(spark, name, lower=dt.datetime(2024, 1, 1)).count() == 1


def test_a_required_filter_holds_for_any_query(spark):
    name = f"{run_database(spark, 'any_query')}.t"
    layout.partition_by_time(spark.range(3).select("id", F.expr("timestamp'2024-01-01' + make_dt_interval(int(id))").alias("at")), "at", "day", name)
    unbounded = [f"SELECT * FROM {name}", f"SELECT count(*) FROM {name} WHERE id = 1", f"SELECT 1 WHERE 5 IN (SELECT id FROM {name})",
                 f"SELECT * FROM {name} a JOIN (SELECT * FROM {name} WHERE bucket = '2024-01-01') b USING (id)"]
    for query in unbounded:
        layout.with_partition_filters(spark.sql(query))
    layout.require_partition_filter(spark, name)
    for query in unbounded:
        with pytest.raises(layout.PartitionFilterRequired):
            layout.with_partition_filters(spark.sql(query))
    assert layout.with_partition_filters(spark.sql(f"SELECT * FROM {name} WHERE bucket >= '2024-01-02'")).count() == 2


def test_times_do_not_depend_on_the_drivers_zone(spark, monkeypatch):
    name = f"{run_database(spark, 'zones')}.t"
    rows = spark.range(48).select("id", F.expr("timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, int(id))").alias("at"))
    layout.partition_by_time(rows, "at", "month", name)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = layout.pruned_scan(spark, name, dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 9)).select("id").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert sorted(r["id"] for r in found) == [5, 6, 7, 8, 9]


def test_one_clustered_key_spreads_over_files(spark):
    name = f"{run_database(spark, 'cluster')}.t"
    rows = spark.range(20_000).select("id", F.lit("same").alias("key"))
    with_adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layout.cluster_by(rows, ["key"], name)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_adaptive)
    assert len(spark.table(name).inputFiles()) > 4


def test_group_reduce_carries_one_merged_state(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        def total(pdf):
            assert len(pdf) <= 11
            return pdf.groupby("k", as_index=False)["v"].sum()

        rows = spark.range(2000).selectExpr("'hot' AS k", "id AS v")
        assert udaf_group_reduce(rows, ["k"], total, total, "k string, v bigint").collect() == [("hot", 1999000)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_customer_load_sees_a_file_that_arrives_while_it_waits(spark):
    folder, db = run_folder(spark, "landing"), run_database(spark, "customers")
    schema = "source_file string, customer_id bigint, name string, email string, join_date date, data_source string"
    day = dt.date(2024, 2, 15)
    spark.createDataFrame([], schema).write.parquet(folder)
    row = spark.createDataFrame([(customers.day_file(day), 1, "n", "e", day, "WEB")], schema)
    arrival = threading.Timer(2.0, lambda: row.write.mode("append").parquet(folder))
    arrival.start()
    loaded = customers.customer_daily_load(lambda: spark.read.schema(schema).parquet(folder), day, f"{db}.s", f"{db}.c", timeout_s=60, poll_s=0.5)
    arrival.join()
    assert [r["platform"] for r in loaded.collect()] == ["Web"]


def test_refused_census_load_stores_its_violations(spark, sf001):
    table = f"{run_database(spark, 'census')}.t"
    records = spark.read.parquet(f"{sf001}/census_records.parquet")
    load = census.census_clean_load(records, table, buckets=2)
    assert not load.loaded
    assert spark.table(table).isEmpty()
    assert spark.table(f"{table}_violations").columns == ["trid", "copies", "versions"]
    assert not spark.table(f"{table}_violations").isEmpty()


def test_several_restores_of_one_object_are_numbered_in_turn(spark):
    schema = "bucket string, name string, generation bigint, content_ref string, size bigint, storage_class string, time_created timestamp, gone boolean"
    rows = spark.createDataFrame([("b", "x", g, f"c{g}", 1, "S", None, False) for g in (1, 2, 3)], schema)
    restored = history.version_restore(rows, rows.where("generation < 3")).select("generation", "restored_from").collect()
    assert sorted(restored) == [(4, 1), (5, 2)]


def test_only_scratch_databases_are_marked(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS ls_sales_of_a_user")
    try:
        assert not is_scratch(spark, "ls_sales_of_a_user")
        assert is_scratch(spark, run_database(spark, "mark"))
    finally:
        spark.sql("DROP DATABASE ls_sales_of_a_user")


def test_small_column_functions(spark):
    row = spark.createDataFrame([(2**53 + 3, [3, 4], "[1, 2]", 1500)], "n bigint, a array<int>, t string, ms bigint")
    assert row.select(fn.range_bucket("n", 1, 2**60, 2)).first()[0] == (2**53 + 2) // 2 + 1
    assert row.select(fn.epoch_seconds(fn.millis_to_timestamp("ms"))).first()[0] == 1.5
    assert row.select(fn.json_render("n", "a")).first()[0] == '{"n":9007199254740995,"a":[3,4]}'
    assert row.select(fn.array_access("a", 1), fn.array_length("a")).first() == (3, 2)
    assert row.select(fn.array_parse("t", "int")).first()[0] == [1, 2]
    assert array_collect(spark.createDataFrame([("b",), ("a",)], "k string"), "k").first()[0] == ["a", "b"]
