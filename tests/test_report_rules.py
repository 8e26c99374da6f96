"""Rules of reports that the stored tables seldom show.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lakeshore.plans import billing, downloads, objects, trades
from lakeshore.session import run_database


def test_a_trade_file_is_published_whole_or_not_at_all(spark):
    db = run_database(spark, "feeds")

    def publish(name: str, good: int, bad: int, symbol: str) -> set:
        lines = [(name, 1, "header")] + [(name, i + 2, f'"d","{symbol}","n","c","BUY","{i if i < good else "n/a"}","1"') for i in range(good + bad)]
        rows = trades.publish_feeds(spark.createDataFrame(lines, "file_name string, line_no long, line string"), f"{db}.t", f"{db}.failed")
        return {(r["feed"], r["file_name"], r["symbol"], r["n"]) for r in rows.groupBy("feed", "file_name", "symbol").agg(F.count("*").alias("n")).collect()}

    first = {("a.csv", "a.csv", "X", 39)}
    assert publish("a.csv", 39, 1, "X") == first  # 2.5 % rejected
    assert publish("a.resent.csv", 38, 1, "Y") == first
    assert [tuple(r) for r in spark.table(f"{db}.failed").collect()] == [("a.csv", "a.resent.csv", 38, 1)]
    assert publish("b.csv", 0, 0, "Z") == first
    assert publish("a.resent.csv", 5, 0, "Y") == publish("a.resent.csv", 5, 0, "Y") == {("a.csv", "a.resent.csv", "Y", 5)}


def test_published_lines_are_shuffled_once_and_kept_together(spark):
    names = ["a.csv", "a.resent.csv", "b.csv", None]
    lines = spark.createDataFrame([(name, i, f'"d","S{i}","n","c","BUY","{i}","1"') for i in range(2, 90) for name in names] + [("b.csv", 90, None)],
                                  "file_name string, line_no long, line string").repartition(6)
    db = run_database(spark, "feeds")
    rows = trades.publish_feeds(lines, f"{db}.t", f"{db}.failed")
    assert {tuple(r) for r in rows.groupBy("feed", "file_name").agg(F.count("*")).collect()} == {("a.csv", "a.resent.csv", 88), ("b.csv", "b.csv", 88)}
    assert len(spark.table(f"{db}.t").inputFiles()) == 2  # one file per feed
    deliveries = spark.createDataFrame([(name, name, True) for name in names], "file_name string, feed string, passes boolean")
    published = trades.published_lines(trades.classify_trade_lines(lines), deliveries)
    published.collect()
    plan = published._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "Broadcast" not in plan and "REBALANCE" not in plan and plan.count("Exchange hashpartitioning(file_name") == 2  # lines and deliveries


def test_published_feeds_stage_only_the_columns_they_need(spark, monkeypatch):
    columns, staged = [], trades.staged
    monkeypatch.setattr(trades, "staged", lambda rows, label: columns.append(rows.columns) or staged(rows, label))
    db = run_database(spark, "feeds")
    lines = spark.createDataFrame([("a.csv", 2, '"d","X","n","c","BUY","1,000","1"')], "file_name string, line_no long, line string")
    assert [tuple(r) for r in trades.publish_feeds(lines, f"{db}.t", f"{db}.failed").collect()] == [("a.csv", "a.csv", 2, "X", 1000)]
    assert columns == [["file_name", "line_no", "symbol", "signed_qty", "reason"]]


def test_cost_without_a_team_is_shared_or_stays(spark):
    def charge(month, cost, *labels, rate=1.0):
        return month, float(cost), list(labels) or None, rate

    rows = [charge("1", 30, ("team", "a")), charge("1", 10, ("x", "y"), ("team", "b"), ("team", "c")), charge("1", 8), charge("1", 8, ("team", None), ("team", "a")),
            charge("1", 99, rate=0.0), charge("2", 5, ("team", "")), charge("3", 4, ("team", "a")), charge("3", -4, ("team", "b")), charge("3", 6)]
    table = spark.createDataFrame(rows, "month string, cost double, labels array<struct<key:string,value:string>>, currency_conversion_rate double").select(
        "*", F.struct("month").alias("invoice"), F.lit(None).cast("array<struct<amount:double>>").alias("credits"))
    assert {tuple(r) for r in billing.billing_chargeback(table).collect()} == {
        ("1", "a", 30.0, 12.0, 42.0), ("1", "b", 10.0, 4.0, 14.0), ("2", None, 0.0, 5.0, 5.0),
        ("3", "a", 4.0, 0.0, 4.0), ("3", "b", -4.0, 0.0, -4.0), ("3", None, 0.0, 6.0, 6.0)}


def test_versions_compare_as_numbers(spark):
    weeks = [("1.9.3", 1), ("1.10.0", 1), ("1.10", 1), ("2.0rc1", 1), ("1.2", 8), ("1.10.0.1", 8), ("99999999999999999999999", 15), ("100000000000000000000000.0", 15)]
    rows = spark.createDataFrame([(v, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)) for v, day in weeks], "version string, timestamp timestamp").select(
        F.lit("p").alias("project"), F.struct("version").alias("file"), "timestamp")
    assert [tuple(r)[2:] for r in downloads.outdated_release_downloads(rows).orderBy("week").collect()] == [
        ("1.10", 3, 1), ("1.10.0.1", 2, 1), ("100000000000000000000000.0", 2, 1)]


def test_a_generation_is_stored_until_its_first_delete(spark):
    def event(kind, generation, day, hour=12, size=10):
        return kind, "b", "n", generation, "STANDARD", size, dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [event("OBJECT_FINALIZE", 1, 1), event("OBJECT_ARCHIVE", 1, 2), event("OBJECT_FINALIZE", 2, 2, size=5), event("OBJECT_DELETE", 1, 4, 0),
            event("OBJECT_DELETE", 1, 5), event("OBJECT_FINALIZE", 3, 5), event("OBJECT_DELETE", 3, 5, 13), event("OBJECT_DELETE", 9, 6)]
    events = spark.createDataFrame(rows, "event_type string, bucket string, name string, generation long, storage_class string, size long, event_time timestamp")
    events = events.withColumn("time_created", F.col("event_time"))
    assert [(r["day"].day, r["generations"], r["stored_bytes"]) for r in objects.storage_daily_usage(events).orderBy("day").collect()] == [
        (1, 1, 10), (2, 2, 15), (3, 2, 15), (4, 1, 5), (5, 1, 5), (6, 1, 5)]
