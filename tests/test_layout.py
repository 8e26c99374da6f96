"""Stored layouts: partition pruning, required filters, expiry, repeatable reloads."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.plans import downloads
from lakeshore.session import read_table, run_database


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def records(spark, sf001):
    return read_table(spark, sf001, "download_records")


def test_pruned_scan_bounds_the_partition_column(spark, records):
    db = run_database(spark, "layout_test")
    name = f"{db}.by_month"
    layout.partition_by_time(records, "timestamp", "month", name)
    lower, upper = dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 20, 23, 59, 59, 999999)
    pruned = layout.pruned_scan(spark, name, lower, upper)
    plan = _plan(pruned)
    assert "PartitionFilters: [isnotnull(bucket" in plan
    expected = records.filter(F.col("timestamp").between(F.lit(lower), F.lit(upper))).count()
    assert pruned.count() == expected
    assert layout.pruned_scan(spark, name, upper, lower).count() == 0


def test_required_partition_filter(spark, records):
    db = run_database(spark, "layout_test")
    name = f"{db}.by_day"
    layout.partition_and_cluster(records, "timestamp", ["country_code"], name)
    layout.require_partition_filter(spark, name)
    with pytest.raises(layout.PartitionFilterRequired):
        layout.scan_partitioned(spark, name)
    day = dt.date(2024, 3, 1)
    by_day = layout.scan_partitioned(spark, name, day, day, on="day")
    by_time = layout.scan_partitioned(spark, name, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 23, 59, 59, 999999))
    assert by_day.count() == by_time.count() == records.filter(F.to_date("timestamp") == F.lit(day)).count()
    assert "PartitionFilters: [isnotnull(day" in _plan(by_time)


def test_expiry_is_idempotent(spark, records):
    db = run_database(spark, "layout_test")
    name = f"{db}.by_day"
    layout.partition_and_cluster(records, "timestamp", ["country_code"], name)
    as_of = dt.datetime(2024, 4, 1)
    first = layout.expire_partitions(spark, name, as_of, days=30)
    assert first and layout.expire_partitions(spark, name, as_of, days=30) == []
    days = [r[0] for r in spark.table(name).select("day").distinct().collect()]
    assert min(days) > (as_of - dt.timedelta(days=30)).date()


def test_reload_day_twice_equals_once(spark, records):
    db = run_database(spark, "layout_test")
    name = f"{db}.by_day"
    layout.partition_and_cluster(records, "timestamp", ["country_code"], name)
    day = dt.date(2024, 2, 29)
    downloads.reload_day(records, name, day)
    once = sorted(downloads.rows_per_day(spark.table(name)).collect())
    downloads.reload_day(records, name, day)
    assert sorted(downloads.rows_per_day(spark.table(name)).collect()) == once
    expected = sorted(records.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("row_count")).collect())
    assert once == expected


def test_clustered_files_have_disjoint_project_ranges(spark, records):
    db = run_database(spark, "layout_test")
    table = layout.cluster_by(records, ["project", "country_code"], f"{db}.clustered")
    ranges = (table.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("project").alias("lo"), F.max("project").alias("hi")).orderBy("lo").collect())
    overlaps = sum(1 for a, b in zip(ranges, ranges[1:]) if b["lo"] < a["hi"])
    assert overlaps == 0
    assert table.count() == records.count()


def test_table_options_round_trip(spark, records):
    db = run_database(spark, "layout_test")
    name = f"{db}.opts"
    records.limit(10).write.saveAsTable(name)
    layout.set_table_options(spark, name, {layout.DESCRIPTION: "it's a test", layout.EXPIRATION_DAYS: 30})
    layout.set_table_options(spark, name, {layout.EXPIRATION_DAYS: 60})
    got = {r[0]: r[1] for r in layout.table_options(spark, name, [layout.DESCRIPTION, layout.EXPIRATION_DAYS]).collect()}
    assert got == {layout.DESCRIPTION: "it's a test", layout.EXPIRATION_DAYS: "60"}


def test_ingest_time_loads_append_hour_partitions(spark, records):
    db = run_database(spark, "ingest_test")
    name = f"{db}.by_ingest"
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    for day in days:
        batch = records.filter(F.to_date("timestamp") == F.lit(day))
        loaded_at = dt.datetime.combine(day, dt.time(0)) + dt.timedelta(days=1, hours=2, minutes=17)
        layout.partition_by_ingest_time(batch, loaded_at, name, expiration_days=3, require_filter=True)
    with pytest.raises(layout.PartitionFilterRequired):
        layout.scan_partitioned(spark, name)
    hours = sorted(r[0] for r in layout.scan_partitioned(spark, name, dt.datetime(2024, 1, 1), on="ingest_hour")
                   .select("ingest_hour").distinct().collect())
    assert hours == [dt.datetime(2024, 1, 6, 2), dt.datetime(2024, 1, 7, 2)]
    options = {r[0]: r[1] for r in layout.table_options(spark, name, [layout.EXPIRATION_DAYS]).collect()}
    assert options == {layout.EXPIRATION_DAYS: "3"}
    expected = records.filter(F.to_date("timestamp").isin(*days)).count()
    assert layout.scan_partitioned(spark, name, dt.datetime(2024, 1, 1), on="ingest_hour").count() == expected
