"""Sources and sinks round-trip through real files, tables and an embedded database."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import if_null, json_extract, json_path, run_clock, time_subtract, year_of
from lakeshore.operators.extend import fan_out, sql_over_frame
from lakeshore.operators.relational import filter_compare, semi_join_list
from lakeshore.operators.tables import create_table, delete_where, truncate_load
from lakeshore.session import read_table, run_database, run_folder
from lakeshore.sources import catalog
from lakeshore.sources.catalog import stats_snapshot_selected
from lakeshore.sources.listing import file_listing


def test_statistics_name_the_tables_that_cannot_be_read(spark):
    db, stats = run_database(spark, "broken_stats"), f"{run_database(spark, 'stats')}.s"
    for name in ("a", "b", "c"):
        spark.range(3).write.saveAsTable(f"{db}.{name}")
    folder = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.b").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    with open(f"{folder}/part-broken.parquet", "w") as file:
        file.write("not a Parquet file")
    day = dt.date(2024, 4, 1)
    with pytest.raises(catalog.TablesNotRead, match=r"\.b$"):
        catalog.stats_snapshot(spark, [db, "missing_database"], day, stats, run_folder(spark, "stats_staging"), skip_failures=True)
    assert {(r["table_name"], r["record_count"]) for r in spark.table(stats).collect()} == {("a", 3), ("c", 3)}


def test_a_second_count_reads_only_changed_files(spark):
    db, store = run_database(spark, "file_counts"), f"{run_database(spark, 'stats')}.files"
    create_table(spark, f"{db}.t", "id BIGINT, p INT", partitioned_by=["p"])
    spark.range(0, 10, 1, 2).selectExpr("id", "cast(id % 2 AS int) AS p").write.insertInto(f"{db}.t")
    spark.range(4).write.saveAsTable(f"{db}.u")
    assert catalog.row_counts_by_file(spark, db, ["t", "u"], store) == {"t": 10, "u": 4}
    folder = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.t").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    for path, _, files in os.walk(folder):  # broken, but unchanged to the eye: reading one again would fail
        for name in files:
            if name.endswith(".parquet"):
                stat = os.stat(f"{path}/{name}")
                with open(f"{path}/{name}", "r+b") as file:
                    file.truncate(3)
                os.utime(f"{path}/{name}", ns=(stat.st_atime_ns, stat.st_mtime_ns))
    time.sleep(1.1)
    spark.range(3).selectExpr("id", "7 AS p").write.insertInto(f"{db}.t")
    stats = catalog.table_stats(spark, db, dt.date(2024, 4, 1), file_counts=store)
    assert {(r["table_name"], r["record_count"]) for r in stats.collect()} == {("t", 13), ("u", 4)}


def test_small_functions(spark):
    df = spark.createDataFrame([('{"a": {"b": [1, 2]}, "c": "x"}', dt.datetime(2024, 3, 1, 1, 0))],
                               "j string, t timestamp")
    row = df.select(json_extract("j", "a struct<b array<int>>, c string").alias("r"), json_path("j", "$.a.b"),
                    year_of("t"), time_subtract("t", 2, "hours"), if_null(F.lit(None).cast("int"), 0),
                    run_clock(dt.date(2024, 4, 1), "date")).first()
    assert row[0]["a"]["b"] == [1, 2] and row[1] == "[1,2]" and row[2] == 2024
    assert row[3] == dt.datetime(2024, 2, 29, 23, 0) and row[4] == 0 and row[5] == dt.date(2024, 4, 1)
    vals = spark.createDataFrame([("a",), ("b",), (" b",), ("c",)], "v string")
    assert sorted(r[0] for r in semi_join_list(vals, "v", "a, b,c").collect()) == [" b", "a", "c"]
    assert filter_compare(vals, "v >= 'b'").count() == 2


def test_sql_over_frame_and_fan_out(spark, sf001):
    nation = read_table(spark, sf001, "nation")
    out = sql_over_frame(spark, "SELECT count(*) AS n FROM {t} WHERE n_regionkey = :r", {"r": 1}, t=nation)
    assert out.first()["n"] == nation.filter("n_regionkey = 1").count()
    seen = []
    fan_out(nation, [lambda d: seen.append(d.count()), lambda d: seen.append(d.select("n_name").distinct().count())])
    assert seen == [nation.count(), nation.select("n_name").distinct().count()]


def test_file_listing_includes_hidden_files(spark, sf001):
    folder = run_folder(spark, "listing_test")
    read_table(spark, sf001, "nation").write.partitionBy("n_regionkey").parquet(folder)
    listed = file_listing(spark, folder).collect()
    on_disk = []
    for base, _, files in os.walk(folder):
        on_disk += [os.path.join(base, f) for f in files]
    assert sorted(r["path"] for r in listed) == sorted(on_disk)
    assert sum(r["size"] for r in listed) == sum(os.path.getsize(p) for p in on_disk)
    assert any(os.path.basename(r["path"]).startswith(("_", ".")) for r in listed)


def test_stats_of_more_tables_than_one_job_counts(spark, sf001, monkeypatch):
    monkeypatch.setattr(catalog, "TABLES_PER_JOB", 2)
    db = run_database(spark, "many_tables")
    for i in range(5):
        spark.range(i).write.saveAsTable(f"{db}.t{i}")
    spark.sql(f"CREATE TABLE {db}.bare (id INT) USING parquet")
    stats = {r["table_name"]: r for r in catalog.table_stats(spark, db, dt.date(2024, 4, 1)).collect()}
    assert {name: r["record_count"] for name, r in stats.items()} == {"bare": 0} | {f"t{i}": i for i in range(5)}
    assert stats["bare"]["size_in_gb"] == 0 and stats["bare"]["last_modified_time"] is None
    assert stats["t4"]["size_in_gb"] > 0 and stats["t4"]["last_modified_time"] is not None


def test_stats_snapshot_rerun_adds_nothing(spark, sf001):
    probe = run_database(spark, "stats_probe")
    for name in ["questions", "answers"]:
        read_table(spark, sf001, name).write.mode("overwrite").saveAsTable(f"{probe}.{name}")
    db = run_database(spark, "stats_test")
    as_of = dt.date(2024, 4, 1)
    first = stats_snapshot_selected(spark, f"{probe},missing", as_of, f"{db}.stats", run_folder(spark, "s1"))
    again = stats_snapshot_selected(spark, probe, as_of, f"{db}.stats", run_folder(spark, "s2"))
    assert first.count() == again.count() == spark.table(f"{db}.stats").count() == 2
    counts = {r["table_name"]: r["record_count"] for r in again.collect()}
    assert counts == {"questions": read_table(spark, sf001, "questions").count(),
                      "answers": read_table(spark, sf001, "answers").count()}
    none = stats_snapshot_selected(spark, f" {probe}", as_of, f"{db}.stats", run_folder(spark, "s3"))
    assert none.count() == 0


def test_command_line_runs_a_job(spark, sf001):
    import pyarrow.parquet as pq

    from lakeshore.__main__ import JOBS, main

    assert "billing_by_month_net" in JOBS
    out = run_folder(spark, "cli_test")
    assert main(["run", "billing_by_month", "--root", sf001, "--out", out]) == 0
    assert pq.read_table(out).num_rows == spark.read.parquet(out).count() > 0
