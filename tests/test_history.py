"""Object generations from notifications, on small built event sets."""

from __future__ import annotations

import datetime as dt

from lakeshore.operators import history as h
from lakeshore.plans.objects import lifecycle_plan, restore_lowest_requests

SCHEMA = ("event_id string, event_type string, bucket string, name string, generation bigint, "
          "storage_class string, size bigint, content_ref string, time_created timestamp, event_time timestamp")
T0 = dt.datetime(2022, 1, 1)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_liveness_restore_and_redeliveries(spark):
    # Made-up storage notifications for the test.
    rows = [
        ("e1", "OBJECT_FINALIZE", "b", "x", 1, "STANDARD", 10, "c1", T0, T0),
        ("e1", "OBJECT_FINALIZE", "b", "x", 1, "STANDARD", 10, "c1", T0, T0),
        ("e2", "OBJECT_FINALIZE", "b", "x", 2, "STANDARD", 20, "c2", T0, T0),
        ("e3", "OBJECT_FINALIZE", "b", "y", 1, "NEARLINE", 5, "c3", T0, T0),
        ("e4", "OBJECT_DELETE", "b", "y", 1, "NEARLINE", 5, "c3", T0, T0),
        ("e5", "OBJECT_METADATA_UPDATE", "b", "z", 1, "standard", 5, "c4", T0, T0),
    ]
    hist = h.generation_history(_events(spark, rows))
    listed = {(r["name"], r["generation"]): r["is_live"] for r in h.version_list(hist).collect()}
    assert listed == {("x", 1): False, ("x", 2): True, ("y", 1): False}
    restored = h.version_restore(hist, restore_lowest_requests(hist)).collect()
    assert [(r["name"], r["generation"], r["restored_from"], r["content_ref"]) for r in restored] == [("x", 3, 1, "c1")]
    purged = h.version_purge(hist, hist.filter("generation = 1 and name = 'x'").select(*h.GENERATION))
    assert sorted((r["name"], r["generation"]) for r in purged.collect()) == [("x", 2), ("y", 1)]


def test_lifecycle_age_boundaries(spark):
    as_of = dt.datetime(2024, 4, 1)
    rows = []
    for i, (cls, days) in enumerate([("STANDARD", 364), ("STANDARD", 365), ("STANDARD", 800),
                                     ("NEARLINE", 729), ("NEARLINE", 730), ("standard", 900)]):
        created = as_of - dt.timedelta(days=days)
        rows.append((f"e{i}", "OBJECT_FINALIZE", "b", f"o{i}", 1, cls, 1, "c", created, created))
    live = h.live_objects(h.generation_history(_events(spark, rows)))
    plan = {r["name"]: (r["age_days"], r["target_class"]) for r in lifecycle_plan(live, as_of).collect()}
    assert plan == {"o1": (365, "NEARLINE"), "o2": (800, "NEARLINE"), "o4": (730, "COLDLINE")}


def test_purge_rewrites_only_the_buckets_it_touches(spark):
    from pyspark.sql import functions as F

    from lakeshore.session import run_database

    rows = [(f"e{b}{g}", "OBJECT_FINALIZE", b, "x", g, "STANDARD", g, f"c{g}", T0, T0)
            for b in ["b1", "b2"] for g in (1, 2, 3)]
    db = run_database(spark, "purge_test")
    table = f"{db}.history"
    h.store_history(h.generation_history(_events(spark, rows)), table)

    def files(bucket):
        return {r[0] for r in spark.table(table).filter(F.col("bucket") == bucket)
                .select(F.input_file_name()).distinct().collect()}

    before = files("b2")
    requests = spark.createDataFrame([("b1", "x", 1), ("b1", "x", 2)], "bucket string, name string, generation bigint")
    h.rewrite_purged(table, requests)
    assert files("b2") == before
    left = sorted((r["bucket"], r["generation"]) for r in spark.table(table).collect())
    assert left == [("b1", 3), ("b2", 1), ("b2", 2), ("b2", 3)]


def test_purge_drops_a_bucket_that_loses_everything(spark):
    from lakeshore.session import run_database

    schema = "bucket string, name string, generation bigint, content_ref string, size bigint, storage_class string, time_created timestamp, gone boolean"
    rows = spark.createDataFrame([(b, "x", g, "c", 1, "S", T0, False) for b, g in (("a'b", 1), ("c", 1), ("c", 2), ("d", 1))], schema)
    table = f"{run_database(spark, 'purge')}.history"
    h.store_history(rows, table)
    left = h.rewrite_purged(table, rows.where("bucket = \"a'b\" OR (bucket = 'c' AND generation = 1)"))
    assert sorted((r["bucket"], r["generation"]) for r in left.collect()) == [("c", 2), ("d", 1)]
