"""Small relational operators and column functions, each against the rows it should give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore import functions as fn
from lakeshore.operators import relational as rel


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, "3.10.1", "7", [1, 2], [("a", 1), ("b", 2)], ("eu", 5)), (2, "3.1", "x", [1, 2], [], None),
            (3, None, None, [2, 1], None, ("us", 6)), (4, "?", "8", None, [("c", 3)], ("eu", 7))]
    return spark.createDataFrame(data, "id int, v string, n string, tags array<int>, parts array<struct<k:string,m:int>>, place struct<area:string,code:int>")


def ids(df) -> list[int]:
    return sorted(r["id"] for r in df.collect())


def test_projections(rows):
    assert [tuple(r) for r in rel.project_nested(rows, {"id": "id", "area": "place.area"}).collect()] == [(1, "eu"), (2, None), (3, "us"), (4, "eu")]
    assert [tuple(r) for r in rel.cast_row(rows, {"id": "bigint", "n": "int"}).collect()] == [(1, 7), (2, None), (3, None), (4, 8)]
    assert [tuple(r) for r in rel.flatten_records(rows, "parts", ["id"]).collect()] == [(1, "a", 1), (1, "b", 2), (4, "c", 3)]


def test_filters(rows):
    assert ids(rel.filter_between(rows, "id", 2, 3)) == [2, 3]
    assert ids(rel.filter_between(rows, "id", 3, 2)) == []
    assert ids(rel.filter_not_null(rows, "v")) == [1, 2, 4]
    assert ids(rel.filter_not_sentinel(rows, "v", "?")) == [1, 2, 3]
    assert ids(rel.filter_prefix(rows, "v", "3.10")) == [1]


def test_joins_groups_and_sorts(rows, spark):
    names = spark.createDataFrame([("eu", "Europe"), ("eu", "Union"), (None, "none")], "area string, name string")
    areas = rel.project_nested(rows, {"id": "id", "area": "place.area"})
    assert ids(rel.inner_join(areas, names, "area")) == [1, 1, 4, 4]
    assert {tuple(r) for r in rel.count_by_keys(areas, ["area"]).collect()} == {("eu", 2), ("us", 1), (None, 1)}
    assert {(tuple(r["tags"] or ()), r["total"]) for r in rel.group_by_array(rows, ["tags"], {"total": "id"}).collect()} == {((1, 2), 3), ((2, 1), 3), ((), 4)}
    assert [r["id"] for r in rel.order_by(rows, [F.desc("v"), "id"]).collect()] == [4, 1, 2, 3]


def test_text_and_time(spark):
    at = dt.datetime(2024, 3, 9, 17, 5, 6, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([("Straße a.b", at, "2024-03-09 17:05", "soon")], "t string, at timestamp, good string, bad string").select(
        fn.str_upper("t"), fn.str_lower("t"), fn.str_replace("t", ".", "-"), fn.str_contains("t", "a.b"), fn.str_format("%s/%05d", "t", F.lit(7)),
        fn.time_format(fn.time_trunc("at", "month"), "yyyy-MM-dd HH:mm"), fn.time_format("at", "MM/dd/yyyy HH:mm:ss"),
        fn.time_format(fn.time_parse("good", "yyyy-MM-dd HH:mm"), "HH.mm"), fn.time_parse("bad", "yyyy-MM-dd HH:mm")).first()
    assert tuple(row) == ("STRASSE A.B", "straße a.b", "Straße a-b", True, "Straße a.b/00007", "2024-03-01 00:00", "03/09/2024 17:05:06", "17.05", None)
    with pytest.raises(ValueError, match="unit"):
        fn.time_trunc("at", "week")
