"""Mixing of sources and sharding along the curve."""

from __future__ import annotations

import math

import pytest
from made_up import SCHEMA, prose
from pyspark.sql import functions as F

from lakeshore.llm.mixing import mix_sources, source_weights
from lakeshore.llm.sharding import hilbert_index, in_shard_order, shard_along_curve, text_bounds
from lakeshore.llm.storage import Workspace


def sized_docs(spark, sizes: dict):
    """One document of ten words for every ten tokens of a source."""
    data = [(i, " ".join(prose(i, 10)), "en", source, 10) for i, source in
            enumerate(source for source, n in sizes.items() for _ in range(n // 10))]
    return spark.createDataFrame(data, SCHEMA)


def test_mixture_meets_its_limits(spark):
    docs = sized_docs(spark, {"big": 8000, "small": 1000, None: 500})
    mixed = mix_sources(docs, repeats=3.0)
    used = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert used["big"] == 800
    assert used[None] in (149, 150)  # the smallest source meets the repetition limit
    weights = {r["source"]: r["mix_weight"] for r in mixed.select("source", "mix_weight").distinct().collect()}
    for source, n in used.items():
        assert n / sum(used.values()) == pytest.approx(weights[source], abs=0.002)
    copies = mixed.groupBy("doc_id", "source").count().groupBy("source").agg(F.min("count").alias("low"), F.max("count").alias("high"))
    assert all(r["low"] >= 1 and r["high"] - r["low"] <= 1 for r in copies.collect())
    assert mixed.groupBy("doc_id", "mix_block").count().where("count > 1").count() == 0
    part = mixed.where("mix_order < 0.5").groupBy("source").count().collect()  # any part holds the sources at their weights
    assert {r["source"]: r["count"] / sum(x["count"] for x in part) for r in part}["big"] == pytest.approx(weights["big"], abs=0.05)


def test_mixture_with_budget_and_entropy(spark):
    docs = sized_docs(spark, {"big": 8000, "small": 1000, "tiny": 500})
    cut = mix_sources(docs, repeats=2.0, budget=3000)
    assert cut.count() == pytest.approx(300, abs=3)
    totals = docs.groupBy("source").agg((F.count("*") * 10).alias("tokens"))
    weights = [r["weight"] for r in source_weights(totals, entropy=0.8, repeats=100.0).collect()]
    assert sum(weights) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8 * math.log(3), abs=1e-4)
    with pytest.raises(ValueError, match="repetitions"):
        source_weights(totals, repeats=2.0, budget=100_000)


def test_mixing_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.select("doc_id", "text").distinct().count() == odd_docs.select("doc_id", "text").distinct().count()
    assert mix_sources(no_docs).count() == 0


@pytest.mark.parametrize(("axes", "bits"), [(2, 3), (3, 2), (4, 1)])
def test_curve_visits_neighbours_in_turn(spark, axes, bits):
    cells = spark.range(1 << axes * bits).select(*[F.expr(f"shiftright(id, {bits * i}) & {(1 << bits) - 1}").alias(f"x{i}") for i in range(axes)])
    path = sorted(cells.select(hilbert_index([F.col(x) for x in cells.columns], bits), "*").collect())
    assert [x[0] for x in path] == list(range(1 << axes * bits))
    assert all(sum(abs(p - q) for p, q in zip(a[1:], b[1:], strict=True)) == 1 for a, b in zip(path, path[1:], strict=False))


def test_shards_are_even_gapless_and_narrow(spark, monkeypatch):
    monkeypatch.setattr("lakeshore.llm.sharding.RUN_ROWS", 20)
    data = [(i, "t", "en" if i % 2 else "de", "hot" if i % 3 == 0 else f"s{i % 7}", i) for i in range(1003)]
    docs = shard_along_curve(spark.createDataFrame(data, SCHEMA), 8)
    found = docs.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots"), F.count_distinct("lang").alias("langs")).collect()
    assert sorted(len(r["slots"]) for r in found) == [125] * 5 + [126] * 3
    assert all(r["slots"] == list(range(len(r["slots"]))) for r in found)
    assert sum(r["langs"] for r in found) <= 10  # a filter on the language skips about half of the shards
    assert in_shard_order(docs).count() == 1003


def test_names_with_a_long_common_start_are_kept_apart(spark):
    names = [f"https://example.com/crawl/{i:03}" for i in range(64)]
    data = [(i, "t", "en", names[i % 64] if i % 2 else names[5], 7) for i in range(4096)]
    docs = shard_along_curve(spark.createDataFrame(data, SCHEMA).repartition(7), 8)
    sources = [r[1] for r in docs.groupBy("shard").agg(F.count_distinct("source")).collect()]
    assert len(sources) == 8 and max(sources) <= 24  # of the 33 sources


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 50, "b": 1, "é": 30, "z": 19}, {f"{i:04}": 1 + i % 3 for i in range(500)}])
def test_text_bounds_are_quantiles(spark, shares):
    values = sorted(x for x, n in shares.items() for _ in range(n))
    docs = spark.createDataFrame([(x,) for x in [*values, None]], "t string").repartition(3)
    expected = [values[-(-k * len(values) // 16) - 1] for k in range(1, 16)]
    assert text_bounds(docs, F.col("t"), 16, Workspace(spark, "bounds")) == expected


def test_sharding_odd_rows(odd_docs, no_docs):
    docs = shard_along_curve(odd_docs, 40)
    assert docs.count() == docs.select("shard", "slot").distinct().count() == odd_docs.count()
    assert shard_along_curve(no_docs, 40).count() == 0
