"""Held-out accuracy of the classifiers, and the whole pipeline.  Insults and noise are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from made_up import SCHEMA, prose, rows
from pyspark.sql import functions as F

from lakeshore.llm.quality import keep_good, run_quality, train_quality
from lakeshore.llm.toxicity import score_toxicity, train_toxicity


def test_toxicity_is_learned_from_toxic_and_unlabelled_texts(spark, odd_docs, no_docs):
    draw = random.Random(4)
    texts = []
    for i in range(900):
        words = prose(i, draw.randint(10, 80))
        if i % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "snark" + draw.choice(["led", "ish", "ton", "ery", "ful"]))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    known = docs.where("doc_id % 5 = 0 AND doc_id < 450").select("doc_id")
    model = train_toxicity(docs.where("doc_id < 700"), known, 0.2)
    scored = score_toxicity(docs, model).where("doc_id >= 700").select((F.col("doc_id") % 5 == 0).alias("toxic"), (F.col("toxicity") >= 0.3).alias("found"))
    assert scored.where("toxic != found").count() <= 2
    assert score_toxicity(odd_docs, model).where("toxicity BETWEEN 0 AND 1").count() == odd_docs.count()
    assert score_toxicity(no_docs, train_toxicity(no_docs, no_docs, 0.0)).count() == 0


def test_toxicity_of_a_small_group_is_learned(spark):
    draw = random.Random(6)
    texts = []
    for i in range(5000):
        words = prose(i, 20)
        if i % 10 == 0:  # one toxic text in 50 is of a group with insults of its own
            for _ in range(3):
                words.insert(draw.randrange(len(words)), ("zounder" if i % 500 == 0 else "snark") + draw.choice(["led", "ish", "ton"]))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = train_toxicity(docs, docs.where("doc_id % 10 = 0").select("doc_id"), 0.1)
    unseen = [" ".join([*prose(9000 + i, 20), *["zounderish", "zounderton", "zounderled"][:2 + i % 2]]) for i in range(20)]
    scored = score_toxicity(spark.createDataFrame(rows(unseen + [" ".join(prose(9100 + i, 20)) for i in range(200)]), SCHEMA), model)
    assert scored.where("doc_id < 20 AND toxicity >= 0.3").count() == 20
    assert scored.where("doc_id >= 20 AND toxicity >= 0.3").count() <= 2


def test_quality_is_learned_from_preferences(spark, odd_docs, no_docs):
    texts = [" ".join(prose(i, 30)) if i % 4 else " ".join(w.upper() + "!!" for w in prose(i, 30)) for i in range(400)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in keep_good(docs, labels).collect()}
    assert kept == {i for i in range(400) if i % 4}
    unlabelled = labels.where("false")
    assert keep_good(odd_docs, unlabelled).count() == odd_docs.count()
    model, strengths = train_quality(no_docs, labels)
    assert strengths.count() == 0


def test_quality_prediction_follows_the_score(spark, sf001):
    scored = run_quality(spark, sf001)
    assert scored.where("(score >= 0.3) != (predicted = 1)").count() == 0
    assert scored.where("score NOT BETWEEN 0 AND 1").count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = corpus_pipeline.run(spark, sf001)
    ids = docs.select("doc_id").distinct().count()
    total = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.7 * total < ids < 0.95 * total
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == corpus_pipeline.SHARDS
    assert max(sizes) - min(sizes) <= 1
