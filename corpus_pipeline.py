"""From raw documents to a training corpus in shards.

Poor documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, sources are mixed to flatter weights, and the
result is laid out in shards along its metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.decontamination import drop_leaked
from lakeshore.llm.mixing import mix_sources
from lakeshore.llm.near_duplicates import drop_near_duplicates
from lakeshore.llm.quality import keep_good, training_labels
from lakeshore.llm.sharding import in_shard_order, shard_along_curve
from lakeshore.llm.storage import Workspace
from lakeshore.session import read_table

REPEATS = 1.25  # how often a small source may be used; every document is used at least once
SHARDS = 40


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return keep_good(docs, training_labels(read_table(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources uses them."""
    return mix_sources(docs, repeats=REPEATS).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot, in files that metadata filters can skip."""
    return in_shard_order(shard_along_curve(docs, SHARDS))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixture", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before has written."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
