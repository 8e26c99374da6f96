"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are
compared with it by a sort-merge anti-join, which shuffles the new digests
only, and texts not seen before are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import Workspace
from lakeshore.session import read_table, run_database

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
INDEX_BUCKETS = 64  # a property of a stored index; choose it for the size the index will reach


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A-Z only; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256))


def create_index(spark: SparkSession, table: str, buckets: int = INDEX_BUCKETS) -> None:
    """Create an empty digest index: one row per distinct text with the document that stays."""
    (spark.createDataFrame([], "digest binary, keep_id long").write
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))


def append_new(digests: DataFrame, table: str, buckets: int = INDEX_BUCKETS) -> None:
    """Add the texts of (doc_id, digest) rows that the index lacks.

    Of equal texts in one load the largest doc_id stays; a text that an
    earlier load brought keeps its document.  Loading the same rows again
    adds nothing.
    """
    spark = digests.sparkSession
    fresh = (digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
             .join(spark.table(table).select("digest").hint("merge"), "digest", "left_anti"))
    fresh.write.bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(table)


def deduplicate(docs: DataFrame, table: str, loads: list[Column] | None = None, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Index documents and tell for each whether it stays.

    ``loads`` are conditions on doc_id that split the documents into loads
    added one after the other; a document belongs to the first condition it
    meets (default: one load).  Returns doc_id, keep_id (the document that
    stays for its text), group_size (documents given here with that text),
    kept and text_sha256.

    Null texts equal empty ones.  A repeated row of the id that stays is kept
    as well; rows without an id never stay unless their text has no other
    (then keep_id is null and kept false).  Other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "exact_dedup")
    digests = work.keep(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    rest = F.lit(True)
    for load in [*(loads or []), F.lit(True)]:
        append_new(digests.where(rest & F.coalesce(load, F.lit(False))), table, buckets)
        rest = rest & ~F.coalesce(load, F.lit(False))
        if not loads:
            break
    # Written, so that the join below can split a text that very many documents share.
    groups = work.keep(digests.groupBy("digest").agg(F.count("*").alias("group_size"))
                       .join(spark.table(table), "digest"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Equal texts among all documents, the largest doc_id staying.

    The documents arrive in two loads, newest ids first, so the second is
    compared with what the first left in the index.
    """
    docs = read_table(spark, root, "documents")
    middle = docs.agg(F.expr("(min(doc_id) + max(doc_id)) / 2")).first()[0] or 0
    table = f"{run_database(spark, 'digests')}.seen"
    create_index(spark, table)
    return deduplicate(docs, table, loads=[F.col("doc_id") > middle])
