"""Lines that many documents repeat: menus, notices and licence texts.

Lines are exploded and hashed, distinct documents are counted per hash, and
lines over the threshold go from every document but one.  The remaining
lines are put together again in their old order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.exact_dedup import UPPER
from lakeshore.llm.storage import Workspace
from lakeshore.session import read_table

WHITE = " \t\n\v\f\r"
SHORTEST = 40   # characters of a line that counts; shorter ones repeat by chance
DOCUMENTS = 5   # documents that make a line a repeated one


def lines_of(text: Column | str) -> Column:
    """The lines of a text as an array; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Place and 128-bit hash of every line of some length, outer white space and the case of A-Z aside."""
    line = F.btrim("line", F.lit(WHITE))
    key = F.translate(line, UPPER, UPPER.lower())
    return (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of("text")).alias("place", "line"))
            .where(F.char_length(line) >= shortest)
            .select("doc_id", "version", "place", F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")))


def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the lines at the given places; null where nothing goes."""
    kept = []
    for text, gone in zip(texts.to_pylist(), map(set, places.fill_null([]).to_pylist()), strict=True):
        kept.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else None)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, documents: int = DOCUMENTS) -> DataFrame:
    """Texts without the lines that many documents share: doc_id, text, n_lines (before), n_dropped.

    Lines are equal when they agree apart from outer white space and the case
    of A-Z.  A line of ``shortest`` characters or more that stands in
    ``documents`` documents or more stays only in the largest doc_id holding
    it, there as often as it occurs.

    Null texts count as empty.  Rows that share an id count as one document
    and are returned each.  Rows without an id count for no document, and
    repeated lines go from them.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "line_dedup")
    lines = work.keep(long_lines(docs, shortest))
    common = work.keep(lines.groupBy("hash_a", "hash_b").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keep_id"))
                       .where(F.col("n") >= documents).drop("n"))
    gone = (lines.join(common, ["hash_a", "hash_b"]).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(F.collect_set("place").alias("gone")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("version"))
    changed = F.arrow_udf(without_lines, "string")(F.when(F.col("gone").isNotNull(), F.col("text")), "gone")
    return (texts.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
            .select("doc_id", F.coalesce(changed, "text").alias("text"), F.size(lines_of("text")).cast("long").alias("n_lines"),
                    F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped")))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all documents that stay where repeated ones go, as counts and a digest of the remaining text."""
    return drop_repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
