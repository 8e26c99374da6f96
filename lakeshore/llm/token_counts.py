"""Token counts of documents under a fixed tokenizer.

White-space separated pieces are looked up in two tiers: a broadcast table of
frequent pieces and their token counts, then a cache that each Python worker
fills by encoding the pieces it misses.  The pieces of texts are never
shuffled, only a short list of common ones from each task.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import read_table

FREQUENT_PIECES = 50_000   # size of the broadcast table; only speed depends on it
TASK_PIECES = 5_000        # common pieces that each task names for it
CACHED_PIECES = 1_000_000  # a worker's cache starts anew beyond this


@cache
def tokenizer(path: str):
    """The tokenizer of a file, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def pieces(text: str) -> list[str]:
    """Parts of a text whose token counts add up to the text's.

    The tokenizer drops white space and never joins text across it, and folds
    case itself; lower-casing plain ASCII here only makes equal pieces more
    common.  Special tokens are case-sensitive, so texts that may hold one
    keep their case.
    """
    if text.isascii() and "<|" not in text:
        text = text.lower()
    return text.replace("\n", " ").split(" ")


class PieceCounts(dict):
    """Token counts by piece; a missing piece is encoded and remembered."""

    def __init__(self, frequent: dict[str, int], path: str) -> None:
        super().__init__(frequent)
        self.frequent, self.encode = frequent, tokenizer(path).encode

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self.encode(piece, add_special_tokens=False).ids)
        return n

    def count(self, text: str | None) -> int:
        if len(self) > CACHED_PIECES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        return sum(map(self.__getitem__, pieces(text))) if text else 0


_WORKER_COUNTS: dict[str, PieceCounts] = {}


def _count_tokens(batches: Iterator[pa.RecordBatch], frequent, path: str) -> Iterator[pa.RecordBatch]:
    counts = _WORKER_COUNTS.get(path)
    if counts is None:  # tasks that follow in this worker go on with its cache
        counts = _WORKER_COUNTS[path] = PieceCounts(frequent.value, path)
    for batch in batches:
        tokens = [counts.count(x.as_py()) for x in batch["text"]]
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": pa.array(tokens, pa.int64())})


def _most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(pieces(text.as_py()))
            if len(seen) > CACHED_PIECES:
                seen = Counter(dict(seen.most_common(FREQUENT_PIECES)))
    common = seen.most_common(TASK_PIECES)
    yield pa.record_batch({"piece": pa.array([x for x, _ in common], pa.string()), "n": pa.array([n for _, n in common], pa.int64())})


def frequent_pieces(docs: DataFrame, path: str) -> dict[str, int]:
    """Token counts of the most common pieces of all documents.

    Every task returns its own most common pieces, a list of bounded length,
    and Spark adds the lists up; only the first of the sums reach the driver.
    """
    seen = docs.where("text IS NOT NULL").select("text").mapInArrow(_most_common, "piece string, n long")
    sums = seen.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES)
    common = [r["piece"] for r in sums.collect()]
    found = tokenizer(path).encode_batch(common, add_special_tokens=False)
    return {piece: len(x.ids) for piece, x in zip(common, found, strict=True)}


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """UTF-8 bytes and tokens of every text: (doc_id, n_bytes, n_tokens).

    Counts equal those of the tokenizer file at ``path`` (which every
    executor must be able to read) on the whole text, without begin, end or
    other added tokens.  Null and empty texts have zero of both.  Every row
    is counted by itself, repeated rows too; other columns are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, path))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text").mapInArrow(
        partial(_count_tokens, frequent=frequent, path=path), "doc_id long, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
