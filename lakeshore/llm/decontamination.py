"""Benchmark passages inside training documents, found by winnowing.

Every window of words has a fingerprint: the smallest hash of its k-grams.
Neighbouring windows mostly share theirs, so few fingerprints stand for a
text.  Where a document has a fingerprint of the benchmark, the hit is
extended to the whole windows around it; these are joined with the windows of
the benchmark, and those that overlap are put together to whole shared spans.
Any span of at least ``window`` shared words is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import Workspace
from lakeshore.llm.words import SpanHasher, Words, chunks, mix, words_of
from lakeshore.session import read_table

WINDOW = 10            # shared words that count as a leak
KGRAM = 5              # words per hash that can become a fingerprint
FILTER_BITS = 1 << 26  # bits of each broadcast filter (8 MB), whatever the size of the benchmark
TEXT_KEY = "unhex(sha2(coalesce(text, ''), 256))"


def runs_of(words: Words, n: int) -> np.ndarray:
    """First words of all runs of n words that lie in one text."""
    starts, rows = np.arange(max(0, len(words.hashes) - n + 1)), words.rows
    return starts[rows[starts] == rows[starts + n - 1]]


def fingerprints(words: Words, starts: np.ndarray, window: int, k: int) -> np.ndarray:
    """The smallest k-gram hash of the window of words at each start."""
    hasher = SpanHasher(words.hashes)
    grams = np.arange(max(0, len(words.hashes) - k + 1))
    hashes = hasher(grams, grams + k)
    least = hashes[starts]
    for step in range(1, window - k + 1):
        np.minimum(least, hashes[starts + step], out=least)
    return least


def run_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of runs of words, 128 bits in all."""
    return SpanHasher(words.hashes)(starts, ends), SpanHasher(mix(~words.hashes))(starts, ends)


def benchmark_windows(benchmark: DataFrame, window: int, k: int) -> DataFrame:
    """All windows of the items: item_id, length in words, fingerprint and two hashes.

    An item of fewer words than a window, but not none, is one window; its
    fingerprint is the hash of all its words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                words = words_of(texts)
                short = np.flatnonzero((words.counts > 0) & (words.counts < window))
                full = runs_of(words, window)
                starts = np.concatenate([full, words.first[short]])
                ends = np.concatenate([full + window, words.first[short + 1]])
                one, two = run_hashes(words, starts, ends)
                prints = np.concatenate([fingerprints(words, full, window, k), one[len(full):]])
                yield pa.record_batch({
                    "item_id": batch["item_id"].take(pa.array(at + words.rows[starts])),
                    "length": pa.array(ends - starts),
                    "fingerprint": pa.array(prints.view(np.int64)),
                    "run_a": pa.array(one.view(np.int64)), "run_b": pa.array(two.view(np.int64))})

    return (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
            .mapInArrow(cut, "item_id long, length long, fingerprint long, run_a long, run_b long").distinct())


class HashFilter:
    """Tells which hashes a column may hold: never misses one, and errs seldom while few bits are set.

    Each hash sets two bits.  They are set by a grouped aggregate, so the
    session gets ``bits`` bits at most, however many hashes there are.
    """

    def __init__(self, rows: DataFrame, column: str, bits: int) -> None:
        self.last = np.uint64(bits - 1)
        places = F.explode(F.expr(f"array({column} & {bits - 1}L, shiftrightunsigned({column}, 32) & {bits - 1}L)"))
        found = (rows.select(places.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("slot"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")).toArrow())
        self.slots = np.zeros(max(1, bits // 64), dtype=np.int64)
        self.slots[found["slot"].to_numpy()] = found["bits"].to_numpy()
        self.slots = self.slots.view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        first, second = hashes & self.last, (hashes >> np.uint64(32)) & self.last
        is_set = [self.slots[x >> np.uint64(6)] >> (x & np.uint64(63)) for x in (first, second)]
        return (is_set[0] & is_set[1] & np.uint64(1)).astype(bool)


def candidate_windows(docs: DataFrame, known: DataFrame, window: int, k: int, filter_bits: int) -> DataFrame:
    """Windows of distinct texts that the benchmark probably holds: text_key, first and end word, and two hashes."""
    lengths = sorted(x[0] for x in known.select("length").distinct().collect())  # at most one per word of a window
    filters = docs.sparkSession.sparkContext.broadcast(
        [HashFilter(known, column, filter_bits) for column in ("fingerprint", "run_a")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_print, is_run = filters.value
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                words = words_of(texts)
                for length in lengths:
                    starts = runs_of(words, length)
                    if length == window and len(starts):
                        prints = fingerprints(words, starts, window, k)
                        changes = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
                        starts = starts[np.repeat(is_print(prints[changes]), np.diff(np.append(changes, len(prints))))]
                    starts = starts[is_run(SpanHasher(words.hashes)(starts, starts + length))]
                    if len(starts):
                        one, two = run_hashes(words, starts, starts + length)
                        rows = words.rows[starts]
                        yield pa.record_batch({
                            "text_key": batch["text_key"].take(pa.array(at + rows)),
                            "first": pa.array(starts - words.first[rows]),
                            "end": pa.array(starts - words.first[rows] + length),
                            "run_a": pa.array(one.view(np.int64)), "run_b": pa.array(two.view(np.int64))})

    return (docs.where("text IS NOT NULL").select(F.expr(TEXT_KEY).alias("text_key"), "text")
            .mapInArrow(search, "text_key binary, first long, end long, run_a long, run_b long").distinct())


def leaked_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, k: int = KGRAM,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per distinct text that shares words with the benchmark: text_key and its leaks.

    ``text_key`` is the binary SHA-256 of the text.  The result is written to
    the shared folder, so a later join knows its size.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    known = work.keep(benchmark_windows(benchmark, window, k))
    shared = (candidate_windows(docs, known, window, k, filter_bits)
              .join(known.select("item_id", "run_a", "run_b"), ["run_a", "run_b"])
              .select("text_key", "item_id", "first", "end"))
    in_order = Window.partitionBy("text_key", "item_id").orderBy("first", "end")
    apart = F.coalesce(F.col("first") > F.lag("end").over(in_order), F.lit(True))
    spans = (shared.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
             .groupBy("text_key", "item_id", "span").agg(F.min("first").alias("first"), F.max("end").alias("end")))
    return work.keep(spans.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("first", "end", "item_id"))).alias("leaks")))


def with_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``n_words`` and ``leaks`` to documents: the runs of words that each benchmark item shares with them.

    A leak is (first word, end word, item_id) and covers at least ``window``
    words, or a whole item that is shorter; windows of one item that overlap
    or touch make one leak.  Columns of these two names are replaced, others
    pass through.

    Null and empty texts have no words and no leaks.  Items without an id or
    words match nothing; repeated items count once.  An empty benchmark finds
    nothing.
    """
    found = leaked_texts(docs, benchmark, **options).toDF("__text_key", "__leaks")

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([words_of(part).counts for _, part in chunks(texts)] or [[]]), pa.int64())

    none = F.array().cast("array<struct<first:bigint,end:bigint,item_id:bigint>>")
    return (docs.join(found, F.expr(TEXT_KEY) == F.col("__text_key"), "left")
            .withColumns({"n_words": count_words("text"),
                          "leaks": F.coalesce("__leaks", none)})
            .drop("__text_key", "__leaks"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window of words with the benchmark, with all their columns."""
    found = leaked_texts(docs, benchmark, **options).select(F.col("text_key").alias("__text_key"))
    return docs.join(found, F.expr(TEXT_KEY) == F.col("__text_key"), "left_anti")


def hit_words(leaks: str) -> Column:
    """Number of words covered by at least one span of a column of leaks."""
    return F.expr(f"""aggregate(array_sort({leaks}), struct(0L AS upto, 0L AS hit),
        (s, x) -> struct(greatest(s.upto, x.end) AS upto,
                         s.hit + greatest(0L, x.end - greatest(s.upto, x.first)) AS hit), s -> s.hit)""")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words shared with benchmark passages of ten words, and the items they come from."""
    found = with_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_distinct(F.transform("leaks", lambda x: x["item_id"].cast("string")))
    return (found.withColumns({"n_hit": hit_words("leaks"), "items": F.array_sort(items)})
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
