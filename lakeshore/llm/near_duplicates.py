"""Similarity join of documents on word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches the threshold.  MinHash banding finds candidates with one shuffle on
band hashes; every link is then verified on the full n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.storage import Workspace
from lakeshore.llm.words import SpanHasher, chunks, mix, words_of
from lakeshore.session import read_table

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.998         # of pairs exactly at the threshold; more similar pairs are found more surely
MAX_HASHES = 192       # hash functions a signature may use
BLOCK_DOCS = 400         # distinct texts of a block; a task compares two blocks
BLOCK_NGRAMS = 1_000_000


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    Of the shapes within ``max_hashes`` hash functions, the one with the most
    rows per band gives the fewest false candidates.
    """
    for rows in range(max_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold ** rows))))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall; allow more hash functions")


def band_hashes(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band for every text that has n-grams (texts x bands)."""
    draw = np.random.default_rng(7)
    scale = draw.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(0, 2**32, bands * rows, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        joined = np.full(len(first) - 1, band + 1, dtype=np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            joined = mix(joined * np.uint64(31) + np.minimum.reduceat(short * scale[k] + shift[k], first[:-1]))
        out[:, band] = joined
    return out


def signatures(docs: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """Per document: a 128-bit hash of its word sequence, its n-gram count and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                words = words_of(texts)
                grams, first = words.ngrams(ngram)
                some = words.counts > 0
                hashes = np.zeros((len(texts), bands), dtype=np.uint64)
                if len(grams):
                    hashes[some] = band_hashes(grams, np.append(first[:-1][some], first[-1]), bands, rows)
                whole = [SpanHasher(x)(words.first[:-1], words.first[1:]) for x in (words.hashes, mix(~words.hashes))]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(at, len(texts)),
                    "text_a": pa.array(whole[0].view(np.int64)), "text_b": pa.array(whole[1].view(np.int64)),
                    "n_grams": pa.array(np.diff(first)),
                    "bands": pa.ListArray.from_arrays(
                        np.arange(0, bands * len(texts) + 1, bands, dtype=np.int32), pa.array(hashes.view(np.int64).ravel())),
                })

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, text_a long, text_b long, n_grams long, bands array<long>")


def links_within(ngram: int, threshold: float):
    """A function that verifies all pairs of one block of texts, or between two blocks.

    Shared n-grams are counted by multiplying a texts x n-grams table with
    itself; only n-grams that occur in two texts are columns.  Returns, for
    every linked text, its number of links (copies counted) and the smallest
    id it is connected to here.
    """

    def verify(table: pa.Table) -> pa.Table:
        ids, keep = np.unique(table["doc_id"].to_numpy(), return_index=True)
        copies = table["copies"].to_numpy()[keep]
        block = table["block"].to_numpy()[keep]
        texts = table["text"].combine_chunks().take(pa.array(keep))
        sets: list[np.ndarray] = []
        for _, part in chunks(texts):
            grams, first = words_of(part).ngrams(ngram)
            sets += [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        column = (np.cumsum(seen > 1) - 1)[column[shared]]
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        width = 2048
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [low, low + width])
            held = np.zeros((len(sets), width), dtype=np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            common += held @ held.T
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        if table["low"][0].as_py() != table["high"][0].as_py():  # even where one of the two blocks has no texts
            linked &= block[:, None] != block
        label = np.arange(len(ids))
        while True:
            least = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1))
            if (least == label).all():
                break
            label = least
        some = linked.any(axis=1)
        return pa.table({"doc_id": ids[some], "links": (linked @ copies)[some].astype(np.int64), "root": ids[label[some]]})

    return verify


def similarity_join(docs: DataFrame, ngram: int = NGRAM, threshold: float = THRESHOLD, recall: float = RECALL,
                    max_hashes: int = MAX_HASHES) -> DataFrame:
    """Class and number of links of every document.

    Returns doc_id, class_id (smallest doc_id connected to it through links;
    its own where it has none), n_links (other documents whose n-gram sets
    are at least ``threshold`` similar, copies included) and n_copies
    (documents with the same word sequence, itself included).

    Documents without words link to nothing.  A text shorter than ``ngram``
    words has its whole word run as its only n-gram.  Repeated rows count as
    copies; a document without an id gets its group's class.  An empty table
    gives an empty result.  Columns other than doc_id and text are ignored.

    Texts are compared once per distinct word sequence, so a group of exact
    copies costs one text however large it is.  Texts that share a band are
    gathered into clusters; each cluster is compared in blocks of bounded
    size, and pairs stay inside the tasks that count them.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    bands, rows = choose_bands(threshold, recall, max_hashes)
    signed = work.keep(signatures(docs, ngram, bands, rows))
    texts = work.keep(
        signed.where("n_grams > 0 AND doc_id IS NOT NULL").groupBy("text_a", "text_b")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
             F.min_by("bands", "doc_id").alias("bands"), F.max("n_grams").alias("n_grams")))

    banded = texts.select("first_id", F.explode("bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    clusters = components(banded.join(meeting, "band").select("first_id", "hub"), work)

    members = texts.select("first_id", "copies", "n_grams").join(
        clusters.union(clusters.select("component", "component").distinct()).toDF("first_id", "cluster"), "first_id")
    sized = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_grams") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    placed = members.join(sized, "cluster").withColumn("block", F.expr("cast(pmod(xxhash64(first_id), blocks) AS int)"))
    # A text meets every block of its cluster once, in the task of that pair of blocks.
    paired = (docs.select("doc_id", "text").hint("merge")
              .join(placed.withColumnRenamed("first_id", "doc_id"), "doc_id")
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "doc_id", "copies", "block", "text"))
    found = work.keep(paired.groupBy("cluster", "low", "high")
                      .applyInArrow(links_within(ngram, threshold), "doc_id long, links long, root long"))

    classes = components(found.select("doc_id", "root"), work)
    per_text = work.keep(
        texts.select("text_a", "text_b", "first_id", "copies")
        .join(found.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links")), "first_id", "left")
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("text_a", "text_b", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                F.coalesce("component", "first_id").alias("class_id")))
    for used in (texts, clusters, found, classes):
        work.drop(used)
    return (signed.select("doc_id", F.expr("if(n_grams > 0, text_a, null)").alias("text_a"), "text_b")
            .join(per_text, ["text_a", "text_b"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("copies", F.lit(1)).alias("n_copies")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without all but the smallest id of each class; other columns pass through.

    Of repeated rows with the same id and text one stays.  An id stands for
    one document: where it goes, all rows that carry it go.
    """
    spare = similarity_join(docs, **options).where("doc_id != class_id").select("doc_id").distinct()
    return docs.hint("merge").join(spare, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word n-grams, similarity 0.8 or more."""
    return similarity_join(read_table(spark, root, "documents"))
