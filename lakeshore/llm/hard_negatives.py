"""Hard negatives: the rows of another label that come closest to an anchor without passing its positives.

Scores are exact integer inner products.  Vectors are split into residues
modulo several small primes, whose products are exact in 32-bit floats; the
signed score is put together again from the residues of the products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import Workspace

ROWS = 16_384      # rows and
ANCHORS = 8_192    # anchors that one task compares at a time
MAX_TASKS = 20_000
WIDTH = 4_096      # components multiplied in one go
LARGEST = 2.0**48  # scores stay below, so that a score and a row's place fit in one long
TILE = 1 << 21     # scores held at once


def primes_for(width: int, bound: float) -> list[int]:
    """Odd primes whose product exceeds twice the bound, small enough for exact products of ``width`` components."""
    limit, chosen, reach = int((2**24 / width) ** 0.5), [], 1
    for n in range(min(limit, 1 << 12), 2, -1):
        if reach > 2 * bound + 1:
            break
        if all(n % k for k in range(2, int(n**0.5) + 1)):
            chosen.append(n)
            reach *= n
    return chosen


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2 of whole numbers held as floats."""
    return values - prime * np.rint(values / prime)


class ExactProduct:
    """Inner products of whole-number rows with those of a fixed matrix."""

    def __init__(self, rows: np.ndarray, bound: float) -> None:
        self.parts = []
        for low in range(0, rows.shape[1], WIDTH):
            part = rows[:, low:low + WIDTH]
            primes = primes_for(part.shape[1], bound)
            self.parts.append((low, primes, [balanced(part, p).astype(np.float32) for p in primes]))
        self.n = len(rows)

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        """Scores of some anchors with all rows (anchors x rows, as 64-bit integers)."""
        total = np.zeros((len(anchors), self.n))
        for low, primes, residues in self.parts:
            value, reach = np.zeros((len(anchors), self.n)), 1
            for prime, residue in zip(primes, residues, strict=True):
                product = balanced(anchors[:, low:low + WIDTH], prime).astype(np.float32) @ residue.T
                digit = balanced(balanced(product.astype(np.float64), prime) - balanced(value, prime), prime)
                value += reach * balanced(digit * pow(reach, -1, prime), prime)
                reach *= prime
            total += value
        return total.astype(np.int64)


def whole_numbers(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Vectors as rows of floor(scale * x), shorter ones filled up with zeros."""
    column = vectors.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return out


def compared(rows: pa.Table, anchors: pa.Table, scale: float) -> Iterator[tuple[slice, np.ndarray]]:
    """Keys of all rows for some anchors at a time: higher keys come first, by score and then by smaller place."""
    width = max(int(np.diff(x["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for x in (rows, anchors))
    held, asked = (whole_numbers(x["vector"], scale, width) for x in (rows, anchors))
    bound = float(np.linalg.norm(held, axis=1).max() * np.linalg.norm(asked, axis=1).max()) * 1.001 + 1
    if bound >= LARGEST:
        raise ValueError(f"scores may reach {bound:.3g}, more than {LARGEST:.3g}; use a smaller scale")
    product, place = ExactProduct(held, bound), len(held) - 1 - np.arange(len(held))
    step = max(1, TILE // len(held))
    for low in range(0, len(asked), step):
        part = slice(low, low + step)
        yield part, product(asked[part]) * len(held) + place


NONE = np.iinfo(np.int64).min


def nearest_alike(k: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function giving the k best rows of the anchor's own label in one block of rows."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [pa.table({x: pa.array([], pa.int64()) for x in ("anchor_id", "positive_id", "positive_score")})]
        labels = anchors["label"].to_numpy()
        for label in np.unique(labels) if len(rows) else ():
            own, asked = rows.filter(pa.array(rows["label"].to_numpy() == label)).sort_by("vec_id"), anchors.filter(pa.array(labels == label))
            if not len(own):
                continue
            ids, anchor_ids = own["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            for part, keys in compared(own, asked, scale):
                keys[anchor_ids[part, None] == ids] = NONE
                best = np.partition(keys, max(0, len(ids) - k), axis=1)[:, -k:]
                anchor, rank = np.nonzero(best != NONE)
                chosen = best[anchor, rank]
                out.append(pa.table({"anchor_id": anchor_ids[part][anchor], "positive_id": ids[len(ids) - 1 - chosen % len(ids)],
                                     "positive_score": chosen // len(ids)}))
        return pa.concat_tables(out)

    return find


def nearest_below(k: int, scale: float, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function giving, per anchor and positive, the k best rows of other labels in the window under the positive's score."""

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        out = [pa.table({x: pa.array([], pa.int64()) for x in names})]
        if len(rows) and len(anchors):
            rows = rows.sort_by("vec_id")
            ids, n = rows["vec_id"].to_numpy(), len(rows)
            anchor_ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            positives = anchors["positives"].combine_chunks()
            first, pairs = positives.offsets.to_numpy() - positives.offsets[0].as_py(), positives.flatten()
            positive_ids, scores = (pairs.field(x).to_numpy() for x in ("positive_id", "positive_score"))
            for part, keys in compared(rows, anchors, scale):
                keys[labels[part, None] == rows["label"].to_numpy()] = NONE
                keys.sort(axis=1)
                anchor = np.repeat(np.arange(len(labels))[part], np.diff(first)[part])
                pair = np.arange(first[:-1][part][0], first[1:][part][-1])
                above = (most * scores[pair] // 100 + 1) * n
                ends = np.array([np.searchsorted(keys[a - part.start], x) for a, x in zip(anchor, above, strict=True)], dtype=np.int64)
                places = ends[:, None] - 1 - np.arange(k)
                found = np.where(places >= 0, keys[anchor[:, None] - part.start, np.maximum(places, 0)], NONE)
                at, rank = np.nonzero((found != NONE) & (100 * (found // n) >= least * scores[pair, None]))
                chosen = found[at, rank]
                out.append(pa.table(dict(zip(names, (anchor_ids[anchor[at]], positive_ids[pair[at]], scores[pair[at]],
                                                     ids[n - 1 - chosen % n], chosen // n), strict=True))))
        return pa.concat_tables(out)

    return find


def first_rows(found: DataFrame, group: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The k best rows of each group with their rank; most others go before the shuffle."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, scale: float = 256.0, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, rows_at_once: int = ROWS, anchors_at_once: int = ANCHORS) -> DataFrame:
    """For each anchor and each of its positives, close rows of other labels.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is the condition
    that picks the anchors.  Components count as floor(scale * x), and a
    score is the inner product of two vectors; higher scores come first, then
    smaller ids.  An anchor's positives are its first ``positives`` other
    rows of the same label.  Its negatives for a positive are the first
    ``negatives`` rows of other labels that score from ``least`` to ``most``
    per cent of the positive.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    All rows are compared with all anchors, block by block.  Rows with a null
    or non-finite part are left out.  Rows that share a vec_id count once,
    by the smallest label and vector.  Missing components of shorter vectors
    are zeros.  Scores that could pass 2**48 raise an error.  Other columns
    are ignored.
    """
    work = Workspace(vectors.sparkSession, "hard_negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = work.keep(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
                     .select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
                     .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("x")).select("vec_id", "x.*"))
    asking = rows.where("asks")
    sizes = [max(1, -(-count // most_rows)) for count, most_rows in ((rows.count(), rows_at_once), (asking.count(), anchors_at_once))]
    tasks = min(4 * sizes[0] * sizes[1], MAX_TASKS)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def cells(side: DataFrame, of_rows: Column, of_anchors: Column):
        """One side of the comparison, copied to each block of the other."""
        return (side.withColumn("row_block", of_rows).withColumn("anchor_block", of_anchors)
                .repartition(tasks, "row_block", "anchor_block").groupBy("row_block", "anchor_block"))

    dealt = cells(rows.drop("asks"), block(sizes[0]), every(sizes[1]))
    alike = dealt.cogroup(cells(asking.drop("asks"), every(sizes[0]), block(sizes[1]))).applyInArrow(
        nearest_alike(positives, scale), "anchor_id long, positive_id long, positive_score long")
    pairs = (first_rows(alike, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    paired = work.keep(asking.drop("asks").join(pairs, "vec_id"))
    below = dealt.cogroup(cells(paired, every(sizes[0]), block(sizes[1]))).applyInArrow(
        nearest_below(negatives, scale, least, most),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first_rows(below, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
