"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless.  The classifier minimises the
non-negative positive-unlabelled risk: the loss of unlabelled texts as
negatives, less the share of it that the known proportion of toxic texts
among them explains, never letting that difference fall below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.learning import about, fold, sigmoid, with_label
from lakeshore.llm.storage import Workspace
from lakeshore.llm.words import Words, chunks, mix, words_of
from lakeshore.session import read_table

MAX_TOXIC = 4_000          # toxic examples used for fitting
MAX_UNLABELLED = 8_000     # unlabelled texts used for fitting
PREFIXES = (4, 5, 6, 7, 8, 1 << 30)  # bytes of a word that make a term; the last takes whole words
LEAST_DOCS, LEAST_LIFT = 3, 2.5  # a term's toxic examples, and its excess over other text
LEAST_RATIO = 12.0         # of that excess as a log-likelihood ratio; chance reaches it for one term in 2,000
COUNT_CAP = 4.0            # of the logarithm of a term's count
PENALTY = 1.0              # on squared weights, for one example
STEPS, STEP_SIZE = 600, 0.03
THRESHOLD = 0.3


def terms_of(words: Words) -> list[np.ndarray]:
    """Hashes of each word's prefixes and of the word itself, one array per length."""
    return [mix(words.hash_bytes(words.starts, np.minimum(words.ends, words.starts + size)) + np.uint64(i))
            for i, size in enumerate(PREFIXES)]


@dataclass
class ToxicityModel:
    """Weights of sorted term hashes, of the text's length, and a constant."""

    terms: np.ndarray
    weights: np.ndarray
    length: float = 0.0
    constant: float = 0.0

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, dtype=bool)  # passes every known term and few others
        self.maybe[(self.terms & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known terms of a chunk: text, term and the capped logarithm of its count."""
        rows, found = [], []
        for hashes in terms_of(words):
            at = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.terms, hashes[at]), max(len(self.terms) - 1, 0))
            known = self.terms[place] == hashes[at] if len(self.terms) else np.zeros(0, dtype=bool)
            rows.append(np.searchsorted(words.first, at[known], side="right") - 1)
            found.append(place[known])
        size = max(len(self.terms), 1)
        pairs, n = np.unique(np.concatenate(rows) * size + np.concatenate(found), return_counts=True)
        return pairs // size, pairs % size, np.minimum(np.log2(1 + n), COUNT_CAP)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for _, part in chunks(texts):
            words = words_of(part)
            rows, terms, values = self.counts(words)
            total = np.bincount(rows, self.weights[terms] * values, len(part))
            out.append(sigmoid(total + self.length * np.log1p(words.counts) + self.constant))
        return np.concatenate(out) if out else np.zeros(0)


def fit_weights(model: ToxicityModel, toxic: pa.Array, unlabelled: pa.Array, prior: float) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled logistic risk over the model's terms."""

    def table(texts: pa.Array):
        rows, terms, values, lengths = [], [], [], []
        for at, part in chunks(texts):
            words = words_of(part)
            r, t, v = model.counts(words)
            rows.append(r + at)
            terms.append(t)
            values.append(v)
            lengths.append(np.log1p(words.counts))
        rows, terms, values = (np.concatenate(x) for x in (rows, terms, values))
        return rows, terms, values, np.concatenate(lengths)

    size = len(model.terms)
    known, others = table(toxic), table(unlabelled)
    centre = others[3].mean()

    def logits(x, w):
        return np.bincount(x[0], w[x[1]] * x[2], len(x[3])) + w[size] * (x[3] - centre) + w[size + 1]

    def slope(x, a):
        return np.concatenate([np.bincount(x[1], a[x[0]] * x[2], size), [a @ (x[3] - centre), a.sum()]])

    w = np.zeros(size + 2)
    w[-1] = np.log(prior / (1 - prior))
    penalty = np.append(np.full(size + 1, PENALTY / len(known[3])), 0)
    mean = spread = np.zeros_like(w)
    for step in range(1, STEPS + 1):
        zk, zo = logits(known, w), logits(others, w)
        as_toxic = -(1 - sigmoid(zk)) / len(zk)
        as_harmless = sigmoid(zk) / len(zk)
        excess = np.logaddexp(0, zo).mean() - prior * np.logaddexp(0, zk).mean()
        if excess >= 0:
            change = slope(known, prior * (as_toxic - as_harmless)) + slope(others, sigmoid(zo) / len(zo))
        else:  # the unlabelled texts are fitted too closely: step back
            change = slope(known, prior * as_harmless) - slope(others, sigmoid(zo) / len(zo))
        change += penalty * w
        mean, spread = 0.9 * mean + 0.1 * change, 0.999 * spread + 0.001 * change**2
        w = w - STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(model.terms, w[:size], float(w[size]), float(w[-1] - w[size] * centre))


def _first_gram(texts: pa.Array) -> pa.Array:
    """The smallest hash of five words of each text, which near copies mostly share."""
    out = []
    for _, part in chunks(texts):
        words = words_of(part)
        grams, first = words.ngrams(5)
        least = np.zeros(len(part), dtype=np.uint64)
        some = words.counts > 0
        if some.any():
            least[some] = np.minimum.reduceat(grams, first[:-1][some])
        out.append(least.view(np.int64))
    return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    out = []
    for _, part in chunks(texts):
        words = words_of(part)
        terms = terms_of(words)
        out += [np.unique(np.concatenate([x[a:b] for x in terms])).view(np.int64)
                for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return pa.array(out, pa.list_(pa.int64()))


def train_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float) -> ToxicityModel:
    """Fit a model from documents, the ids of toxic ones, and the proportion of toxic texts among all.

    Fitting reads at most about MAX_TOXIC and MAX_UNLABELLED texts, chosen by
    a hash of their ids.  Near copies of a text count once, so that a text
    copied many times cannot make its ordinary words look toxic.  A term
    needs only a few toxic examples if its excess over other text is no
    accident, so words of a small group of toxic texts are learned too; the
    penalty on weights restrains rare terms.  Without toxic examples every
    text scores the prior.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    chosen = about(toxic_ids.where("doc_id IS NOT NULL").select("doc_id").distinct(), MAX_TOXIC).withColumn("toxic", F.lit(True))
    sample = with_label(docs, chosen).union(about(docs.select("doc_id", "text"), MAX_UNLABELLED).withColumn("toxic", F.lit(False)))
    sample = sample.where("text IS NOT NULL").withColumn("copy", F.arrow_udf(_first_gram, "long")("text"))
    sample = work.keep(sample.groupBy("toxic", "copy").agg(F.min(F.struct("doc_id", "text")).alias("x")).select("toxic", "x.text"))
    sizes = dict(sample.groupBy("toxic").count().collect())
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, float(np.log(prior / (1 - prior))))
    seen = sample.select("toxic", F.explode(F.arrow_udf(_distinct_terms, "array<long>")("text")).alias("term"))
    seen = seen.groupBy("term").agg(F.count_if("toxic").alias("known"), F.count_if(~F.col("toxic")).alias("others"))
    lift = F.col("known") / sizes[True] / ((F.col("others") + 2) / sizes[False])
    share = sizes[True] / (sizes[True] + sizes[False])
    by_chance = (F.col("known") + F.col("others")) * share
    ratio = 2 * (F.col("known") * F.log(F.col("known") / by_chance)
                 + F.col("others") * F.log(F.greatest("others", F.lit(1)) / (by_chance * (1 / share - 1))))
    terms = (seen.where((F.col("known") >= LEAST_DOCS) & (lift > LEAST_LIFT)).where(ratio >= LEAST_RATIO)
             .select("term").toArrow()["term"].to_numpy())
    model = ToxicityModel(np.sort(terms.view(np.uint64)), np.zeros(len(terms)))
    texts = [sample.where(F.col("toxic") == flag).select("text").toArrow()["text"].combine_chunks() for flag in (True, False)]
    return fit_weights(model, *texts, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents, from the text alone; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned without the labels of one fold in four."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 4) == 2
    known = labels.where(~held_out & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity(docs.where(~held_out), known.where("toxic = 1"), prior)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
