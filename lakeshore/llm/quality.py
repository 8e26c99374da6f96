"""Quality scores learned from preferences between documents.

A Bradley-Terry model gives every document a strength such that the logistic
of the difference predicts which of two is preferred.  Strengths are linear in
features of a text's shape: capitals, symbols, repeated words and the like.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.learning import about, fold, sigmoid, with_label
from lakeshore.llm.storage import Workspace
from lakeshore.llm.words import chunks, text_bytes, words_of
from lakeshore.session import read_table

MAX_EXAMPLES = 20_000   # labelled documents used for fitting
PAIRS = 20_000          # preferences drawn among them
STEPS, STEP_SIZE, PENALTY = 500, 0.5, 1e-4
THRESHOLD = 0.3         # score of a document that is only just kept
TAIL = 0.005            # share of either class left beyond its quantile when the cut is placed

# Character groups whose shares describe a text; all other bytes are group 0.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "!?", "|", "#$%&*@^~=+<>{}[]\\/_", "0123456789", " \t", "\n", ".,;:")
GROUP_OF = np.zeros(256, dtype=np.int64)
for number, characters in enumerate(GROUPS, 1):
    GROUP_OF[[ord(c) for c in characters]] = number
N_FEATURES = 2 * 9 + 2


def shape_features(texts: pa.Array) -> np.ndarray:
    """Features of each text (texts x N_FEATURES); all zero for an empty text."""
    out = [np.zeros((0, N_FEATURES))]
    for _, part in chunks(texts):
        data, offsets = text_bytes(part)
        words = words_of(part)
        sizes, width = np.diff(offsets), len(GROUPS) + 1
        counts = np.bincount(np.repeat(np.arange(len(part)) * width, sizes) + GROUP_OF[data],
                             minlength=len(part) * width).reshape(-1, width)
        rows = words.rows
        again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))
        repeated = np.bincount(rows[again], minlength=len(part))
        size, n_words = np.maximum(sizes, 1), np.maximum(words.counts, 1)
        shares = np.column_stack([counts[:, 1] / np.maximum(counts[:, 1] + counts[:, 2], 1),
                                  counts[:, 3:] / size[:, None], repeated / n_words])
        out.append(np.column_stack([shares, np.sqrt(shares), np.log1p(words.counts), sizes / n_words]))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Weights of the features; ``cut`` is the strength that scores THRESHOLD and ``width`` that of a unit step."""

    weights: np.ndarray
    cut: float = 0.0
    width: float = 1.0

    def strength(self, texts: pa.Array) -> np.ndarray:
        return shape_features(texts) @ self.weights


def fit_preferences(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights under which good documents win their comparisons with poor ones.

    Logistic loss on feature differences of randomly drawn pairs.
    """
    draw = np.random.default_rng(0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return np.zeros(features.shape[1])
    scale = features.std(axis=0) + 1e-6
    gap = (features[draw.choice(better, PAIRS)] - features[draw.choice(worse, PAIRS)]) / scale
    weights = np.zeros(features.shape[1])
    for _ in range(STEPS):
        weights += STEP_SIZE * (gap.T @ sigmoid(-(gap @ weights)) / PAIRS - PENALTY * weights)
    return weights / scale


def _strengths(docs: DataFrame, model: QualityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def strength(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.strength(texts))

    return strength(F.coalesce("text", F.lit("")))


def train_quality(docs: DataFrame, labels: DataFrame) -> tuple[QualityModel, DataFrame]:
    """Fit a model from (doc_id, quality 0 or 1) rows; also return the strength of every document.

    Weights come from at most about MAX_EXAMPLES labelled texts, chosen by a
    hash of their ids.  The cut lies midway between an upper quantile of the
    strengths of all poor documents and a lower one of all good documents.
    Without labels of both classes all documents score alike and are kept.
    """
    work = Workspace(docs.sparkSession, "quality")
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(shape_features(texts)), pa.list_(pa.float64()))

    examples = with_label(docs, about(labels, MAX_EXAMPLES)).select("quality", describe(F.coalesce("text", F.lit(""))).alias("x")).toArrow()
    features = np.array(examples["x"].to_pylist()).reshape(-1, N_FEATURES)
    model = QualityModel(fit_preferences(features, examples["quality"].to_numpy() == 1))
    strengths = work.keep(docs.select("doc_id", _strengths(docs, model).alias("strength")))
    tails = {quality: (low if quality == 1 else high) for quality, low, high in
             strengths.join(labels, "doc_id").groupBy("quality").agg(
                 F.percentile_approx("strength", TAIL, 100_000), F.percentile_approx("strength", 1 - TAIL, 100_000)).collect()}
    if len(tails) == 2 and model.weights.any():
        model.cut, model.width = (tails[0] + tails[1]) / 2, max(abs(tails[1] - tails[0]) / 4, 1e-6)
    else:
        model.cut = -1.0
    return model, strengths


def quality_score(strength, model: QualityModel):
    """A strength as a score from 0 to 1, THRESHOLD at the cut."""
    shift = float(np.log(THRESHOLD / (1 - THRESHOLD)))
    return 1 / (1 + F.exp(-(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), (strength - model.cut) / model.width)) + shift)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality reaches the cut, with all their columns and without a shuffle of texts."""
    model, _ = train_quality(docs, labels)
    return docs.where(quality_score(_strengths(docs, model), model) >= THRESHOLD)


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels outside the held-out fold."""
    return labels.where(fold("doc_id", 5) != 0)


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned without the labels of one fold in five."""
    model, strengths = train_quality(read_table(spark, root, "documents"), training_labels(read_table(spark, root, "labels")))
    scored = strengths.withColumn("score", quality_score(F.col("strength"), model))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
