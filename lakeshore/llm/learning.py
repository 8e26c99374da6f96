"""Helpers shared by the text classifiers: folds, bounded samples and scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, fixed by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def about(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """All rows, or where there are more than ``limit``, about that many chosen by a hash of the key."""
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(10**9)) < int(limit / total * 10**9))


def with_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of a bounded set of (doc_id, label) rows, found in one pass over the documents."""
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
