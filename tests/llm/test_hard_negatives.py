"""Hard negatives against a comparison of all rows in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm.hard_negatives import ExactProduct, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain(rows: list[tuple], every: int) -> set[tuple]:
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    out = set()
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (_, v) in whole.items()}
        order = sorted((x for x in whole if x != a), key=lambda x: (-scores[x], x))
        for p in [x for x in order if whole[x][0] == label][:5]:
            near = [x for x in order if whole[x][0] != label and 50 * scores[p] <= 100 * scores[x] <= 95 * scores[p]]
            out |= {(a, p, rank + 1, n, scores[p], scores[n]) for rank, n in enumerate(near[:3])}
    return out


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (17, 5)])
def test_negatives_equal_a_full_comparison(spark, blocks):
    draw = random.Random(4)
    centres = [[draw.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(150):
        label = 0 if draw.random() < 0.5 else draw.randint(1, 4)
        vector = [float(np.float32(round(c + draw.gauss(0, 0.25), 1))) for c in centres[draw.randint(0, 3)]]
        rows.append((i, label, vector))
    rows += [(200, None, rows[0][2]), (201, 1, None), (202, 1, [1.0, None, 0.0]), (203, 1, [math.nan, 1.0]), (204, 2, [math.inf]),
             (None, 1, rows[0][2]), (205, 2, []), (210, 0, [0.5]), rows[10], rows[10], (10, 4, rows[9][2]), (220, 9, [0.5, 0.5])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS rank", "'x' AS vector", "2 AS asks", "3 AS row_block")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, rows_at_once=blocks[0], anchors_at_once=blocks[1])
    got = [tuple(r) for r in found.collect()]
    assert set(got) == plain(rows, 10) and len(set(got)) == len(got) > 50
    assert hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0


@pytest.mark.parametrize(("width", "size"), [(1, 2**20), (64, 256), (64, 2**18), (5000, 2**12)])
def test_scores_are_exact(width, size):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-size, size, (7, width)), draw.integers(-size, size, (9, width))
    bound = float(np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max()) + 1
    assert (ExactProduct(b.astype(float), bound)(a.astype(float)) == a @ b.T).all()
    assert (ExactProduct(a.astype(float), bound)(a.astype(float)) == a @ a.T).all()


def test_scores_too_large_for_one_long_raise(spark):
    table = spark.createDataFrame([(0, 1, [1e9]), (1, 1, [1e9]), (2, 2, [1e9])], SCHEMA)
    with pytest.raises(Exception, match="smaller scale"):
        hard_negatives(table, F.col("vec_id") == 0).count()
