"""Odd documents: nulls in every column, empty and very long texts, repeated rows, clashing column names."""

from __future__ import annotations

import pytest
from made_up import SCHEMA, prose, rows

OPERATOR_NAMES = ("shard", "slot", "mix_block", "weight", "tokens", "leaks", "secrets", "toxicity", "copies",
                  "cluster", "block", "digest", "label", "value", "strength", "n", "runs")


@pytest.fixture(scope="session")
def odd_docs(spark):
    long = " ".join(prose(1, 60_000))
    data = [*rows(["", None, "!!!", "one", "a b c d", " ".join(prose(2, 40)), " ".join(prose(2, 40)), long]),
            (20, " ".join(prose(3, 30)), None, None, None), (20, " ".join(prose(3, 30)), None, None, None),
            (None, "no id", "en", "s1", 5)]
    return spark.createDataFrame(data, SCHEMA).selectExpr("*", *[f"'x' AS {name}" for name in OPERATOR_NAMES])


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
