"""Extension points for user code, and SQL over intermediate results.

User functions run in Python workers on Arrow batches: whole partitions
for flat maps, Arrow-backed columns for row maps, and groups for reduces.
The group reduce is combiner-shaped (create, merge, finish), so a key
holding a large share of the rows is first reduced in many salted pieces
and only the small partial results meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def udtf_flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to Arrow batches of rows; it may return any number of
    rows per input row, in the declared ``schema``.  Works on batch and
    streaming frames alike."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def udf_map(fn: Callable[..., object], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a per-row Python function as an Arrow-backed column function."""
    return F.udf(fn, return_type, useArrow=True)


def udf_filter(df: DataFrame, fn: Callable[..., bool], *cols: str) -> DataFrame:
    """Keep the rows for which user code returns true (null drops the row)."""
    test = F.udf(fn, "boolean", useArrow=True)
    return df.filter(F.coalesce(test(*[F.col(c) for c in cols]), F.lit(False)))


def udaf_group_reduce(df: DataFrame, keys: Sequence[str],
                      create: Callable[[pd.DataFrame], pd.DataFrame],
                      merge: Callable[[pd.DataFrame], pd.DataFrame],
                      state_schema: str) -> DataFrame:
    """Reduce all values of each key with user code, in two phases.

    ``create`` receives raw rows of one or more keys and returns partial
    states (key columns plus state columns, as ``state_schema``) for each
    key it saw; ``merge`` receives partial states of one or more keys and
    combines them per key, and must accept its own output.

    Like Spark's own partial aggregation, ``create`` runs on each Arrow
    batch before the shuffle, so only small partial states reach the task
    that merges a key, however many rows the key holds.  After the shuffle
    the states are sorted by key and streamed to ``merge`` batch by batch;
    a key that spans batches carries one merged state from each to the next.
    """
    key_list = list(keys)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield create(pdf)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = _same_key(pdf, key_list, len(pdf) - 1)
            done, carry = pdf[~last], merge(pdf[last])
            if len(done):
                yield merge(done)
        if carry is not None and len(carry):
            yield carry

    partial = df.mapInPandas(combine, state_schema)
    ordered = partial.repartition(*key_list).sortWithinPartitions(*key_list)
    return ordered.mapInPandas(finish, state_schema)


def _same_key(pdf: pd.DataFrame, keys: list[str], row: int) -> pd.Series:
    """Rows whose key equals row ``row``'s key, nulls comparing equal."""
    mask = pd.Series(True, index=pdf.index)
    for k in keys:
        value = pdf[k].iloc[row]
        mask &= pdf[k].isna() if pd.isna(value) else (pdf[k] == value)
    return mask


def sql_over_frame(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over intermediate DataFrames named in the query as ``{name}``,
    with named ``:parameters`` bound from ``args``."""
    return spark.sql(sql, args=args, **frames)


def fan_out(df: DataFrame, branches: Sequence[Callable[[DataFrame], None]]) -> None:
    """Feed one computed input into several sinks, computing it once."""
    shared = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for branch in branches:
            branch(shared)
    finally:
        shared.unpersist()
