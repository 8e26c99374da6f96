"""Inserts under key, not-null and length constraints.

Parquet tables enforce none of these, so the checks run as Spark jobs over a
staged copy of the batch before anything reaches the target: a batch is
either appended whole or not at all.  A target bucketed by its key is read
without a shuffle when the batch's keys are checked against it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.tables import append_rows, table_exists
from lakeshore.session import run_folder


class KeyViolation(Exception):
    """A batch broke a key, not-null or length constraint; nothing was written.

    ``violations`` is a DataFrame with one row per offending key and reason.
    """

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring more than once: key, ``copies`` and distinct ``versions``.

    Rows equal in every column count as one version (nulls compare equal).
    Equal rows are combined map-side before the first shuffle and only
    distinct rows move in the second, so a key with very many copies never
    sends its raw rows to one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*key)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") > 1))


def constraint_violations(df: DataFrame, target: str | None, key: Sequence[str],
                          not_null: Sequence[str] = (),
                          max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """All constraint breaches of a batch as (key columns..., reason) rows."""
    spark = df.sparkSession
    keys = [F.col(k) for k in key]
    parts = []
    for c in dict.fromkeys([*key, *not_null]):
        parts.append(df.filter(F.col(c).isNull()).select(*keys, F.lit(f"null_{c}").alias("reason")))
    for c, n in (max_lengths or {}).items():
        parts.append(df.filter(F.length(c) > n).select(*keys, F.lit(f"too_long_{c}").alias("reason")))
    parts.append(duplicate_keys(df.select(*key), key).select(*keys, F.lit("duplicate_key").alias("reason")))
    if target is not None and table_exists(spark, target):
        existing = spark.table(target).select(*key)
        parts.append(df.select(*key).join(existing, list(key), "left_semi")
                     .select(*keys, F.lit("existing_key").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_insert(df: DataFrame, target: str, key: Sequence[str], not_null: Sequence[str] = (),
                 max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Append ``df`` to ``target`` only if no constraint is broken.

    The batch is first written to a staging folder in the shared root so the
    checks and the final append read the same rows, computed once.  On a
    breach nothing is appended and ``KeyViolation`` is raised.
    """
    spark = df.sparkSession
    staging = run_folder(spark, "keyed_insert_staging")
    df.write.parquet(staging)
    staged = spark.read.parquet(staging)
    violations = constraint_violations(staged, target, key, not_null, max_lengths)
    if not violations.isEmpty():
        raise KeyViolation(f"batch for {target} breaks its constraints", violations)
    append_rows(staged, target)
    return spark.table(target)
