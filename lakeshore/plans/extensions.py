"""Worked uses of the user-code extension points on real tables.

* Flat map: split each quoted trade line into one row per field.
* Row map and filter: normalise free-form census sex and income labels.
* Group reduce: the three largest trades of each symbol, a reduction the
  built-in aggregates do not offer, done with mergeable partial states.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import extend
from lakeshore.operators.extend import udaf_group_reduce, udf_filter, udf_map, udtf_flat_map
from lakeshore.plans.trades import classify_trade_lines
from lakeshore.session import configure, read_table

# Ship the user functions below by value, so executors need not have the
# library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(extend)

FIELD_SCHEMA = "file_name string, line_no bigint, field_no int, value string"


def trade_fields(batch: pd.DataFrame) -> pd.DataFrame:
    """One row per quoted field of each data line; header, empty and short lines give none."""
    out = []
    for file_name, line_no, line in zip(batch["file_name"], batch["line_no"], batch["line"]):
        if line_no == 1 or line is None:
            continue
        parts = line.split('"')
        if len(parts) < 12:
            continue
        for i, value in enumerate(parts[1::2], start=1):
            out.append((file_name, line_no, i, value))
    return pd.DataFrame(out, columns=["file_name", "line_no", "field_no", "value"])


def user_flat_map(lines: DataFrame) -> DataFrame:
    return udtf_flat_map(lines.select("file_name", "line_no", "line"), trade_fields, FIELD_SCHEMA)


def sex_label(value: str | None) -> str | None:
    """'Male' or 'Female' from labels such as 'male', ' M', 'F', 'Female'; else None."""
    if value is None:
        return None
    v = value.strip().lower()
    if v in ("m", "male"):
        return "Male"
    if v in ("f", "female"):
        return "Female"
    return None


def over_50k(value: str | None) -> bool | None:
    """True for labels like '>50K' or 'over_50k', False for '<=50K' or 'Under 50K'."""
    if value is None:
        return None
    v = value.strip().lower().replace(" ", "_").rstrip(".")
    if v in (">50k", "over_50k", "above_50k"):
        return True
    if v in ("<=50k", "under_50k", "below_50k"):
        return False
    return None


def has_sex_label(value: str | None) -> bool:
    return sex_label(value) is not None


def user_row_map(census: DataFrame) -> DataFrame:
    kept = udf_filter(census, has_sex_label, "sex")
    return kept.select("trid", udf_map(sex_label, "string")("sex").alias("sex"),
                       udf_map(over_50k, "boolean")("income_bracket").alias("over_50k"))


TOP_SCHEMA = "symbol string, quantity bigint, file_name string, line_no bigint"


def top3_per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    """The three rows of largest absolute quantity of every symbol present
    (ties by file, then line).  Serves both phases: raw trades and partial
    results have the same columns."""
    ordered = pdf.assign(_abs=pdf["quantity"].abs()).sort_values(
        ["symbol", "_abs", "file_name", "line_no"], ascending=[True, False, True, True])
    return ordered.groupby("symbol", dropna=False, sort=False).head(3)[
        ["symbol", "quantity", "file_name", "line_no"]]


def user_group_reduce(lines: DataFrame) -> DataFrame:
    """The three trades of largest absolute quantity per symbol (ties by file, line)."""
    trades = classify_trade_lines(lines).filter(F.col("reason").isNull()).select(
        "symbol", F.col("signed_qty").alias("quantity"), "file_name", "line_no")
    return udaf_group_reduce(trades, ["symbol"], top3_per_symbol, top3_per_symbol, TOP_SCHEMA)


def run_user_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Each trade data line split into one row per quoted field, by user code."""
    return user_flat_map(read_table(configure(spark), root, "trade_lines"))


def run_user_row_map(spark: SparkSession, root: str) -> DataFrame:
    """Census rows with a recognisable sex label, normalised by user code."""
    return user_row_map(read_table(configure(spark), root, "census_records"))


def run_user_group_reduce(spark: SparkSession, root: str) -> DataFrame:
    """The three largest trades per symbol, reduced by user code in two phases."""
    return user_group_reduce(read_table(configure(spark), root, "trade_lines"))


# ------------------------------------------- equivalent SQL (DuckDB dialect)

USER_FLAT_MAP_SQL = """
SELECT file_name, line_no, CAST(g.i AS INTEGER) AS field_no, p[2 * g.i] AS value
FROM (SELECT file_name, line_no, string_split(line, '"') AS p FROM trade_lines
      WHERE line_no <> 1 AND line IS NOT NULL) t,
     LATERAL (SELECT unnest(range(1, len(t.p) // 2 + 1)) AS i) g
WHERE len(t.p) >= 12"""

USER_ROW_MAP_SQL = """
WITH c AS (
  SELECT trid, lower(trim(sex)) AS s, rtrim(replace(lower(trim(income_bracket)), ' ', '_'), '.') AS v
  FROM census_records)
SELECT trid, CASE WHEN s IN ('m', 'male') THEN 'Male' ELSE 'Female' END AS sex,
       CASE WHEN v IN ('>50k', 'over_50k', 'above_50k') THEN true
            WHEN v IN ('<=50k', 'under_50k', 'below_50k') THEN false END AS over_50k
FROM c WHERE s IN ('m', 'male', 'f', 'female')"""

USER_GROUP_REDUCE_SQL = """
WITH d AS (
  SELECT file_name, line_no, string_split(line, '"') AS p FROM trade_lines WHERE line_no <> 1),
f AS (
  SELECT file_name, line_no, p[4] AS symbol, p[10] AS side, replace(p[12], ',', '') AS q, len(p) AS n FROM d),
t AS (
  SELECT symbol, CASE WHEN side = 'BUY' THEN CAST(q AS BIGINT) ELSE -CAST(q AS BIGINT) END AS quantity,
         file_name, line_no
  FROM f
  WHERE n >= 12 AND (regexp_full_match(q, '[0-9]+') OR (side = 'BUY' AND regexp_full_match(q, '-[0-9]+'))))
SELECT symbol, quantity, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY abs(quantity) DESC, file_name, line_no) AS rn FROM t)
WHERE rn <= 3"""
