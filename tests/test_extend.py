"""User-code extension points against brute-force versions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from lakeshore.plans import extensions
from lakeshore.session import read_table


def test_flat_map_matches_plain_python(spark, sf001):
    lines = read_table(spark, sf001, "trade_lines")
    got = extensions.run_user_flat_map(spark, sf001).toPandas()
    expected = extensions.trade_fields(lines.toPandas())
    key = ["file_name", "line_no", "field_no"]
    assert got.sort_values(key).reset_index(drop=True).equals(
        expected.sort_values(key).reset_index(drop=True).astype(got.dtypes.to_dict()))


def test_group_reduce_matches_whole_group_reduction(spark, sf001):
    got = extensions.run_user_group_reduce(spark, sf001).toPandas()
    from lakeshore.plans.trades import classify_trade_lines

    trades = (classify_trade_lines(read_table(spark, sf001, "trade_lines")).filter("reason is null")
              .select("symbol", F.col("signed_qty").alias("quantity"), "file_name", "line_no").toPandas())
    expected = pd.concat([extensions.top3_per_symbol(g) for _, g in trades.groupby("symbol")], ignore_index=True)
    key = ["symbol", "file_name", "line_no"]
    assert got.sort_values(key).reset_index(drop=True)[key].equals(expected.sort_values(key).reset_index(drop=True)[key])


def test_group_reduce_carries_keys_across_batches(spark):
    from lakeshore.operators.extend import udaf_group_reduce

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(k, q, "f", i) for i, (k, q) in enumerate(
            [(None, 5)] * 4 + [("a", i) for i in range(40)] + [("b", -100), ("b", 3)] + [("c", 1)] * 20)]
        df = spark.createDataFrame(rows, extensions.TOP_SCHEMA).repartition(3)
        got = udaf_group_reduce(df, ["symbol"], extensions.top3_per_symbol, extensions.top3_per_symbol,
                                extensions.TOP_SCHEMA).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert int(got["symbol"].isna().sum()) == 3
    assert got.dropna(subset=["symbol"]).groupby("symbol").size().to_dict() == {"a": 3, "b": 2, "c": 3}
    assert sorted(got[got["symbol"] == "a"]["quantity"]) == [37, 38, 39]


def test_row_map_labels(spark):
    assert [extensions.sex_label(v) for v in ["male", " M", "F", "Female", "x", None]] == [
        "Male", "Male", "Female", "Female", None, None]
    assert [extensions.over_50k(v) for v in [">50K", "over_50k ", "Under 50K", "<=50K.", "?"]] == [
        True, True, False, False, None]


def test_row_map_matches_plain_python(spark, sf001):
    census = read_table(spark, sf001, "census_records").select("trid", "sex", "income_bracket").toPandas()
    kept = census[census["sex"].map(extensions.has_sex_label)]
    expected = sorted(zip(kept["trid"], kept["sex"].map(extensions.sex_label),
                          kept["income_bracket"].map(extensions.over_50k)))
    got = sorted(tuple(r) for r in extensions.run_user_row_map(spark, sf001).collect())
    assert got == expected
