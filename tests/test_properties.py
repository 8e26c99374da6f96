"""Property checks: column functions against plain Python, and laws over the tables."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshore.functions import range_bucket, split_part, strip_trailing
from lakeshore.plans import audit, billing, sales, trades
from lakeshore.session import read_table

TEXT = st.text(alphabet=st.sampled_from(list("ab.|jo B ß,")), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10 ** 6, max_value=10 ** 6)), min_size=1, max_size=40),
       st.integers(min_value=-500, max_value=500), st.integers(min_value=1, max_value=997),
       st.integers(min_value=1, max_value=50))
def test_range_bucket_counts_bounds(spark, values, start, step, n):
    stop = start + step * n
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = [r[0] for r in df.select(range_bucket("x", start, stop, step)).collect()]
    bounds = list(range(start, stop, step))
    assert got == [None if v is None else sum(1 for b in bounds if b <= v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30), st.sampled_from([".", "|", ","]), st.integers(0, 4))
def test_split_part_matches_python(spark, texts, sep, index):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(split_part("s", sep, index)).collect()]
    assert got == [t.split(sep)[index] if len(t.split(sep)) > index else None for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_strip_trailing_matches_python_rstrip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(strip_trailing("s", "job")).collect()] == [t.rstrip("job") for t in texts]


LABELS = st.lists(st.tuples(st.sampled_from(["cluster", "env", "Cluster"]), st.sampled_from(["a", "A", "", "b"])),
                  max_size=3, unique_by=lambda kv: kv[0])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["202401", "202402", None]), st.floats(-100, 100, allow_nan=False),
                          st.one_of(st.none(), LABELS)), min_size=1, max_size=25))
def test_label_totals_cover_all_cost_when_keys_are_unique(spark, rows):
    schema = ("invoice struct<month string>, service struct<description string>, cost double, "
              "credits array<struct<amount double, full_name string>>, labels array<struct<key string, value string>>")
    df = spark.createDataFrame([((m,), ("s",), c, None, lbl) for m, c, lbl in rows], schema)
    by_label = sum(r[1] for r in billing.billing_by_label(df).collect())
    by_month = sum(r["total"] for r in billing.billing_by_month(df).collect())
    assert abs(by_label - sum(c for _, c, _ in rows)) < 1e-6 and abs(by_month - by_label) < 1e-6


def test_sales_summaries_have_equal_grand_totals(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    customer = read_table(spark, root, "customer")
    customers = customer.select(F.col("c_custkey").alias("cust_id"), F.col("c_name").alias("fname"),
                                F.lit("").alias("lname"))
    items = read_table(spark, root, "part").select(F.col("p_partkey").alias("item_id"),
                                                   F.col("p_name").alias("itm_name"))
    li = read_table(spark, root, "lineitem")
    orders = read_table(spark, root, "orders")
    sale_rows = li.join(orders, li.l_orderkey == orders.o_orderkey).select(
        F.col("o_custkey").alias("cust_id"), F.col("l_partkey").alias("item_id"),
        F.col("l_quantity").cast("bigint").alias("qty"), F.col("l_extendedprice").cast("decimal(18,2)").alias("price"),
        F.to_date("o_orderdate").alias("ord_date"))
    detail = sales.sales_detail(customers, sale_rows, items)
    a = sales.sales_by_customer(detail).agg(F.sum("tot_qty"), F.sum("tot_price")).first()
    b = sales.sales_by_item(detail).agg(F.sum("tot_qty"), F.sum("tot_price")).first()
    assert tuple(a) == tuple(b)


def test_accepted_plus_rejected_is_the_input(spark, data_dir):
    for name in ["sf0.01", "odd"]:
        root = os.path.join(data_dir, name)
        lines = read_table(spark, root, "trade_lines")
        classified = trades.classify_trade_lines(lines)
        headers = lines.filter("line_no = 1").count()
        accepted = classified.filter("reason is null").count()
        assert accepted + trades.trade_rejects(classified).count() + headers == lines.count()
        audit_lines = read_table(spark, root, "audit_log_lines")
        parsed = audit.classify_audit_lines(audit_lines)
        assert audit.audit_entries(parsed).count() + audit.audit_rejects(parsed).count() == audit_lines.count()
