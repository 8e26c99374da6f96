"""Sales detail and per-customer / per-item sales summaries.

Input shapes:

* customers: ``cust_id, fname, lname``
* items: ``item_id, itm_name``
* sales: ``cust_id, item_id, qty, price, ord_date``

The detail is a two-join star query.  The summaries group by *name*, not id,
so two customers (or items) with the same name merge, and they sum ``price``
as stored (not quantity times price).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.tables import create_table_as
from lakeshore.session import configure, read_table, run_database

DETAIL_COLUMNS = ["customer_name", "itm_name", "qty", "price", "ord_date"]


def sales_detail(customers: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """One row per sale whose customer and item exist; names run together.

    Both joins are inner equi-joins; null keys never match.  The dimension
    sides are small in practice and adaptive execution broadcasts them once
    their real size is known, while a large dimension falls back to a
    sort-merge join instead of failing.
    """
    c = customers.select("cust_id", F.concat("fname", "lname").alias("customer_name"))
    i = items.select("item_id", "itm_name")
    return (sales.join(c, "cust_id", "inner")
            .join(i, "item_id", "inner")
            .select(*DETAIL_COLUMNS))


def _summary(detail: DataFrame, key: str) -> DataFrame:
    return detail.groupBy(key).agg(
        F.sum("qty").cast("bigint").alias("tot_qty"),
        F.sum("price").cast("decimal(28,2)").alias("tot_price"),
    )


def sales_by_customer(detail: DataFrame) -> DataFrame:
    """``tot_qty``, ``tot_price`` per customer name (null is its own group)."""
    return _summary(detail, "customer_name")


def sales_by_item(detail: DataFrame) -> DataFrame:
    """``tot_qty``, ``tot_price`` per item name (null is its own group)."""
    return _summary(detail, "itm_name")


def publish_sales_detail(customers: DataFrame, sales: DataFrame, items: DataFrame,
                         table: str) -> DataFrame:
    """Replace ``table`` (schema included) with the detail and read it back."""
    return create_table_as(sales_detail(customers, sales, items), table)


def publish_summary(detail: DataFrame, by: str, table: str) -> DataFrame:
    """Replace the per-customer or per-item summary table."""
    fn = {"customer": sales_by_customer, "item": sales_by_item}[by]
    return create_table_as(fn(detail), table)


def run_sales_detail(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Store one detail row per sale, from the tables customers, sales and items."""
    configure(spark)
    customers, sales, items = (read_table(spark, root, x) for x in ("customers", "sales", "items"))
    return publish_sales_detail(customers, sales, items, f"{database or run_database(spark, 'sales')}.sales_detail")


def run_sales_by_customer(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Quantity and price per customer name, from the stored sales detail."""
    db = database or run_database(spark, "sales")
    return publish_summary(run_sales_detail(spark, root, db), "customer", f"{db}.sales_by_customer")


def run_sales_by_item(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Quantity and price per item name, from the stored sales detail."""
    db = database or run_database(spark, "sales")
    return publish_summary(run_sales_detail(spark, root, db), "item", f"{db}.sales_by_item")
