"""Loading arriving CSV files whose columns change into one table.

The stored rows keep every field as text, so a new column or type never
rewrites them.  The table that users read is a view that gives each column
the narrowest type that all values so far fit; files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.layout import set_table_options
from lakeshore.operators.tables import table_exists
from lakeshore.sources.files import csv_scan_by_name, possible_types, typed
from lakeshore.streaming.sinks import BATCH, write_batch

TYPES = "lakeshore.types."  # options naming the types that each column's values fit


def _with_columns_of(rows: DataFrame, store: str) -> DataFrame:
    """Add the columns of new rows to the stored table, and the table's other columns to the rows."""
    spark = rows.sparkSession
    known = {x.lower(): x for x in spark.table(store).columns if x != BATCH}
    new = [x for x in rows.columns if x.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {store} ADD COLUMNS ({', '.join(f'`{x}` STRING' for x in new)})")
    given = {x.lower() for x in rows.columns}
    return rows.select("*", *[F.lit(None).cast("string").alias(x) for low, x in known.items() if low not in given])


def load_csv_files(spark: SparkSession, paths: list[str], table: str, batch: int) -> None:
    """Append CSV files to ``table``, matching columns by name; loading the same batch again replaces its rows.

    ``table`` becomes a view over ``{table}_text``, which holds the rows.
    """
    store, rows = f"{table}_text", csv_scan_by_name(spark, paths)
    if BATCH in {x.lower() for x in rows.columns}:
        raise ValueError(f"a file has a column {BATCH}, which the stored table needs itself")
    if not rows.columns:
        return
    if table_exists(spark, store):
        rows = _with_columns_of(rows, store)
    write_batch(rows, batch, store)
    options = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {store}").collect()}
    fits = possible_types(spark.table(store).where(F.col(BATCH) == batch).drop(BATCH))
    for column, kinds in fits.items():
        before = options.get(TYPES + column)
        fits[column] = [x for x in kinds if before is None or x in before.split(",")]
    set_table_options(spark, store, {TYPES + column: ",".join(kinds) for column, kinds in fits.items()})
    rows = spark.table(store).select(*[typed(column, kinds) for column, kinds in fits.items()])
    shown = ", ".join(f"CAST(nullif(`{x}`, '') AS {kind}) AS `{x}`" for x, kind in rows.dtypes)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {shown} FROM {store}")
