"""Projections, filters, joins, unnesting, aggregations and sorts.

Each operator is a thin, declarative DataFrame expression: Catalyst pushes
the filters into the scan, prunes columns (nested ones included) and plans
aggregations as a partial (map-side) and a final hash aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.strings import ColumnLike, _col

EXACT = "decimal(27,9)"  # exact money: 18 integer digits, 9 fractional

# ---------------------------------------------------------------- projections


def project(df: DataFrame, exprs: Mapping[str, ColumnLike | object]) -> DataFrame:
    """Select and rename columns; non-column values become constants."""
    cols = []
    for alias, e in exprs.items():
        if isinstance(e, (Column, str)):
            cols.append(_col(e).alias(alias))
        else:
            cols.append(F.lit(e).alias(alias))
    return df.select(*cols)


def project_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Read fields of nested records, e.g. ``{"region": "location.region"}``."""
    return df.select(*[F.col(p).alias(a) for a, p in paths.items()])


def cast_row(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Coerce loose columns to declared types; values that do not fit become null."""
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in schema.items()])


def case_when(c: ColumnLike, mapping: Mapping[object, object], default: object) -> Column:
    """Map exact values; anything else, null included, takes ``default``."""
    out = None
    for k, v in mapping.items():
        out = (F.when(_col(c) == F.lit(k), F.lit(v)) if out is None
               else out.when(_col(c) == F.lit(k), F.lit(v)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def replace_sentinel(df: DataFrame, cols: Sequence[str], old: str, new: str) -> DataFrame:
    """Replace a whole value (``'?'`` to ``'NA'``); null stays null."""
    return df.replace(old, new, subset=list(cols))


# -------------------------------------------------------------------- filters


def filter_compare(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a comparison (``=``, ``>``, ``>=``, ``AND`` ...);
    a null comparison drops the row."""
    return df.filter(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_between(df: DataFrame, c: ColumnLike, lo: object, hi: object) -> DataFrame:
    """Inclusive range; reversed bounds match nothing."""
    return df.filter(_col(c).between(F.lit(lo), F.lit(hi)))


def filter_not_null(df: DataFrame, c: ColumnLike) -> DataFrame:
    return df.filter(_col(c).isNotNull())


def truthy(c: ColumnLike) -> Column:
    """Null, NaN and zero are false; every other number is true."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != 0)


def filter_truthy(df: DataFrame, c: ColumnLike) -> DataFrame:
    return df.filter(truthy(c))


def filter_not_sentinel(df: DataFrame, c: ColumnLike, value: object) -> DataFrame:
    """Drop one exact value but keep nulls."""
    return df.filter(~_col(c).eqNullSafe(F.lit(value)))


def filter_prefix(df: DataFrame, c: ColumnLike, prefix: str) -> DataFrame:
    """Keep text starting with ``prefix`` (pushed into the Parquet scan)."""
    return df.filter(_col(c).startswith(prefix))


def has_any_token(cols: Sequence[ColumnLike], tokens: Sequence[str]) -> Column:
    """True when any of the columns equals one of the marker tokens."""
    arr = F.array(*[_col(c).cast("string") for c in cols])
    return F.exists(arr, lambda x: F.coalesce(x.isin(*tokens), F.lit(False)))


def filter_any_token(df: DataFrame, cols: Sequence[ColumnLike], tokens: Sequence[str]) -> DataFrame:
    """Drop a row when any of the columns equals a marker token."""
    return df.filter(~has_any_token(cols, tokens))


# ---------------------------------------------------------------------- joins


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Inner equi-join.  Spark picks broadcast, shuffled-hash or sort-merge
    from the sizes it sees at run time (adaptive execution)."""
    return left.join(right, on, "inner")


def join_case_insensitive(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Many-to-many join on upper-cased keys (full Unicode case mapping, so
    'ß' matches 'SS'); no trimming, and nulls never match.

    Adaptive execution splits the partitions of very common keys.
    """
    l2 = left.withColumn("_jk", F.upper(F.col(left_key)))
    r2 = right.withColumn("_jk", F.upper(F.col(right_key or left_key)))
    return l2.join(r2, "_jk", "inner").drop("_jk")


def left_join_unnest(df: DataFrame, array: str, predicate, alias: str = "elem") -> DataFrame:
    """One row per array element that satisfies ``predicate``; a row with no
    such element (or a null/empty array) gives one row with a null element.

    The predicate is applied before unnesting, as a join condition would be.
    """
    return df.withColumn(alias, F.explode_outer(F.filter(F.col(array), predicate)))


def semi_join_list(df: DataFrame, c: str, csv: str) -> DataFrame:
    """Keep rows whose value is one of the comma-separated items (no trimming)."""
    items = df.sparkSession.createDataFrame([(v,) for v in csv.split(",")], f"{c} string")
    return df.join(F.broadcast(items), c, "left_semi")


def flatten_records(df: DataFrame, array: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of an array of structs, repeating ``keep`` columns.

    An empty or null array gives no row.
    """
    return df.select(*keep, F.inline(F.col(array)))


# ---------------------------------------------------------------- aggregation


def min_max(df: DataFrame, c: str, prefix: str | None = None) -> DataFrame:
    """Global minimum and maximum; nulls ignored."""
    p = prefix if prefix is not None else c
    return df.agg(F.min(c).alias(f"min_{p}"), F.max(c).alias(f"max_{p}"))


def count_by_time(df: DataFrame, c: str, unit: str) -> DataFrame:
    """Rows per hour, day, month or year, ordered by the bucket."""
    return (df.groupBy(F.date_trunc(unit, F.col(c)).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("bucket").isNotNull())
            .orderBy("bucket"))


def sum_by_keys(df: DataFrame, keys: Sequence[ColumnLike], measures: Mapping[str, ColumnLike]) -> DataFrame:
    """Sum each measure per key."""
    return df.groupBy(*[_col(k) for k in keys]).agg(
        *[F.sum(_col(m)).alias(a) for a, m in measures.items()])


def count_by_keys(df: DataFrame, keys: Sequence[ColumnLike], alias: str = "count") -> DataFrame:
    return df.groupBy(*[_col(k) for k in keys]).agg(F.count(F.lit(1)).alias(alias))


def exact(c: ColumnLike) -> Column:
    """A value as an exact decimal with nine fractional digits (half up)."""
    return _col(c).cast(EXACT)


def sum_exact(c: ColumnLike) -> Column:
    """Exact sum: each value becomes ``decimal(27,9)`` before summing."""
    return F.sum(exact(c))


def array_collect(df: DataFrame, c: str, alias: str | None = None) -> DataFrame:
    """All values of a column as one sorted array.  The result is a single
    row, so use it on catalog-sized inputs only."""
    return df.agg(F.sort_array(F.collect_list(c)).alias(alias or c))


def group_by_array(df: DataFrame, keys: Sequence[str], measures: Mapping[str, ColumnLike]) -> DataFrame:
    """Group with array columns among the keys; arrays compare element-wise."""
    return sum_by_keys(df, keys, measures)


# ---------------------------------------------------------------------- sorts


def order_by(df: DataFrame, keys: Sequence[ColumnLike]) -> DataFrame:
    """Total sort (range-partitioned, so it scales past one task)."""
    return df.orderBy(*[_col(k) for k in keys])


def top_k(df: DataFrame, keys: Sequence[ColumnLike], n: int, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows in key order, with an optional 1-based rank.

    Planned as a per-partition top-n followed by one merge of ``n`` rows per
    partition, never a full sort.
    """
    head = df.orderBy(*[_col(k) for k in keys]).limit(n)
    if rank is None:
        return head
    from pyspark.sql import Window

    w = Window.orderBy(*[_col(k) for k in keys])
    return head.withColumn(rank, F.row_number().over(w))
