"""Functions over a row's own arrays, evaluated without exploding rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.strings import ColumnLike, _col


def _field_values(arr: ColumnLike, field: str) -> Column:
    """The array of one field of an array of structs.

    Written as a field access on the array (not a lambda), so the Parquet
    scan reads only that field of the nested elements.
    """
    return (F.col(f"{arr}.{field}") if isinstance(arr, str) else arr.getField(field))


def array_field_sum(arr: ColumnLike, field: str, cast: str | None = None) -> Column:
    """Sum of ``field`` over the array's elements, ignoring null values.

    Null when the array is null, empty, or holds no non-null value.  With
    ``cast`` every value is converted first and the running sum keeps that
    type (exact decimal sums need this).
    """
    values = F.filter(_field_values(arr, field), lambda v: v.isNotNull())
    if cast:
        values = F.transform(values, lambda v: v.cast(cast))
        zero = F.lit(None).cast(cast)
        return F.aggregate(values, zero, lambda acc, v: F.coalesce(acc + v, v).cast(cast))
    zero = F.lit(None).cast("double")
    return F.aggregate(values, zero, lambda acc, v: F.coalesce(acc + v, v))


def array_field_join(arr: ColumnLike, field: str, sep: str = ",") -> Column:
    """Non-null values of ``field`` joined with ``sep`` in list order; null when none."""
    values = F.filter(_field_values(arr, field), lambda v: v.isNotNull())
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def array_access(arr: ColumnLike, index: int) -> Column:
    """1-based element; null when out of range."""
    return F.try_element_at(_col(arr), F.lit(index))


def array_length(arr: ColumnLike) -> Column:
    return F.size(_col(arr))


def array_parse(c: ColumnLike, element_type: str = "double") -> Column:
    """Parse list text such as ``[1.5, 2]`` into a typed array."""
    return F.from_json(_col(c), f"array<{element_type}>")
