"""Time and numeric-bucket functions as Spark column expressions.

The library assumes the session time zone is UTC (see ``session.configure``),
so truncation to days, months and hours follows UTC boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.strings import ColumnLike, _col
from lakeshore.session import utc

UNITS = ("year", "month", "day", "hour")


def time_trunc(c: ColumnLike, unit: str) -> Column:
    """Start of the year, month, day or hour holding the timestamp."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    return F.date_trunc(unit, _col(c))


def utc_date(c: ColumnLike) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.to_date(_col(c))


def time_format(c: ColumnLike, pattern: str) -> Column:
    """Timestamp as text, e.g. ``MM/dd/yyyy HH:mm:ss``."""
    return F.date_format(_col(c), pattern)


def iso_micros(c: ColumnLike) -> Column:
    """UTC ISO-8601 text with six fraction digits and a trailing ``Z``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def time_parse(c: ColumnLike, pattern: str) -> Column:
    """Text to timestamp; null instead of an error when it does not fit."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def millis_to_timestamp(c: ColumnLike) -> Column:
    return F.timestamp_millis(_col(c))


def epoch_seconds(c: ColumnLike) -> Column:
    """Fractional seconds since the epoch."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000.0)


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def range_bucket(c: ColumnLike, start: int, stop: int, step: int) -> Column:
    """Number of the bounds ``start, start+step, ... < stop`` at or below the value.

    Null stays null, values below ``start`` give 0, and values past the last
    bound give the number of bounds.  Computed arithmetically, so the bound
    list is never materialised however many bounds there are.
    """
    if step <= 0 or stop <= start:
        raise ValueError("range_bucket needs step > 0 and stop > start")
    n = (stop - start + step - 1) // step
    x = _col(c).cast("long")
    return (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when(x < F.lit(start), F.lit(0).cast("long"))
        .otherwise(F.least(F.call_function("div", x - F.lit(start), F.lit(step)) + 1, F.lit(n).cast("long")))
    )


def year_of(c: ColumnLike) -> Column:
    """Calendar year (UTC) of a date or timestamp."""
    return F.year(_col(c))


def time_subtract(c: ColumnLike, amount: int, unit: str) -> Column:
    """The timestamp ``amount`` hours, minutes or days earlier; days on a date give a date."""
    units = {"hour": "HOURS", "hours": "HOURS", "minute": "MINUTES", "minutes": "MINUTES",
             "day": "DAYS", "days": "DAYS"}
    if unit not in units:
        raise ValueError(f"unit must be one of {sorted(units)}")
    return _col(c) - F.expr(f"INTERVAL {int(amount)} {units[unit]}")


def run_clock(as_of=None, kind: str = "timestamp") -> Column:
    """The run's date or time: ``as_of`` when given (repeatable runs), else the current one."""
    if as_of is not None:
        return F.lit(utc(as_of)).cast(kind)
    return F.current_timestamp() if kind == "timestamp" else F.current_date()
