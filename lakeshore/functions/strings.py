"""Text functions as Spark column expressions.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def str_concat(*cols: ColumnLike) -> Column:
    """Concatenate text; any null input gives null (unlike ``concat_ws``)."""
    return F.concat(*[_col(c) for c in cols])


def str_upper(c: ColumnLike) -> Column:
    """Upper case with full Unicode mapping ('ß' becomes 'SS')."""
    return F.upper(_col(c))


def str_lower(c: ColumnLike) -> Column:
    return F.lower(_col(c))


def split_part(c: ColumnLike, sep: str, index: int) -> Column:
    """Part ``index`` (0-based) of the text split on the literal ``sep``.

    Null when the text is null or has too few parts; never raises, even
    with ANSI mode on.
    """
    return F.get(F.split(_col(c), re.escape(sep), -1), index)


def split_count(c: ColumnLike, sep: str) -> Column:
    """Number of parts the text splits into on the literal ``sep``."""
    return F.size(F.split(_col(c), re.escape(sep), -1))


def before_first(c: ColumnLike, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def after_first(c: ColumnLike, sep: str) -> Column:
    """Text after the first ``sep``; '' when there is none."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c))).otherwise(
        F.when(c.isNotNull(), F.lit(""))
    )


def strip_trailing(c: ColumnLike, chars: str) -> Column:
    """Remove every trailing character that belongs to the set ``chars``."""
    return F.regexp_replace(_col(c), "[" + re.escape(chars) + "]+$", "")


def strip_leading(c: ColumnLike, chars: str) -> Column:
    """Remove every leading character that belongs to the set ``chars``."""
    return F.regexp_replace(_col(c), "^[" + re.escape(chars) + "]+", "")


def str_replace(c: ColumnLike, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def str_regex_replace(c: ColumnLike, pattern: str, new: str) -> Column:
    return F.regexp_replace(_col(c), pattern, new)


def str_contains(c: ColumnLike, text: str) -> Column:
    return _col(c).contains(text)


def str_format(template: str, *cols: ColumnLike) -> Column:
    """printf-style rendering of values into text."""
    return F.format_string(template, *[_col(c) for c in cols])


def if_null(c: ColumnLike, default: object) -> Column:
    """The value, or ``default`` when it is null."""
    return F.coalesce(_col(c), F.lit(default))
