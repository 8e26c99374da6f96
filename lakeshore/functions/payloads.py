"""Decoding of message payloads and JSON text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.strings import ColumnLike, _col


def base64_to_bytes(c: ColumnLike) -> Column:
    """Base64 text to bytes; null when the text is not valid base64."""
    return F.try_to_binary(_col(c), F.lit("base64"))


def bytes_to_text(c: ColumnLike) -> Column:
    """UTF-8 bytes to text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


END_MARK = "end-of-text-5b1f0c"


def parse_json(c: ColumnLike) -> Column:
    """The text as a VARIANT when it is exactly one JSON value, else null.

    The parser stops after the first value and ignores what follows.  So the
    text is parsed as the first element of a list that a mark closes: only
    one whole value leaves the mark in second place.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(f',"{END_MARK}"]')))
    return F.transform(F.array(listed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == END_MARK, F.try_variant_get(v, "$[0]", "variant")))[0]


def parse_json_object(c: ColumnLike) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else null."""
    return F.when(_col(c).rlike(r"^\s*\{"), parse_json(c))


def is_json(c: ColumnLike) -> Column:
    """True when the text is exactly one JSON value."""
    return parse_json(c).isNotNull()


def is_json_object(c: ColumnLike) -> Column:
    """True when the text is exactly one JSON object."""
    return parse_json_object(c).isNotNull()


def json_normalise(c: ColumnLike) -> Column:
    """Re-render JSON text compactly; null when it does not parse."""
    return F.to_json(parse_json(c))


def read_fields(df: DataFrame, kept: Sequence[ColumnLike], text: ColumnLike, fields: Callable[[Column], Sequence[Column]]) -> DataFrame:
    """Add fields read from JSON object text, parsing every text once.

    ``fields`` gets the parsed object (null when invalid).  Its columns are
    generated, so filters on them never repeat the parse.
    """
    record = F.transform(F.array(parse_json_object(text)), lambda v: F.struct(*fields(v)))
    return df.select(*kept, F.inline(record))


def json_render(*cols: ColumnLike) -> Column:
    """Render the given columns as one JSON object."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def json_extract(c: ColumnLike, schema: str) -> Column:
    """Parse JSON text into a typed record, reading only the declared fields."""
    return F.from_json(_col(c), schema)


def json_path(c: ColumnLike, path: str) -> Column:
    """The value at a JSON path as text (nested values as compact JSON)."""
    return F.get_json_object(_col(c), path)
