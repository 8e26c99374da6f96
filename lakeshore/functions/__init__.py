"""Column functions: text, time, arrays and payload decoding."""

from lakeshore.functions.arrays import (
    array_access,
    array_field_join,
    array_field_sum,
    array_length,
    array_parse,
)
from lakeshore.functions.payloads import (
    base64_to_bytes,
    bytes_to_text,
    is_json,
    is_json_object,
    json_extract,
    json_normalise,
    json_path,
    json_render,
)
from lakeshore.functions.strings import (
    after_first,
    before_first,
    if_null,
    split_count,
    split_part,
    str_concat,
    str_contains,
    str_format,
    str_lower,
    str_regex_replace,
    str_replace,
    str_upper,
    strip_leading,
    strip_trailing,
)
from lakeshore.functions.times import (
    epoch_seconds,
    iso_micros,
    millis_to_timestamp,
    range_bucket,
    run_clock,
    time_format,
    time_parse,
    time_subtract,
    time_trunc,
    utc_date,
    whole_days_between,
    year_of,
)

__all__ = [
    "after_first", "array_access", "array_field_join", "array_field_sum", "array_length",
    "array_parse", "base64_to_bytes", "before_first", "bytes_to_text", "epoch_seconds",
    "if_null", "is_json", "is_json_object", "json_extract", "json_path", "iso_micros", "json_normalise", "json_render",
    "millis_to_timestamp", "range_bucket", "split_count", "split_part", "str_concat",
    "str_contains", "str_format", "str_lower", "str_regex_replace", "str_replace",
    "str_upper", "strip_leading", "strip_trailing", "time_format", "time_parse",
    "run_clock", "time_subtract", "time_trunc", "utc_date", "whole_days_between", "year_of",
]
