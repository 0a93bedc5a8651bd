"""Column expressions shared by the jobs; all are built-in Spark functions."""

from draftlens.functions.json import (
    has_top_level,
    is_array,
    is_blank,
    is_json,
    is_object,
    json_int,
    json_kind,
    json_string,
    looks_like_object,
    parse_json_text,
)
from draftlens.functions.keys import draw_key, millis_to_timestamp, trim_trailing_space, utc_date_of_millis
from draftlens.functions.ratios import percent_ratio, rate

__all__ = [
    "has_top_level",
    "is_array",
    "is_blank",
    "is_json",
    "is_object",
    "json_int",
    "json_kind",
    "json_string",
    "looks_like_object",
    "parse_json_text",
    "draw_key",
    "millis_to_timestamp",
    "trim_trailing_space",
    "utc_date_of_millis",
    "percent_ratio",
    "rate",
]
