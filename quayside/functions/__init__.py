"""Column expressions shared by the operators; all are built-in Spark SQL."""

from quayside.functions.dates import (
    castable_datetime,
    format_to_regex,
    iso_date,
    matches_format,
    utc_date,
)
from quayside.functions.text import file_name, parse_decimal, py_list_repr

__all__ = [
    "castable_datetime",
    "file_name",
    "format_to_regex",
    "iso_date",
    "matches_format",
    "parse_decimal",
    "py_list_repr",
    "utc_date",
]
