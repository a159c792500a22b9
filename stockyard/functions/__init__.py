"""Column expressions used across the library."""

from stockyard.functions.dates import parse_year, year_of, year_prefix
from stockyard.functions.numeric import (
    format_fixed,
    percent_change,
    round_half_even,
    round_half_up,
)
from stockyard.functions.text import (
    clean_line,
    is_missing,
    nullify_markers,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    split_csv,
    split_plain,
)

__all__ = [
    "clean_line",
    "format_fixed",
    "is_missing",
    "nullify_markers",
    "parse_decimal",
    "parse_integer",
    "parse_iso_date",
    "parse_year",
    "percent_change",
    "round_half_even",
    "round_half_up",
    "split_csv",
    "split_plain",
    "year_of",
    "year_prefix",
]
