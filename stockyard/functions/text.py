"""Text column expressions: cleaning delivered lines, CSV-style splitting, strict parsing.

All of these are built-in Spark expressions, so they run inside generated code on the
executors; no Python runs per row.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.schemas import MISSING_MARKERS

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# "NaN", "inf", "1.2.3", "-" and "n/a" do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line) -> Column:
    """Remove a leading byte-order mark, then leading/trailing spaces and carriage returns."""
    no_bom = F.regexp_replace(_col(line), "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \r]+|[ \r]+$", "")


def split_plain(line, sep: str) -> Column:
    """Split on every separator, ignoring quotes; keeps empty trailing fields."""
    return F.split(_col(line), re.escape(sep), -1)


def split_csv(line, sep: str = ",") -> Column:
    """Split a line CSV-style: separators inside a quoted field do not split, a quoted
    field loses its outer quotes and doubled inner quotes become one quote.

    A field is quoted only when it starts with a quote; a quote further inside is plain text.
    The pattern never steps back, so the time grows with the length of the line alone.
    """
    s = re.escape(sep)
    quoted = f'"[^"]*+(?:""[^"]*+)*+(?:"[^{s}]*+|$)'
    pattern = f"{s}({quoted}|[^{s}]*+)"
    fields = F.regexp_extract_all(F.concat(F.lit(sep), _col(line)), F.lit(pattern), F.lit(1))
    return F.transform(fields, unquote_field)


def unquote_field(field: Column) -> Column:
    """`"X, ""Y"" INC."` -> `X, "Y" INC.`; unquoted fields are returned unchanged."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field(fields, i: int) -> Column:
    """The i-th field (0-based) of an array of fields, or null when absent."""
    return F.get(_col(fields), i)


def parse_decimal(text) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_float(text) -> Column:
    """Text to double when it is a plain decimal number or, in any case and with an optional
    sign, ``nan``, ``inf`` or ``infinity``; else null."""
    t = _col(text)
    word = F.regexp_replace(F.lower(t), r"^\+|^-(?=nan$)", "")
    special = word.rlike("^(nan|-?inf|-?infinity)$")
    return F.when(special, word.try_cast("double")).otherwise(parse_decimal(t))


def parse_integer(text) -> Column:
    """Text to a 64-bit integer when it is a plain integer that fits, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_iso_date(text) -> Column:
    """Text in strict yyyy-MM-dd form to a date; impossible dates give null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def nullify_markers(c, markers=None) -> Column:
    """Empty text and the exact missing-value markers become null; other text is kept."""
    v = _col(c)
    markers = MISSING_MARKERS if markers is None else markers
    return F.when((v == "") | v.isin(*markers), F.lit(None).cast("string")).otherwise(v)


def is_missing(c, markers=None) -> Column:
    """True when a text is null, empty or a missing-value marker."""
    v = _col(c)
    markers = MISSING_MARKERS if markers is None else markers
    return v.isNull() | (v == "") | v.isin(*markers)
