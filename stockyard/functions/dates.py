"""Year and date column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date) -> Column:
    """Calendar year of a date column."""
    return F.year(_col(date))


def parse_year(text, fmt: str = "yyyy-MM-dd") -> Column:
    """Year of a date written as text in ``fmt``; null when the text is not such a date."""
    return F.year(F.try_to_date(_col(text), fmt))


def year_prefix(text) -> Column:
    """Year taken from the first four characters of a date text (the text before the first
    '-' for ISO dates); null when they are not digits."""
    head = F.substring(_col(text), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
