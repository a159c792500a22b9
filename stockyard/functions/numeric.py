"""Numeric column expressions shared by every report."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(start, end) -> Column:
    """((end - start) / start) * 100 as double; 0 when start is 0, null when either is null."""
    s, e = _col(start), _col(end)
    return (
        F.when(s.isNull() | e.isNull(), F.lit(None).cast("double"))
        .when(s == 0, F.lit(0.0))
        .otherwise((e - s) / s * F.lit(100.0))
    )


def round_half_even(x, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, on the binary value scaled by 10**digits.

    ``rint`` keeps the expression inside generated code; adding 0.0 turns -0.0 into 0.0
    so that grouping on rounded values treats them alike.
    """
    scale = float(10**digits)
    v = _col(x).cast("double")
    if digits == 0:
        return F.rint(v) + F.lit(0.0)
    return F.rint(v * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_up(x, digits: int) -> Column:
    """SQL rounding (ties away from zero), as ``ROUND`` does."""
    return F.round(_col(x).cast("double"), digits)


def format_fixed(x, digits: int) -> Column:
    """Fixed-point text with exactly ``digits`` decimals after half-to-even rounding."""
    return F.format_string(f"%.{digits}f", round_half_even(x, digits))
