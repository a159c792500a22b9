"""Daily and yearly roll-ups of the price table.

Every yearly report starts from the same two aggregation steps:

1. ``daily_bars`` groups rows by (ticker, date).  Re-delivered and repeated rows collapse
   here, with map-side partial aggregation, and the shuffle is keyed by date as well as
   ticker, so a ticker holding a large share of all rows is spread over many tasks.
2. ``yearly_rollup`` groups the daily bars by (ticker, year): at most one row per trading
   day reaches each group.

Both steps use only built-in hash aggregates (``min_by``/``max_by`` with a date ordering),
which keep whole-stage code generation and spill under memory pressure.  The first and
last close of a ticker-year are the close on its earliest and latest date among non-null
closes; when one date has several closes, the smallest is first and the largest last.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def daily_bars(prices: DataFrame) -> DataFrame:
    """One row per (ticker, date) summarising all price rows of that day.  Columns a query
    does not use are pruned from the aggregation by the optimizer."""
    return prices.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("close").alias("quotes"),
        F.min("close").alias("close_min"),
        F.max("close").alias("close_max"),
        F.sum("close").alias("close_sum"),
        F.min("low").alias("low_min"),
        F.max("high").alias("high_max"),
        F.sum("volume").alias("volume_sum"),
        F.count("volume").alias("volume_count"),
        F.sum(F.when(F.col("close").isNotNull(), F.col("volume"))).alias("volume_sum_quoted"),
        F.count_if(F.col("close") == 0).alias("zero_closes"),
        F.count_if(F.col("low") > F.col("high")).alias("inverted"),
    )


def yearly_rollup(bars: DataFrame) -> DataFrame:
    """One row per (ticker, year) of daily bars.

    Columns: ticker, year, first_date, first_close, last_date, last_close (null when the
    ticker-year has no non-null close), quotes (rows with a non-null close), rows (all
    rows), close_max, close_sum, low_min, high_max, volume_sum, volume_count,
    volume_sum_quoted (volume of rows with a non-null close).
    """
    quoted_date = F.when(F.col("quotes") > 0, F.col("date"))
    return (
        bars.withColumn("year", F.year("date"))
        .groupBy("ticker", "year")
        .agg(
            F.min(quoted_date).alias("first_date"),
            F.min_by("close_min", quoted_date).alias("first_close"),
            F.max(quoted_date).alias("last_date"),
            F.max_by("close_max", quoted_date).alias("last_close"),
            F.sum("quotes").alias("quotes"),
            F.sum("rows").alias("rows"),
            F.max("close_max").alias("close_max"),
            F.sum("close_sum").alias("close_sum"),
            F.min("low_min").alias("low_min"),
            F.max("high_max").alias("high_max"),
            F.sum("volume_sum").alias("volume_sum"),
            F.sum("volume_count").alias("volume_count"),
            F.sum("volume_sum_quoted").alias("volume_sum_quoted"),
        )
    )


def ticker_years(prices: DataFrame) -> DataFrame:
    """``yearly_rollup(daily_bars(prices))``."""
    return yearly_rollup(daily_bars(prices))


def since_year(prices: DataFrame, min_year: int | None) -> DataFrame:
    """Rows dated from 1 January of ``min_year`` on.  Filters on the date column itself so
    the predicate reaches the Parquet scan."""
    if min_year is None:
        return prices
    return prices.where(F.col("date") >= F.lit(datetime.date(min_year, 1, 1)))


def mean(sum_col: str, count_col: str):
    """sum / count as double, null when the count is 0."""
    return F.when(F.col(count_col) > 0, F.col(sum_col).cast("double") / F.col(count_col))


def merge_bars(partial_bars: DataFrame) -> DataFrame:
    """Combine partial daily bars of the same (ticker, date), for example bars computed
    from separate delivery batches, into one bar; every bar column is a count, sum, min or
    max, so the result equals the bar of all rows together."""
    return partial_bars.groupBy("ticker", "date").agg(
        F.sum("rows").alias("rows"),
        F.sum("quotes").alias("quotes"),
        F.min("close_min").alias("close_min"),
        F.max("close_max").alias("close_max"),
        F.sum("close_sum").alias("close_sum"),
        F.min("low_min").alias("low_min"),
        F.max("high_max").alias("high_max"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("volume_count").alias("volume_count"),
        F.sum("volume_sum_quoted").alias("volume_sum_quoted"),
    )
