"""Row-level views: every price row with figures of its ticker-year attached.

The ticker-year figures come from the roll-up (one row per ticker-year), which is stored and
then joined back to the rows.  As a stored table it has a known size and no partitioning of its
own: when it is small Spark broadcasts it and the rows are never shuffled, and when it is not,
adaptive execution splits the partition of a ticker-year that holds many rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change
from stockyard.operators.daily import ticker_years
from stockyard.session import stored


def daily_year_endpoints(prices: DataFrame) -> DataFrame:
    """Every price row (repeats kept) with year and its ticker-year's first and last close
    (null when the ticker-year has no non-null close)."""
    ends = stored(
        ticker_years(prices).select("ticker", "year", "first_close", "last_close"), "ticker_year_closes"
    )
    rows = prices.select("ticker", "date", "close", "volume", F.year("date").alias("year"))
    return rows.join(ends, ["ticker", "year"], "left").select(
        "ticker", "date", "close", "volume", "year", "first_close", "last_close"
    )


def daily_ytd_change(prices: DataFrame) -> DataFrame:
    """Every row with a non-null close, with year, the ticker-year's first close, the
    year-to-date percent change of the row's close, and the ticker-year's volume over rows
    with a non-null close."""
    volume = F.col("volume_sum_quoted").alias("year_volume")
    ends = stored(ticker_years(prices).select("ticker", "year", "first_close", volume), "ticker_year_volumes")
    rows = prices.where(F.col("close").isNotNull()).select(
        "ticker", "date", "close", F.year("date").alias("year")
    )
    return rows.join(ends, ["ticker", "year"]).select(
        "ticker",
        "date",
        "close",
        "year",
        "first_close",
        percent_change("first_close", "close").alias("ytd_change"),
        "year_volume",
    )


def trading_day_number(prices: DataFrame) -> DataFrame:
    """Every price row with its year and its position (1, 2, ...) in its ticker-year in
    date order; rows of one date follow in column order (nulls first), and identical rows
    take consecutive numbers.

    Rows are numbered within their (ticker, date), so a ticker-year holding a huge number of
    rows is spread over many tasks, and identical rows travel as one row with a count.  How
    many rows the ticker-year has before that date comes from the row counts of its dates, at
    most one a day; it enters the date's running total as its first entry.
    """
    columns, copies = prices.columns, F.count(F.lit(1))
    days = prices.groupBy("ticker", "date").agg(copies.alias("_rows"))
    earlier = (
        Window.partitionBy("ticker", F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = days.select(
        "ticker", "date", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"), F.lit(False).alias("_is_row")
    )
    rows = prices.groupBy(*columns).agg(copies.alias("_rows")).withColumn("_is_row", F.lit(True))
    within = (
        Window.partitionBy("ticker", "date")
        .orderBy("_is_row", *(F.col(c).asc_nulls_first() for c in columns if c not in ("ticker", "date")))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last = F.col("_last")
    return (
        rows.unionByName(before, allowMissingColumns=True)
        .withColumn("_last", F.sum("_rows").over(within))
        .where("_is_row")
        .select(
            *columns,
            F.year("date").alias("year"),
            F.explode(F.sequence(last - F.col("_rows") + 1, last)).alias("day_number"),
        )
    )
