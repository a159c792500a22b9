"""Each ticker's price history: its holes, its risk, and its correction by later deliveries.

A history is first cut to one row per ticker and date, with map-side aggregation.  Windows
over a ticker then hold at most one row per market day, however often a day was delivered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.daily import ticker_years
from stockyard.operators.ordering import rank_rows
from stockyard.operators.yearly import yearly_stock_stats
from stockyard.session import stored


def market_calendar(prices: DataFrame) -> DataFrame:
    """Every date with a price of any ticker, numbered, with the market days next to it.  The
    one window over all dates holds a row per calendar day, not per price."""
    order = Window.orderBy("date")
    return prices.select("date").distinct().select(
        "date",
        F.row_number().over(order).cast("long").alias("day"),
        F.lag("date").over(order).alias("day_before"),
        F.lead("date").over(order).alias("day_after"),
    )


def price_history_gaps(prices: DataFrame) -> DataFrame:
    """Per ticker and unbroken run of market days without a row of it, between its own first
    and last date: the first and last missed day and their number."""
    order = Window.partitionBy("ticker").orderBy("date")
    days = prices.select("ticker", "date").distinct().join(market_calendar(prices), "date")
    return days.select(
        "ticker",
        F.lag("day_after").over(order).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day") - F.lag("day").over(order) - 1).alias("missing_days"),
    ).where(F.col("missing_days") > 0)


def yearly_risk_report(prices: DataFrame) -> DataFrame:
    """Per ticker and year: its days with a positive close, the sample deviation of the percent
    returns from one such day to the next (null with fewer than two returns), and the
    deepest percent fall from the highest close so far (0 for a year that never falls).
    Of several closes on one date the largest counts."""
    order = Window.partitionBy("ticker", "year").orderBy("date")
    close, before = F.col("close"), F.lag("close").over(order)
    peak = F.max("close").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        prices.where(close > 0)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"))
        .withColumn("year", F.year("date"))
        .select(
            "ticker",
            "year",
            ((close - before) / before * 100).alias("daily_return"),
            ((close - peak) / peak * 100).alias("fall"),
        )
        .groupBy("ticker", "year")
        .agg(
            F.count(F.lit(1)).alias("trading_days"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.min("fall").alias("max_drawdown"),
        )
    )


def with_corrections(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """The price history in which all rows of a (ticker, date) of ``bars`` give way to its one
    bar there; dates that had no price are added, other rows stay with their repeats.
    Applying the same bars again changes nothing."""
    return prices.join(bars.select("ticker", "date"), ["ticker", "date"], "left_anti").select(
        *bars.columns
    ).unionByName(bars)


def market_breadth(prices: DataFrame) -> DataFrame:
    """Per date: the stocks with a close, how many rose, fell or stayed since their close before,
    and how many closed above or below all their closes of the 364 days before.  These two count
    stocks that were quoted in those days and at least 364 days ago.  Of several closes on
    one date the largest counts; closes of 0 or less don't."""
    order = Window.partitionBy("ticker").orderBy("day")
    year_before = order.rangeBetween(-364, -1)
    close, before, day = F.col("close"), F.col("before"), F.col("day")
    old_enough = day - F.col("first_day") >= 364
    days = (
        prices.where(close > 0)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"))
        .withColumn("day", F.unix_date("date"))
        .select(
            "date",
            "day",
            "close",
            F.lag("close").over(order).alias("before"),
            F.min("day").over(order).alias("first_day"),
            F.max("close").over(year_before).alias("highest"),
            F.min("close").over(year_before).alias("lowest"),
        )
    )
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count_if(close > before).alias("advancing"),
        F.count_if(close < before).alias("declining"),
        F.count_if(close == before).alias("unchanged"),
        F.count_if(old_enough & (close > F.col("highest"))).alias("new_highs"),
        F.count_if(old_enough & (close < F.col("lowest"))).alias("new_lows"),
    )


def yearly_momentum(changes: DataFrame) -> DataFrame:
    """Per year and fifth of the stocks, ranked by their change (5 holds the winners): stocks, mean
    change, how many have a change in the next year, its mean, and how many stay in their fifth.
    ``changes`` has a ticker, year and change each, once."""
    ranked = rank_rows(changes.select("year", "ticker", "change"), ["change", "ticker"], "place", ["year"])
    sizes = changes.groupBy("year").agg(F.count(F.lit(1)).alias("tickers"))
    fifth = (F.floor(5 * (F.col("place") - 1) / F.col("tickers")) + 1).cast("int")
    placed = stored(ranked.join(sizes, "year").select("year", "ticker", "change", fifth.alias("fifth")), "yearly_fifths")
    following = placed.select(
        (F.col("year") - 1).alias("year"), "ticker", F.col("change").alias("next_change"), F.col("fifth").alias("next_fifth")
    )
    return (
        placed.join(following, ["year", "ticker"], "left")
        .groupBy("year", "fifth")
        .agg(
            F.count(F.lit(1)).alias("stocks"),
            F.avg("change").alias("mean_change"),
            F.count("next_change").alias("followed"),
            F.avg("next_change").alias("mean_next_change"),
            F.count_if(F.col("next_fifth") == F.col("fifth")).alias("stayed"),
        )
    )


FIGURES = ("percent_change", "min_price", "max_price", "avg_volume")


def restated_yearly_stats(prices: DataFrame, stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """The yearly stock statistics that delivered bars change: old and new figures of each ticker
    and year, with the days that were corrected and added.  Only the ticker-years that have a
    delivered bar are computed."""
    year = F.year("date")
    days = prices.join(bars.select("ticker", "date"), ["ticker", "date"], "left_semi").select("ticker", "date").distinct()
    touched = stored(
        bars.join(days.withColumn("known", F.lit(True)), ["ticker", "date"], "left")
        .groupBy("ticker", year.alias("year"))
        .agg(F.count("known").alias("corrected_days"), F.count_if(F.col("known").isNull()).alias("added_days")),
        "restated_years",
    )
    own = prices.withColumn("year", year).join(touched.select("ticker", "year"), ["ticker", "year"], "left_semi").drop("year")

    def figures(rows: DataFrame, version: str) -> DataFrame:
        stats = yearly_stock_stats(None, stocks, years=ticker_years(rows), ordered=False)
        return stats.select("ticker", "name", "year", *[F.col(name).alias(f"{version}_{name}") for name in FIGURES])

    before = figures(own, "old").drop("name").withColumn("published", F.lit(True))
    both = figures(with_corrections(own, bars), "new").join(before, ["ticker", "year"], "left").join(touched, ["ticker", "year"])
    changed = F.col("published").isNull()
    for name in FIGURES:
        changed = changed | ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    versions = [f"{version}_{name}" for name in FIGURES for version in ("old", "new")]
    return both.where(changed).select("ticker", "name", "year", *versions, "corrected_days", "added_days")
