"""Per ticker and calendar year statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change, round_half_even, round_half_up
from stockyard.operators.cleaning import ticker_names
from stockyard.operators.daily import mean, ticker_years


def yearly_endpoints(prices: DataFrame) -> DataFrame:
    """Per (ticker, year) with a non-null close: first/last close and date, and quotes."""
    return (
        ticker_years(prices)
        .where(F.col("quotes") > 0)
        .select(
            "ticker",
            "year",
            "first_date",
            "first_close",
            "last_date",
            "last_close",
            "quotes",
        )
    )


def with_changes(years: DataFrame) -> DataFrame:
    """Adds change = percent change from first to last close, and change rounded half to
    even to 0, 1 and 2 places."""
    change = percent_change("first_close", "last_close")
    return (
        years.withColumn("change", change)
        .withColumn("change_0", round_half_even("change", 0))
        .withColumn("change_1", round_half_even("change", 1))
        .withColumn("change_2", round_half_even("change", 2))
    )


def yearly_change(prices: DataFrame) -> DataFrame:
    """Per (ticker, year) with a non-null close: unrounded and rounded change, and quotes."""
    years = ticker_years(prices).where(F.col("quotes") > 0)
    return with_changes(years).select(
        "ticker", "year", "change", "change_0", "change_1", "change_2", "quotes"
    )


def yearly_volume_and_extremes(prices: DataFrame) -> DataFrame:
    """Per (ticker, year): lowest low, highest high, total and mean volume; unrounded."""
    return ticker_years(prices).select(
        "ticker",
        "year",
        F.col("low_min").alias("min_low"),
        F.col("high_max").alias("max_high"),
        F.col("volume_sum").alias("total_volume"),
        mean("volume_sum", "volume_count").alias("avg_volume"),
    )


def yearly_stock_stats(
    prices: DataFrame | None, stocks: DataFrame, years: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Per stock and calendar year: first-to-last percent change of close, lowest low,
    highest high and mean volume, each rounded half to even to 2 places, with the company
    name.  Tickers without a non-empty company name are dropped.  Ordered by ticker, year.

    Prices are aggregated to one row per ticker-year before the name lookup, so the join
    only sees ticker-years and never the daily rows.  A ready roll-up (``years``, see
    ``stockyard.operators.daily.yearly_rollup``) may be passed instead of the price rows.
    """
    rollup = ticker_years(prices) if years is None else years
    stats = rollup.join(ticker_names(stocks).drop("listings"), "ticker")
    out = stats.select(
        "ticker",
        "name",
        "year",
        round_half_even(percent_change("first_close", "last_close"), 2).alias("percent_change"),
        round_half_even("low_min", 2).alias("min_price"),
        round_half_even("high_max", 2).alias("max_price"),
        round_half_even(mean("volume_sum", "volume_count"), 2).alias("avg_volume"),
    )
    return out.orderBy("ticker", "year") if ordered else out


def yearly_range_stats(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per (ticker, name, year) of prices joined to the raw company list: percent spread
    from lowest to highest close (half-up, 2 places), lowest low, highest high and mean
    volume (half-up, whole number).  A ticker listed under two names gives two rows; a
    null name is its own group.  Ordered by ticker, year.

    Repeating a price row for each identical company row changes none of these values, so
    prices are aggregated per ticker-year first and joined to distinct (ticker, name) pairs.
    """
    per_year = (
        prices.withColumn("year", F.year("date"))
        .groupBy("ticker", "year")
        .agg(
            F.min("close").alias("close_min"),
            F.max("close").alias("close_max"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            F.sum("volume").alias("volume_sum"),
            F.count("volume").alias("volume_count"),
        )
    )
    names = stocks.select("ticker", "name").distinct()
    spread = F.when(F.col("close_min") == 0, F.lit(0.0)).otherwise(
        (F.col("close_max") - F.col("close_min")) / F.col("close_min") * F.lit(100.0)
    )
    return (
        per_year.join(names, "ticker")
        .select(
            "ticker",
            "name",
            "year",
            round_half_up(spread, 2).alias("range_percent"),
            "min_price",
            "max_price",
            round_half_up(mean("volume_sum", "volume_count"), 0).alias("avg_volume"),
        )
        .orderBy("ticker", "year", "name")
    )


def prices_with_year(prices: DataFrame) -> DataFrame:
    """Every price row with its calendar year added."""
    return prices.withColumn("year", F.year("date"))


def adjusted_yearly_change(prices: DataFrame) -> DataFrame:
    """Per ticker and year with a close or an adjusted close: the first-to-last percent change
    of either, null for one without values.  The adjusted change counts dividends and splits."""

    def changes(values: DataFrame, name: str) -> DataFrame:
        return ticker_years(values).select(
            "ticker", "year", percent_change("first_close", "last_close").alias(name)
        )

    adjusted = changes(prices.withColumn("close", F.col("adj_close")), "adj_change")
    return changes(prices, "change").join(adjusted, ["ticker", "year"]).where(
        F.col("change").isNotNull() | F.col("adj_change").isNotNull()
    )


def exchange_yearly_report(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per exchange and year: its quoted members, the percent change of a basket with one share
    of each, and the member with the largest change (the smallest ticker of several)."""
    listed = (
        stocks.where("exchange is not null and exchange not in ('', 'N/A', 'NaN')")
        .select("ticker", F.upper("exchange").alias("exchange"))
        .distinct()
    )
    years = ticker_years(prices).where(F.col("first_close").isNotNull())
    loss = -percent_change("first_close", "last_close")
    return (
        years.join(listed, "ticker")
        .groupBy("exchange", "year")
        .agg(
            F.count(F.lit(1)).alias("members"),
            percent_change(F.sum("first_close"), F.sum("last_close")).alias("exchange_change"),
            F.min(F.struct(loss.alias("loss"), "ticker")).alias("top"),
        )
        .select(
            "exchange",
            "year",
            "members",
            "exchange_change",
            F.col("top.ticker").alias("top_gainer"),
            (F.lit(0.0) - F.col("top.loss")).alias("top_gain"),
        )
    )
