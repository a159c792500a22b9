"""Industry-level yearly reports over the merged price-company rows.

The merged table repeats every price row once per classified company row with the same
ticker.  None of these reports needs the daily rows themselves: each is computed from the
per ticker-year roll-up joined to the per (ticker, sector, industry) count of company rows,
so the join runs at ticker-year grain and a ticker holding a large share of all price rows
never meets a join or a window as raw rows.  Every report can also be made from a stored
merged table: pass it as ``prices`` and None as ``stocks``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change
from stockyard.operators.cleaning import industry_memberships
from stockyard.operators.daily import ticker_years

GROUP = ["sector", "industry", "year"]


def industry_ticker_years(
    prices: DataFrame | None, stocks: DataFrame | None, years: DataFrame | None = None
) -> DataFrame:
    """Per (sector, industry, year, ticker) of merged rows: the ticker-year roll-up plus
    ``copies``, the number of company rows that repeat each price row in that industry.
    A ready roll-up (``years``) may be passed instead of the price rows.  Without ``stocks``,
    ``prices`` is a merged table: it is rolled up per ticker and industry, and its rows
    already hold the copies."""
    if stocks is None:
        listed = prices.withColumn("ticker", F.struct("ticker", "sector", "industry"))
        rolled = ticker_years(listed).withColumnRenamed("ticker", "listed")
        return rolled.select("listed.*", "*", F.lit(1).alias("copies")).drop("listed")
    rollup = ticker_years(prices) if years is None else years
    return rollup.join(industry_memberships(stocks), "ticker")


def _winner(value: str):
    """Ordering that makes ``min`` pick the largest value, ties to the smallest ticker;
    null when the value is null so such tickers never win."""
    v = F.col(value)
    return F.when(
        v.isNotNull(),
        F.struct((-v).alias("key"), F.col("ticker").alias("ticker"), v.alias("value")),
    )


def _scored(prices: DataFrame | None, stocks: DataFrame | None, years: DataFrame | None = None) -> DataFrame:
    return industry_ticker_years(prices, stocks, years).select(
        *GROUP,
        "ticker",
        "first_close",
        "last_close",
        percent_change("first_close", "last_close").alias("change"),
        (F.col("copies") * F.coalesce(F.col("volume_sum"), F.lit(0))).alias("volume"),
    )


def industry_yearly_report(
    prices: DataFrame | None, stocks: DataFrame | None, years: DataFrame | None = None
) -> DataFrame:
    """Per (sector, industry, year): price-weighted industry change (percent change from the
    sum of the members' first closes to the sum of their last closes), the top gaining
    ticker and its change, and the most traded ticker and its volume.  Ties go to the
    smallest ticker.  Unrounded and unordered."""
    best_gain = F.min(_winner("change"))
    best_volume = F.min(_winner("volume"))
    out = (
        _scored(prices, stocks, years)
        .groupBy(*GROUP)
        .agg(
            F.sum("first_close").alias("first_sum"),
            F.sum("last_close").alias("last_sum"),
            best_gain.alias("gain"),
            best_volume.alias("traded"),
        )
    )
    return out.select(
        *GROUP,
        percent_change("first_sum", "last_sum").alias("industry_change"),
        F.col("gain.ticker").alias("top_gainer"),
        F.col("gain.value").alias("top_gain"),
        F.col("traded.ticker").alias("most_traded"),
        F.col("traded.value").alias("top_volume"),
    )


def industry_basket_change(prices: DataFrame, stocks: DataFrame | None) -> DataFrame:
    """Per (sector, industry, year): members with a non-null close, the sums of their first
    and last closes, and the basket's percent change between the two sums."""
    return (
        _scored(prices, stocks)
        .groupBy(*GROUP)
        .agg(
            F.count("first_close").alias("members"),
            F.sum("first_close").alias("first_sum"),
            F.sum("last_close").alias("last_sum"),
        )
        .withColumn("industry_change", percent_change("first_sum", "last_sum"))
    )


def industry_top_gainer(prices: DataFrame, stocks: DataFrame | None) -> DataFrame:
    """Per (sector, industry, year) with a quoted member: the ticker with the largest
    first-to-last change (ties to the smallest ticker) and that change, maybe negative."""
    return (
        _scored(prices, stocks)
        .where(F.col("change").isNotNull())
        .groupBy(*GROUP)
        .agg(F.min(_winner("change")).alias("gain"))
        .select(*GROUP, F.col("gain.ticker").alias("top_gainer"), F.col("gain.value").alias("top_gain"))
    )


def industry_most_traded(prices: DataFrame, stocks: DataFrame | None) -> DataFrame:
    """Per (sector, industry, year): the ticker with the largest summed volume over its
    merged rows (ties to the smallest ticker) and that volume."""
    return (
        _scored(prices, stocks)
        .groupBy(*GROUP)
        .agg(F.min(_winner("volume")).alias("traded"))
        .select(
            *GROUP,
            F.col("traded.ticker").alias("most_traded"),
            F.col("traded.value").alias("top_volume"),
        )
    )


def industry_ticker_report(
    prices: DataFrame | None, stocks: DataFrame | None, years: DataFrame | None = None
) -> DataFrame:
    """Per (sector, industry, year, ticker) of merged rows with a non-null close: the
    day-weighted industry change, the ticker's peak year-to-date gain and its total volume.

    The day-weighted change compares, over all merged rows of the industry-year, the sum of
    each row's ticker-year first close with the sum of the rows' own closes; a ticker-year
    with ``n`` quoted rows and ``c`` company copies contributes ``c * n * first`` and
    ``c * sum(close)``.  The industry totals are a grouped sum joined back on the three keys.
    A ready roll-up (``years``) may be passed instead of the price rows.
    """
    rows = industry_ticker_years(prices, stocks, years).where(F.col("quotes") > 0)
    weighted = rows.select(
        *GROUP,
        "ticker",
        percent_change("first_close", "close_max").alias("peak_gain"),
        (F.col("copies") * F.col("volume_sum_quoted")).alias("total_volume"),
        (F.col("copies") * F.col("quotes") * F.col("first_close")).alias("w_first"),
        (F.col("copies") * F.col("close_sum")).alias("w_close"),
    )
    totals = weighted.groupBy(*GROUP).agg(
        percent_change(F.sum("w_first"), F.sum("w_close")).alias("industry_change")
    )
    return weighted.join(totals, GROUP).select(
        *GROUP, "ticker", "industry_change", "peak_gain", "total_volume"
    )


def industry_daily_index(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per industry and date: its stocks with a close, and an index that starts at 100 and moves with
    the summed closes of the stocks that also have an earlier close, so that entering and
    leaving stocks don't move it.  Of several closes on one date the largest counts; closes of
    0 or less don't.  The running window holds one row per date of an industry."""
    close, before = F.col("close"), F.col("before")
    days = (
        prices.where(close > 0)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"))
        .withColumn("before", F.lag("close").over(Window.partitionBy("ticker").orderBy("date")))
    )
    growth = F.sum(F.when(before.isNotNull(), close)) / F.sum(before)
    order = Window.partitionBy("sector", "industry").orderBy("date")
    return (
        days.join(industry_memberships(stocks), "ticker")
        .groupBy("sector", "industry", "date")
        .agg(F.count(F.lit(1)).alias("members"), F.coalesce(growth, F.lit(1.0)).alias("growth"))
        .select("sector", "industry", "date", "members", (100 * F.product("growth").over(order)).alias("index_level"))
    )
