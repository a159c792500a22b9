"""Data-quality checks of the inputs before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.daily import daily_bars


def orphan_price_tickers(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Tickers with prices but no company row of exactly the same text: their price rows
    (which the company join drops) and first and last date."""
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    listed = stocks.select("ticker").distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def exact_repeats_per(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: rows minus distinct rows, where identical rows agree in every column
    (nulls equal nulls)."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(key)
        .agg((F.sum("_n") - F.count(F.lit(1))).cast("long").alias("exact_repeats"))
    )


def repeated_stock_tickers(stocks: DataFrame) -> DataFrame:
    """Tickers listed in two or more company rows: row count, sorted distinct non-null
    names, and exact repeats."""
    listed = stocks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("name")).alias("names"),
    ).where(F.col("listings") >= 2)
    return listed.join(exact_repeats_per(stocks, "ticker"), "ticker").select(
        "ticker", "listings", "names", "exact_repeats"
    )


def price_quality_report(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per ticker (exact text): rows, exact repeats, dates with two or more distinct closes,
    null closes, zero closes, rows with low above high, whether a company row exists, and
    the first and last date.  Daily bars carry the per-date figures, so the ticker that
    holds most rows is aggregated per date before it is aggregated per ticker."""
    per_ticker = daily_bars(prices).groupBy("ticker").agg(
        F.sum("rows").alias("rows"),
        F.count_if(F.col("close_min") != F.col("close_max")).alias("conflicting_dates"),
        F.sum(F.col("rows") - F.col("quotes")).alias("null_close"),
        F.sum("zero_closes").alias("zero_close"),
        F.sum("inverted").alias("inverted"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = stocks.select("ticker").distinct().withColumn("has_company", F.lit(True))
    return (
        per_ticker.join(exact_repeats_per(prices, "ticker"), "ticker")
        .join(listed, "ticker", "left")
        .select(
            "ticker",
            F.col("rows").cast("long").alias("rows"),
            "exact_repeats",
            "conflicting_dates",
            F.col("null_close").cast("long").alias("null_close"),
            F.col("zero_close").cast("long").alias("zero_close"),
            F.col("inverted").cast("long").alias("inverted"),
            F.coalesce("has_company", F.lit(False)).alias("has_company"),
            "first_date",
            "last_date",
        )
    )


def ticker_year_quality(prices: DataFrame) -> DataFrame:
    """Per (ticker, year): rows, quoted rows (non-null close), null and zero closes, dates
    with two or more distinct closes, rows with low above high, and whether the year has
    the two and three quotes the pairwise and calendar trend readings ask for.  Built from
    the daily bars, so a heavily re-delivered ticker is aggregated per date first."""
    per_year = (
        daily_bars(prices)
        .withColumn("year", F.year("date"))
        .groupBy("ticker", "year")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("quotes").alias("quotes"),
            F.sum(F.col("rows") - F.col("quotes")).alias("null_close"),
            F.sum("zero_closes").alias("zero_close"),
            F.count_if(F.col("close_min") != F.col("close_max")).alias("conflicting_dates"),
            F.sum("inverted").alias("inverted"),
        )
    )
    return per_year.select(
        "ticker",
        "year",
        *[F.col(c).cast("long").alias(c) for c in ("rows", "quotes", "null_close", "zero_close", "conflicting_dates", "inverted")],
        (F.col("quotes") >= 2).alias("two_quotes"),
        (F.col("quotes") >= 3).alias("three_quotes"),
    )


def latest_delivery(prices: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per (ticker, date): the row delivered last, where delivery order is given by
    ``order_cols`` (for example a file name and the row's position in it).  Grouping on
    (ticker, date) spreads a heavily re-delivered ticker over all its dates."""
    value_cols = [c for c in prices.columns if c not in order_cols]
    latest = F.max_by(
        F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order_cols])
    )
    return (
        prices.groupBy("ticker", "date")
        .agg(latest.alias("row"), F.count(F.lit(1)).alias("deliveries"))
        .select("row.*", "deliveries")
    )
