"""Cleaning the company list and building the merged price-company table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.text import nullify_markers


def nullify_stock_markers(stocks: DataFrame) -> DataFrame:
    """Empty text and the exact markers 'N/A' and 'NaN' become null in the text columns;
    the ticker is never changed."""
    return stocks.select(
        "ticker", *[nullify_markers(c).alias(c) for c in schemas.STOCK_TEXT_COLUMNS]
    )


def classified_stocks(stocks: DataFrame) -> DataFrame:
    """Company rows with markers nulled and rows without sector or industry removed.

    Repeated rows stay: each one repeats the price rows it joins to.
    """
    return nullify_stock_markers(stocks).where(
        F.col("sector").isNotNull() & F.col("industry").isNotNull()
    )


def prepare_merged(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every price row joined to every classified company row with exactly the same ticker.

    Columns: the 8 price columns, then exchange, name, sector, industry.  No dedup, no order.
    """
    merged = prices.join(classified_stocks(stocks), "ticker")
    return merged.select(*schemas.MERGED_COLUMNS)


def ticker_names(stocks: DataFrame) -> DataFrame:
    """One name per ticker: the smallest non-null, non-empty name (binary order), with the
    number of company rows listed for the ticker.  Used for many-to-one lookups."""
    name = F.when(F.col("name") != "", F.col("name"))
    return (
        stocks.groupBy("ticker")
        .agg(F.min(name).alias("name"), F.count(F.lit(1)).alias("listings"))
        .where(F.col("name").isNotNull())
    )


def merged_ticker_profile(stocks: DataFrame) -> DataFrame:
    """Per ticker with at least one classified company row: how many such rows it has
    (each repeats the ticker's price rows in the merged table) and its smallest name."""
    return classified_stocks(stocks).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("copies"), F.min("name").alias("name")
    )


def industry_memberships(stocks: DataFrame) -> DataFrame:
    """Per (ticker, sector, industry) of classified company rows: the number of rows, i.e.
    how many times each price row of the ticker appears in that industry's merged rows."""
    return classified_stocks(stocks).groupBy("ticker", "sector", "industry").agg(
        F.count(F.lit(1)).alias("copies")
    )


def complete_company_list(stocks: DataFrame, records: DataFrame) -> DataFrame:
    """One row per ticker of the company list and of delivered company records (which have a
    ``line_id``, larger when newer): the newest exchange and name that aren't missing, and the
    newest sector and industry that stand together.  The company list counts as oldest; of its
    own values the smallest is taken.  ``recovered`` marks tickers that only the records classify.
    """
    line = F.col("line_id")
    both = F.col("sector").isNotNull() & F.col("industry").isNotNull()
    pair = F.when(both, F.struct("sector", "industry"))

    def listed(value):
        return F.min(F.when(line.isNull(), value))

    def newest(value):
        return F.coalesce(F.max_by(value, F.when(value.isNotNull(), line)), listed(value))

    return (
        nullify_stock_markers(stocks)
        .unionByName(records.select("line_id", *schemas.STOCK_COLUMNS), allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            newest(F.col("exchange")).alias("exchange"),
            newest(F.col("name")).alias("name"),
            newest(pair).alias("pair"),
            listed(pair).alias("listed_pair"),
        )
        .select(
            "ticker",
            "exchange",
            "name",
            "pair.sector",
            "pair.industry",
            (F.col("pair").isNotNull() & F.col("listed_pair").isNull()).alias("recovered"),
        )
    )
