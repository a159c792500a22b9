"""Cleaning, merged-table and row-level jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import cleaning, daily_rows, quality, yearly
from stockyard.session import new_run_dir
from stockyard.sources import feed, sinks
from stockyard.sources.published import MERGED_TEXT, publish, text_options
from stockyard.sources.tables import read_feed_lines, read_prices, read_stocks, table_path

_NULLED = """
cs AS (
  SELECT ticker,
         CASE WHEN exchange IN ('', 'N/A', 'NaN') THEN NULL ELSE exchange END AS exchange,
         CASE WHEN name IN ('', 'N/A', 'NaN') THEN NULL ELSE name END AS name,
         CASE WHEN sector IN ('', 'N/A', 'NaN') THEN NULL ELSE sector END AS sector,
         CASE WHEN industry IN ('', 'N/A', 'NaN') THEN NULL ELSE industry END AS industry
  FROM stocks
)"""

CLASSIFIED_STOCKS_SQL = f"""
WITH {_NULLED}
SELECT * FROM cs WHERE sector IS NOT NULL AND industry IS NOT NULL
"""

PREPARE_MERGED_DATASET_SQL = f"""
WITH {_NULLED}
SELECT p.ticker, p.open, p.close, p.adj_close, p.low, p.high, p.volume, p.date,
       c.exchange, c.name, c.sector, c.industry
FROM prices p JOIN cs c ON p.ticker = c.ticker
WHERE c.sector IS NOT NULL AND c.industry IS NOT NULL
"""

TICKER_NAMES_SQL = """
SELECT ticker, min(name) FILTER (WHERE name <> '') AS name, count(*) AS listings
FROM stocks GROUP BY ticker HAVING min(name) FILTER (WHERE name <> '') IS NOT NULL
"""

DAILY_YEAR_ENDPOINTS_SQL = """
WITH bars AS (
  SELECT ticker, date, min(close) AS cmin, max(close) AS cmax
  FROM prices WHERE close IS NOT NULL GROUP BY ALL
),
ends AS (
  SELECT ticker, year(date)::INT AS year, arg_min(cmin, date) AS f, arg_max(cmax, date) AS l
  FROM bars GROUP BY ALL
)
SELECT p.ticker, p.date, p.close, p.volume, year(p.date)::INT AS year, e.f AS first_close,
       e.l AS last_close
FROM prices p LEFT JOIN ends e ON e.ticker = p.ticker AND e.year = year(p.date)
"""

DAILY_YTD_CHANGE_SQL = """
WITH q AS (SELECT *, year(date)::INT AS year FROM prices WHERE close IS NOT NULL),
ends AS (
  SELECT ticker, year, arg_min(close, (date, close)) AS f, sum(volume)::BIGINT AS v
  FROM q GROUP BY ALL
)
SELECT q.ticker, q.date, q.close, q.year, e.f AS first_close,
       CASE WHEN e.f = 0 THEN 0.0 ELSE (q.close - e.f) / e.f * 100.0 END AS ytd_change,
       e.v AS year_volume
FROM q JOIN ends e USING (ticker, year)
"""

PRICES_WITH_YEAR_SQL = """
SELECT ticker, open, close, adj_close, low, high, volume, date, year(date)::INT AS year
FROM prices
"""

TRADING_DAY_NUMBER_SQL = """
SELECT *, year(date)::INT AS year,
       row_number() OVER (
         PARTITION BY ticker, year(date)
         ORDER BY date, open NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST,
                  low NULLS FIRST, high NULLS FIRST, volume NULLS FIRST
       ) AS day_number
FROM prices
"""

YEARLY_RANGE_STATS_SQL = """
WITH m AS (
  SELECT p.*, s.name, year(p.date)::INT AS year FROM prices p JOIN stocks s USING (ticker)
)
SELECT ticker, name, year,
       round(CASE WHEN min(close) = 0 THEN 0.0
                  ELSE (max(close) - min(close)) / min(close) * 100.0 END, 2) AS range_percent,
       min(low) AS min_price, max(high) AS max_price, round(avg(volume), 0) AS avg_volume
FROM m GROUP BY ticker, name, year
"""


def classified_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows with missing markers nulled and unclassified companies removed."""
    return cleaning.classified_stocks(read_stocks(spark, data_dir))


def ticker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One company name per ticker, with its number of company rows."""
    return cleaning.ticker_names(read_stocks(spark, data_dir))


def prepare_merged_dataset(spark: SparkSession, data_dir: str, table: str = "merged_prices") -> DataFrame:
    """The merged table: every price row joined to each classified company row of its
    ticker.  It is stored as semicolon-separated text with a header, shown by the table
    ``table`` in place of an earlier run's rows, and returned as read back from there."""
    merged = cleaning.prepare_merged(read_prices(spark, data_dir), read_stocks(spark, data_dir))
    return publish(spark, table, merged, sinks.write_merged_csv, "csv", text_options(MERGED_TEXT))


def read_merged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged table written by ``write_merged_csv`` with the declared 12-column schema."""
    return (
        spark.read.schema(schemas.MERGED)
        .option("sep", ";")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", "true")  # names may hold line breaks
        .option("mode", "FAILFAST")
        .csv(path)
    )


def merged_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows written as semicolon CSV with header, then read back with the declared
    schema; the rows read back are returned."""
    merged = cleaning.prepare_merged(read_prices(spark, data_dir), read_stocks(spark, data_dir))
    folder = new_run_dir(spark, "merged_round_trip")
    sinks.write_merged_csv(merged, folder)
    return read_merged_csv(spark, folder)


def prices_with_year(spark: SparkSession, data_dir: str, table: str = "prices_with_year") -> DataFrame:
    """Every price row with its calendar year, stored as the named table ``table`` in place of
    an earlier run's rows, and read back from it."""
    rows = yearly.prices_with_year(read_prices(spark, data_dir))
    return publish(spark, table, rows, lambda df, folder: df.write.parquet(folder))


def trading_day_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with its year and its position in its ticker-year in date order."""
    return daily_rows.trading_day_number(read_prices(spark, data_dir))


def daily_year_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with its ticker-year's first and last close."""
    return daily_rows.daily_year_endpoints(read_prices(spark, data_dir))


def complete_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per ticker from the company list and the delivered company lines, so that reports
    can keep companies whose listed record lacks a sector or industry."""
    records = feed.company_records(read_feed_lines(spark, data_dir))
    return cleaning.complete_company_list(read_stocks(spark, data_dir), records)


def daily_ytd_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quoted price row with its year-to-date change and the year's volume."""
    return daily_rows.daily_ytd_change(read_prices(spark, data_dir))


def hot_ticker_dedup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker and date: the version delivered last, with the number of
    deliveries.  Delivery order is the order in which price files were stored (file time, then
    file name) and of the rows within each, from Spark's file metadata."""
    prices = spark.read.schema(schemas.PRICES).parquet(table_path(data_dir, "prices")).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return quality.latest_delivery(prices, ["_time", "_file", "_row"])


def yearly_range_stats(spark: SparkSession, data_dir: str, table: str = "yearly_range_stats") -> DataFrame:
    """Per stock, name and year: close spread, price extremes and whole-number mean volume,
    stored as JSON lines, which the table ``table`` shows in place of an earlier run's; read
    back from there, ordered by ticker, year."""
    stats = yearly.yearly_range_stats(read_prices(spark, data_dir), read_stocks(spark, data_dir))
    return publish(spark, table, stats, sinks.write_json, "json").orderBy("ticker", "year", "name")
