"""Yearly stock statistics jobs: read a data folder, return the report.

Each job takes a session and the folder holding the ``prices`` and ``stocks`` tables.  The
SQL constants state the same results in portable SQL (DuckDB dialect) over tables named
``prices`` and ``stocks``; the tests compare the Spark jobs with them.
"""

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import yearly
from stockyard.session import new_run_dir
from stockyard.sources import sinks
from stockyard.sources.tables import read_prices, read_stocks

YEARLY_STATS_SCHEMA = (
    "ticker string, name string, year int, percent_change double, min_price double, "
    "max_price double, avg_volume double"
)

# Shared SQL pieces: per ticker-year first and last close (smallest close first and largest
# last on a repeated date), and half-to-even rounding on the value scaled by 10**d.
_ENDPOINTS_SQL = """
bars AS (
  SELECT ticker, date, min(close) AS cmin, max(close) AS cmax, count(*) AS n
  FROM prices WHERE close IS NOT NULL GROUP BY ticker, date
),
ends AS (
  SELECT ticker, year(date)::INT AS year,
         arg_min(cmin, date) AS first_close, arg_max(cmax, date) AS last_close,
         min(date) AS first_date, max(date) AS last_date, sum(n)::BIGINT AS quotes
  FROM bars GROUP BY 1, 2
)"""


def _pc(s: str, e: str) -> str:
    return f"(CASE WHEN {s} = 0 THEN 0.0 ELSE ({e} - {s}) / {s} * 100.0 END)"


def _re(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10**d}.0, 0) / {10**d}.0 + 0.0)"


YEARLY_ENDPOINTS_SQL = f"""
WITH {_ENDPOINTS_SQL}
SELECT ticker, year, first_date, first_close, last_date, last_close, quotes FROM ends
"""

YEARLY_CHANGE_SQL = f"""
WITH {_ENDPOINTS_SQL},
ch AS (SELECT *, {_pc('first_close', 'last_close')} AS change FROM ends)
SELECT ticker, year, change, {_re('change', 0)} AS change_0, {_re('change', 1)} AS change_1,
       {_re('change', 2)} AS change_2, quotes
FROM ch
"""

YEARLY_VOLUME_AND_EXTREMES_SQL = """
SELECT ticker, year(date)::INT AS year, min(low) AS min_low, max(high) AS max_high,
       sum(volume)::BIGINT AS total_volume, avg(volume) AS avg_volume
FROM prices GROUP BY 1, 2
"""

YEARLY_STOCK_STATS_SQL = f"""
WITH {_ENDPOINTS_SQL},
names AS (
  SELECT ticker, min(name) AS name FROM stocks
  WHERE name IS NOT NULL AND name <> '' GROUP BY ticker
),
stats AS (
  SELECT ticker, year(date)::INT AS year, min(low) AS lo, max(high) AS hi, avg(volume) AS av
  FROM prices GROUP BY 1, 2
)
SELECT s.ticker, n.name, s.year,
       {_re(_pc('e.first_close', 'e.last_close'), 2)} AS percent_change,
       {_re('s.lo', 2)} AS min_price, {_re('s.hi', 2)} AS max_price,
       {_re('s.av', 2)} AS avg_volume
FROM stats s JOIN names n USING (ticker)
LEFT JOIN ends e ON e.ticker = s.ticker AND e.year = s.year
ORDER BY s.ticker, s.year
"""

def yearly_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker-year: first and last close and date, and the number of quotes."""
    return yearly.yearly_endpoints(read_prices(spark, data_dir))


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker-year: percent change, unrounded and rounded to 0, 1, 2 places."""
    return yearly.yearly_change(read_prices(spark, data_dir))


def yearly_volume_and_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker-year: lowest low, highest high, total and mean volume."""
    return yearly.yearly_volume_and_extremes(read_prices(spark, data_dir))


def yearly_stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: change, extremes and mean volume with the company name, ordered
    by ticker and year.  Written as a tab-separated report (one line per row) in a fresh
    run folder and returned as read back from it."""
    stats = yearly.yearly_stock_stats(read_prices(spark, data_dir), read_stocks(spark, data_dir))
    folder = new_run_dir(spark, "yearly_stock_stats")
    sinks.write_tsv(stats, folder)
    written = spark.read.schema(YEARLY_STATS_SCHEMA).options(sep="\t", quote='"', escape='"', multiLine=True).csv(folder)
    return written.orderBy("ticker", "year")


ADJUSTED_YEARLY_CHANGE_SQL = """
WITH quoted AS (
  SELECT ticker, year(date)::INTEGER AS year, date, close, adj_close FROM prices
), ends AS (
  SELECT ticker, year,
    first(close ORDER BY date, close) FILTER (close IS NOT NULL) AS c1,
    first(close ORDER BY date DESC, close DESC) FILTER (close IS NOT NULL) AS c2,
    first(adj_close ORDER BY date, adj_close) FILTER (adj_close IS NOT NULL) AS a1,
    first(adj_close ORDER BY date DESC, adj_close DESC) FILTER (adj_close IS NOT NULL) AS a2
  FROM quoted GROUP BY ticker, year
)
SELECT ticker, year,
  CASE WHEN c1 = 0 THEN 0 ELSE (c2 - c1) / c1 * 100 END AS change,
  CASE WHEN a1 = 0 THEN 0 ELSE (a2 - a1) / a1 * 100 END AS adj_change
FROM ends WHERE c1 IS NOT NULL OR a1 IS NOT NULL
"""

EXCHANGE_YEARLY_REPORT_SQL = """
WITH ends AS (
  SELECT ticker, year(date)::INTEGER AS year,
    first(close ORDER BY date, close) AS c1, first(close ORDER BY date DESC, close DESC) AS c2
  FROM prices WHERE close IS NOT NULL GROUP BY ALL
), members AS (
  SELECT DISTINCT ticker, upper(exchange) AS exchange FROM stocks
  WHERE exchange NOT IN ('', 'N/A', 'NaN')
), changes AS (
  SELECT *, CASE WHEN c1 = 0 THEN 0 ELSE (c2 - c1) / c1 * 100 END AS change FROM ends JOIN members USING (ticker)
)
SELECT exchange, year, count(*) AS members,
  CASE WHEN sum(c1) = 0 THEN 0 ELSE (sum(c2) - sum(c1)) / sum(c1) * 100 END AS exchange_change,
  first(ticker ORDER BY change DESC, ticker) AS top_gainer, max(change) AS top_gain
FROM changes GROUP BY exchange, year
"""


def adjusted_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: percent change of the close and of the adjusted close."""
    return yearly.adjusted_yearly_change(read_prices(spark, data_dir))


def exchange_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and year: members, basket change and top-gaining stock."""
    return yearly.exchange_yearly_report(read_prices(spark, data_dir), read_stocks(spark, data_dir))
