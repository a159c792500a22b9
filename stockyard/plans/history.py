"""Jobs over each ticker's price history, with SQL statements of their results (DuckDB dialect)."""

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import history, peers, yearly
from stockyard.session import stored
from stockyard.sources.feed import latest_bars
from stockyard.sources.tables import read_feed_lines, read_prices, read_stocks

PRICE_HISTORY_GAPS_SQL = """
WITH days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM prices)
), spans AS (
  SELECT ticker, min(date) AS first, max(date) AS last FROM prices GROUP BY ticker
), missed AS (
  SELECT ticker, date, n FROM spans JOIN days ON date BETWEEN first AND last
  WHERE (ticker, date) NOT IN (SELECT (ticker, date) FROM prices)
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM missed
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM runs GROUP BY ticker, run
"""

YEARLY_RISK_REPORT_SQL = """
WITH closes AS (
  SELECT ticker, year(date)::INTEGER AS year, date, max(close) AS c FROM prices WHERE close > 0 GROUP BY ALL
), returns AS (
  SELECT ticker, year, (c - lag(c) OVER w) / lag(c) OVER w * 100 AS r, (c - max(c) OVER w) / max(c) OVER w * 100 AS fall
  FROM closes WINDOW w AS (PARTITION BY ticker, year ORDER BY date)
)
SELECT ticker, year, count(*) AS trading_days, stddev_samp(r) AS volatility, min(fall) AS max_drawdown
FROM returns GROUP BY ticker, year
"""

MARKET_BREADTH_SQL = """
WITH closes AS (
  SELECT ticker, date, (date - DATE '1970-01-01')::INTEGER AS day, max(close) AS c
  FROM prices WHERE close > 0 GROUP BY ticker, date
), days AS (
  SELECT date, day, c, lag(c) OVER w AS p, min(day) OVER (PARTITION BY ticker) AS first_day,
         max(c) OVER y AS hi, min(c) OVER y AS lo
  FROM closes
  WINDOW w AS (PARTITION BY ticker ORDER BY day),
         y AS (PARTITION BY ticker ORDER BY day RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING)
)
SELECT date, count(*) AS stocks, count(*) FILTER (c > p) AS advancing, count(*) FILTER (c < p) AS declining,
       count(*) FILTER (c = p) AS unchanged, count(*) FILTER (c > hi AND day - first_day >= 364) AS new_highs,
       count(*) FILTER (c < lo AND day - first_day >= 364) AS new_lows
FROM days GROUP BY date
"""

YEARLY_MOMENTUM_REPORT_SQL = """
WITH ends AS (
  SELECT ticker, year(date)::INTEGER AS year, first(close ORDER BY date, close) AS a,
         first(close ORDER BY date DESC, close DESC) AS b
  FROM prices WHERE close IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
), changes AS (SELECT ticker, year, CASE WHEN a = 0 THEN 0 ELSE (b - a) / a * 100 END AS change FROM ends
), placed AS (
  SELECT *, (1 + floor(5 * (row_number() OVER (PARTITION BY year ORDER BY change, ticker) - 1)
                       / count(*) OVER (PARTITION BY year)))::INTEGER AS fifth
  FROM changes
)
SELECT p.year, p.fifth, count(*) AS stocks, avg(p.change) AS mean_change, count(n.change) AS followed,
       avg(n.change) AS mean_next_change, count(*) FILTER (n.fifth = p.fifth) AS stayed
FROM placed p LEFT JOIN placed n ON n.ticker = p.ticker AND n.year = p.year + 1
GROUP BY p.year, p.fifth
"""

CLOSEST_PEERS_SQL = """
WITH months AS (
  SELECT ticker, (12 * year(date) + month(date))::INTEGER AS m, last(close ORDER BY date, close) AS c
  FROM prices WHERE close > 0 GROUP BY ALL
), returns AS (
  SELECT b.ticker, b.m, (b.c - a.c) / a.c AS r FROM months a JOIN months b ON a.ticker = b.ticker AND a.m = b.m - 1
), members AS (
  SELECT DISTINCT ticker, sector, industry FROM stocks
  WHERE sector NOT IN ('', 'N/A', 'NaN') AND industry NOT IN ('', 'N/A', 'NaN')
), peers AS (
  SELECT DISTINCT a.ticker, b.ticker AS peer FROM members a JOIN members b USING (sector, industry)
  WHERE a.ticker <> b.ticker
), pairs AS (
  SELECT p.ticker, p.peer, round(corr(x.r, y.r), 6) AS correlation, count(*) AS months
  FROM peers p JOIN returns x ON x.ticker = p.ticker JOIN returns y ON y.ticker = p.peer AND y.m = x.m
  GROUP BY ALL HAVING count(*) >= 24 AND min(x.r) < max(x.r) AND min(y.r) < max(y.r)
)
SELECT ticker, (row_number() OVER w)::INTEGER AS rank, peer, correlation, months FROM pairs
WINDOW w AS (PARTITION BY ticker ORDER BY correlation DESC, peer) QUALIFY rank <= 5
"""


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holes in each ticker's history: runs of market days on which it has no price."""
    return history.price_history_gaps(read_prices(spark, data_dir))


def yearly_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: volatility of daily returns and deepest fall from a peak."""
    return history.yearly_risk_report(read_prices(spark, data_dir))


def merge_delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history brought up to date with the delivered price lines and stored as a new
    table, which is returned.  The delivered bars are stored first: Spark then knows their
    size when it joins them to the history."""
    bars = stored(latest_bars(read_feed_lines(spark, data_dir)), "delivered_bars")
    return stored(history.with_corrections(read_prices(spark, data_dir), bars), "price_history")


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading date: stocks that rose and fell, and those at a 52-week high or low."""
    return history.market_breadth(read_prices(spark, data_dir))


def yearly_momentum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a year's winners keep winning: next year's change of each fifth of the stocks, over
    stocks with three closes a year or more."""
    changes = yearly.yearly_change(read_prices(spark, data_dir)).where("quotes >= 3")
    return history.yearly_momentum(changes)


def restated_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published yearly statistics that delivered price corrections change."""
    bars = stored(latest_bars(read_feed_lines(spark, data_dir)), "delivered_bars")
    return history.restated_yearly_stats(read_prices(spark, data_dir), read_stocks(spark, data_dir), bars)


def closest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock, the five stocks of its industry whose monthly returns move most like its own."""
    return peers.closest_peers(read_prices(spark, data_dir), read_stocks(spark, data_dir))
