"""Industry report jobs over the merged price-company rows.

The SQL constants state each result over the raw tables in DuckDB's dialect: they build
the merged rows literally (prices joined to every classified company row) and aggregate
them, an independent formulation of what the Spark jobs compute from roll-ups.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.numeric import format_fixed
from stockyard.operators import industry
from stockyard.operators.ordering import rank_rows
from stockyard.plans.cleaning import read_merged_csv
from stockyard.session import checkpointed, new_run_dir
from stockyard.sources import sinks
from stockyard.sources.published import LIST_TEXT, publish, text_options
from stockyard.sources.tables import read_prices, read_stocks


def _pc(s: str, e: str) -> str:
    return f"(CASE WHEN {s} = 0 THEN 0.0 ELSE ({e} - {s}) / {s} * 100.0 END)"


MERGED_ROWS_SQL = """
cs AS (
  SELECT ticker,
         CASE WHEN sector IN ('', 'N/A', 'NaN') THEN NULL ELSE sector END AS sector,
         CASE WHEN industry IN ('', 'N/A', 'NaN') THEN NULL ELSE industry END AS industry
  FROM stocks
),
merged AS (
  SELECT p.ticker, p.close, p.volume, p.date, c.sector, c.industry
  FROM prices p JOIN cs c ON p.ticker = c.ticker
  WHERE c.sector IS NOT NULL AND c.industry IS NOT NULL
)"""

_PER_TICKER_SQL = f"""
WITH {MERGED_ROWS_SQL},
bars AS (
  SELECT sector, industry, year(date)::INT AS year, ticker, date,
         min(close) AS cmin, max(close) AS cmax
  FROM merged WHERE close IS NOT NULL GROUP BY ALL
),
ends AS (
  SELECT sector, industry, year, ticker,
         arg_min(cmin, date) AS f, arg_max(cmax, date) AS l
  FROM bars GROUP BY ALL
),
vol AS (
  SELECT sector, industry, year(date)::INT AS year, ticker,
         coalesce(sum(volume), 0)::BIGINT AS v
  FROM merged GROUP BY ALL
),
t AS (
  SELECT v.*, e.f, e.l, {_pc('e.f', 'e.l')} AS ch
  FROM vol v LEFT JOIN ends e USING (sector, industry, year, ticker)
)"""

INDUSTRY_YEARLY_REPORT_SQL = f"""
{_PER_TICKER_SQL}
SELECT sector, industry, year,
       {_pc('sum(f)', 'sum(l)')} AS industry_change,
       first(ticker ORDER BY ch DESC, ticker) FILTER (WHERE ch IS NOT NULL) AS top_gainer,
       max(ch) AS top_gain,
       first(ticker ORDER BY v DESC, ticker) AS most_traded,
       max(v) AS top_volume
FROM t GROUP BY sector, industry, year
"""

INDUSTRY_BASKET_CHANGE_SQL = f"""
{_PER_TICKER_SQL}
SELECT sector, industry, year, count(f) AS members, sum(f) AS first_sum, sum(l) AS last_sum,
       {_pc('sum(f)', 'sum(l)')} AS industry_change
FROM t GROUP BY sector, industry, year
"""

INDUSTRY_TOP_GAINER_SQL = f"""
{_PER_TICKER_SQL}
SELECT sector, industry, year, first(ticker ORDER BY ch DESC, ticker) AS top_gainer,
       max(ch) AS top_gain
FROM t WHERE ch IS NOT NULL GROUP BY sector, industry, year
"""

INDUSTRY_MOST_TRADED_SQL = f"""
{_PER_TICKER_SQL}
SELECT sector, industry, year, first(ticker ORDER BY v DESC, ticker) AS most_traded,
       max(v) AS top_volume
FROM t GROUP BY sector, industry, year
"""

INDUSTRY_TICKER_REPORT_SQL = f"""
WITH {MERGED_ROWS_SQL},
q AS (SELECT *, year(date)::INT AS year FROM merged WHERE close IS NOT NULL),
firsts AS (
  SELECT ticker, year, arg_min(close, (date, close)) AS first
  FROM q GROUP BY ticker, year
),
rows AS (SELECT q.*, f.first FROM q JOIN firsts f USING (ticker, year)),
ind AS (
  SELECT sector, industry, year, {_pc('sum(first)', 'sum(close)')} AS industry_change
  FROM rows GROUP BY ALL
)
SELECT r.sector, r.industry, r.year, r.ticker, i.industry_change,
       {_pc('min(r.first)', 'max(r.close)')} AS peak_gain, sum(r.volume)::BIGINT AS total_volume
FROM rows r JOIN ind i USING (sector, industry, year)
GROUP BY r.sector, r.industry, r.year, r.ticker, i.industry_change
"""

INDUSTRY_SECTOR_ORDER_REPORT_SQL = f"""
WITH r AS ({INDUSTRY_YEARLY_REPORT_SQL})
SELECT row_number() OVER (ORDER BY sector DESC, industry_change DESC, industry, year) AS rank,
       sector, industry, year, industry_change, top_gainer, top_gain, most_traded, top_volume
FROM r
"""

INDUSTRY_DAILY_INDEX_SQL = """
WITH closes AS (SELECT ticker, date, max(close) AS c FROM prices WHERE close > 0 GROUP BY ticker, date
), days AS (SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY date) AS p FROM closes
), members AS (
  SELECT DISTINCT ticker, sector, industry FROM stocks
  WHERE sector NOT IN ('', 'N/A', 'NaN') AND industry NOT IN ('', 'N/A', 'NaN')
), moves AS (
  SELECT sector, industry, date, count(*) AS members, coalesce(sum(c) FILTER (p > 0) / sum(p), 1) AS growth
  FROM days JOIN members USING (ticker) GROUP BY ALL
)
SELECT sector, industry, date, members,
       100 * exp(sum(ln(growth)) OVER (PARTITION BY sector, industry ORDER BY date)) AS index_level
FROM moves
"""


def _two_decimals(x: str) -> str:
    return f"printf('%.2f', round_even(({x}) * 100.0, 0) / 100.0 + 0.0)"


INDUSTRY_REPORT_TEXT_SQL = f"""
WITH r AS ({INDUSTRY_YEARLY_REPORT_SQL})
SELECT row_number() OVER (ORDER BY industry_change DESC, sector, industry, year) AS rank,
       concat_ws(chr(9), coalesce(sector, ''), coalesce(industry, ''), coalesce(year::VARCHAR, ''),
                 coalesce({_two_decimals('industry_change')}, ''), coalesce(top_gainer, ''),
                 coalesce({_two_decimals('top_gain')}, ''), coalesce(most_traded, ''),
                 coalesce(top_volume::VARCHAR, '')) AS line
FROM r
"""

# Report line: the eight fields joined by tabs; changes with two decimals.
REPORT_LINE_FIELDS = [
    "sector",
    "industry",
    "year",
    "industry_change",
    "top_gainer",
    "top_gain",
    "most_traded",
    "top_volume",
]


def report_line(df: DataFrame) -> DataFrame:
    """Adds ``line``: the report fields joined by tabs, changes to two decimals (half to
    even), the volume as an integer; a missing value is written as an empty field."""
    parts = []
    for c in REPORT_LINE_FIELDS:
        v = format_fixed(c, 2) if c in ("industry_change", "top_gain") else F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("")))
    return df.withColumn("line", F.concat_ws("\t", *parts))


def _inputs(spark: SparkSession, data_dir: str):
    return read_prices(spark, data_dir), read_stocks(spark, data_dir)


def industry_yearly_report(spark: SparkSession, data_dir: str, order: str = "change") -> DataFrame:
    """Per industry-year: basket change, top gainer and most traded stock, ordered by
    industry change descending, or with ``order='sector'`` by sector then change; also
    written as tab-separated text lines with two-decimal changes."""
    out = industry.industry_yearly_report(*_inputs(spark, data_dir))
    if order == "sector":
        out = out.orderBy(F.desc("sector"), F.desc("industry_change"), "industry", "year")
    else:
        out = out.orderBy(F.desc("industry_change"), "sector", "industry", "year")
    # One row per industry-year: checkpointed once, then written and returned.
    out = checkpointed(out)
    sinks.write_text(report_line(out), "line", new_run_dir(spark, "industry_yearly_report"))
    return out


def industry_report_from_merged_file(spark: SparkSession, path: str) -> DataFrame:
    """The per industry-year report made from the text files of a merged table at ``path``
    alone, without the price and company tables, ordered by industry change descending."""
    return industry.industry_yearly_report(read_merged_csv(spark, path), None).orderBy(
        F.desc("industry_change"), "sector", "industry", "year"
    )


def industry_basket_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry-year: change of a basket holding one share of each member."""
    return industry.industry_basket_change(*_inputs(spark, data_dir))


def industry_top_gainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry-year: the stock with the largest first-to-last change."""
    return industry.industry_top_gainer(*_inputs(spark, data_dir))


def industry_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry-year: the stock with the largest total volume."""
    return industry.industry_most_traded(*_inputs(spark, data_dir))


def industry_sector_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry-year report numbered by sector descending, then change descending."""
    out = industry.industry_yearly_report(*_inputs(spark, data_dir))
    ranked = rank_rows(out, [F.desc("sector"), F.desc("industry_change"), "industry", "year"])
    return ranked.select("rank", *REPORT_LINE_FIELDS)


def industry_report_text(spark: SparkSession, data_dir: str, table: str = "industry_report_text") -> DataFrame:
    """The industry-year report as tab-separated lines ordered by change descending, returned
    with each line's rank.  The lines are stored as one text file, which the table ``table``
    shows in place of an earlier run's."""
    out = industry.industry_yearly_report(*_inputs(spark, data_dir))
    ranked = rank_rows(out, [F.desc("industry_change"), "sector", "industry", "year"])
    lines = report_line(ranked).select("rank", "line")
    publish(spark, table, lines.orderBy("rank").select(F.col("line").alias("value")), sinks.write_text_file, "text")
    return lines


def industry_ticker_report(spark: SparkSession, data_dir: str, table: str = "industry_ticker_report") -> DataFrame:
    """Per industry-year and ticker: day-weighted industry change, peak gain and volume,
    ordered by industry change descending.  Stored as comma-separated text without header,
    which the table ``table`` shows in place of an earlier run's, and read back from there."""
    order = [F.desc("industry_change"), "sector", "industry", "year", "ticker"]
    out = industry.industry_ticker_report(*_inputs(spark, data_dir)).orderBy(*order)
    return publish(spark, table, out, sinks.write_csv, "csv", text_options(LIST_TEXT)).orderBy(*order)


def industry_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily price index per industry that stays comparable while companies enter and leave."""
    return industry.industry_daily_index(*_inputs(spark, data_dir))
