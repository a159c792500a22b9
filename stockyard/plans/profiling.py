"""Profiling and data-quality jobs over the raw inputs.

Jobs that profile both inputs return a ``table_name`` column first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import profiling, quality
from stockyard.sources.tables import read_prices, read_stocks


def _both(spark: SparkSession, data_dir: str):
    return {"prices": read_prices(spark, data_dir), "stocks": read_stocks(spark, data_dir)}


def _per_table(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    out = None
    for name, df in _both(spark, data_dir).items():
        part = fn(df).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


_COLUMNS = [
    (table, field.name, position, field.dataType.simpleString())
    for table, schema in (("prices", schemas.PRICES), ("stocks", schemas.STOCKS))
    for position, field in enumerate(schema.fields, 1)
]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, "
    f"'{kind}' AS data_type, count({name}) AS non_null, count(*) AS rows FROM {table}"
    for table, name, position, kind in _COLUMNS
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count({name}) AS nulls FROM {table}"
    for table, name, _, _ in _COLUMNS
)

TICKER_YEAR_QUALITY_SQL = """
WITH d AS (
  SELECT ticker, date, count(*) AS n, count(close) AS q, min(close) AS cmin, max(close) AS cmax,
         count(*) FILTER (WHERE close = 0) AS z, count(*) FILTER (WHERE low > high) AS inv
  FROM prices GROUP BY ticker, date
)
SELECT ticker, year(date)::INT AS year, sum(n)::BIGINT AS rows, sum(q)::BIGINT AS quotes,
       sum(n - q)::BIGINT AS null_close, sum(z)::BIGINT AS zero_close,
       count(*) FILTER (WHERE cmin <> cmax) AS conflicting_dates, sum(inv)::BIGINT AS inverted,
       sum(q) >= 2 AS two_quotes, sum(q) >= 3 AS three_quotes
FROM d GROUP BY ticker, year(date)
"""

PREVIEW_ROWS_SQL = """
WITH p AS (
  SELECT row_number() OVER (
           ORDER BY ticker NULLS FIRST, open NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST,
                    low NULLS FIRST, high NULLS FIRST, volume NULLS FIRST, date NULLS FIRST) AS rank, *
  FROM prices
), s AS (
  SELECT row_number() OVER (
           ORDER BY ticker NULLS FIRST, exchange NULLS FIRST, name NULLS FIRST, sector NULLS FIRST,
                    industry NULLS FIRST) AS rank, *
  FROM stocks
)
SELECT 'prices' AS table_name, *, NULL AS exchange, NULL AS name, NULL AS sector, NULL AS industry
FROM p WHERE rank <= 5
UNION ALL
SELECT 'stocks', rank, ticker, NULL, NULL, NULL, NULL, NULL, NULL, NULL, exchange, name, sector, industry
FROM s WHERE rank <= 5
"""

DUPLICATE_COUNT_SQL = """
SELECT 'prices' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prices)) AS duplicates FROM prices
UNION ALL
SELECT 'stocks', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stocks))
FROM stocks
"""

ORPHAN_PRICE_TICKERS_SQL = """
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM prices WHERE ticker NOT IN (SELECT ticker FROM stocks) GROUP BY ticker
"""

REPEATED_STOCK_TICKERS_SQL = """
WITH d AS (SELECT ticker, count(*) AS k FROM (SELECT DISTINCT * FROM stocks) GROUP BY ticker)
SELECT s.ticker, count(*) AS listings,
       coalesce(list(DISTINCT s.name ORDER BY s.name) FILTER (WHERE s.name IS NOT NULL), []) AS names,
       count(*) - min(d.k) AS exact_repeats
FROM stocks s JOIN d USING (ticker) GROUP BY s.ticker HAVING count(*) >= 2
"""

PRICE_QUALITY_REPORT_SQL = """
WITH d AS (SELECT ticker, count(*) AS k FROM (SELECT DISTINCT * FROM prices) GROUP BY ticker),
c AS (
  SELECT ticker, count(*) AS conflicting_dates FROM (
    SELECT ticker, date FROM prices WHERE close IS NOT NULL
    GROUP BY ticker, date HAVING count(DISTINCT close) >= 2
  ) GROUP BY ticker
)
SELECT p.ticker, count(*) AS rows, count(*) - min(d.k) AS exact_repeats,
       coalesce(min(c.conflicting_dates), 0) AS conflicting_dates,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       count(*) FILTER (WHERE low > high) AS inverted,
       p.ticker IN (SELECT ticker FROM stocks) AS has_company,
       min(date) AS first_date, max(date) AS last_date
FROM prices p JOIN d USING (ticker) LEFT JOIN c USING (ticker)
GROUP BY p.ticker
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM prices"""
    for c in schemas.PRICE_NUMERIC_COLUMNS
)

DESCRIBE_TEXT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM stocks) AS count,
       (SELECT count(DISTINCT {c}) FROM stocks) AS unique,
       (SELECT {c} FROM stocks WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM stocks WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC LIMIT 1) AS freq"""
    for c in schemas.STOCK_COLUMNS
)


def _input_profile_sql() -> str:
    parts = []
    for table, schema in (("prices", schemas.PRICES), ("stocks", schemas.STOCKS)):
        dups = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS rows, count({f.name}) AS non_null, "
                f"count(*) - count({f.name}) AS nulls, {dups} AS duplicates, "
                f"count(DISTINCT {f.name}) AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


INPUT_PROFILE_REPORT_SQL = _input_profile_sql()


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each input, ordered by all its columns ascending with nulls
    first, and their rank; columns that only the other input has are null."""
    first = {name: profiling.ranked_preview(df, 5) for name, df in _both(spark, data_dir).items()}
    both = first["prices"].withColumn("table_name", F.lit("prices")).unionByName(
        first["stocks"].withColumn("table_name", F.lit("stocks")), allowMissingColumns=True
    )
    return both.select("table_name", "rank", *schemas.MERGED_COLUMNS)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input and column: position, type name, non-null count and the table's row count."""
    return _per_table(spark, data_dir, profiling.profile_columns)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input and column: number of nulls, in one pass over each input."""
    return _per_table(spark, data_dir, profiling.null_counts)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows and rows repeating an earlier identical row."""
    return _per_table(spark, data_dir, profiling.duplicate_count)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each price column."""
    return profiling.describe_numeric(read_prices(spark, data_dir), schemas.PRICE_NUMERIC_COLUMNS)


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of each company column."""
    return profiling.describe_text(read_stocks(spark, data_dir), schemas.STOCK_COLUMNS)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of each price column, with exact counts."""
    return profiling.approx_quantiles(read_prices(spark, data_dir), schemas.PRICE_NUMERIC_COLUMNS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every column of both inputs."""
    return _per_table(spark, data_dir, profiling.approx_distinct)


def input_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile of both inputs: per column type, non-nulls, nulls, exact distinct values,
    and per table rows and duplicates.  A five-row preview of each table is printed."""
    out = None
    for name, df in _both(spark, data_dir).items():
        profiling.preview(df, 5).show(truncate=False)
        cols = profiling.profile_columns(df)
        dups = profiling.duplicate_count(df).select(F.lit(name).alias("table_name"), "duplicates")
        distinct = profiling.distinct_values(df)
        part = (
            cols.withColumn("table_name", F.lit(name))
            .join(F.broadcast(dups), "table_name")
            .join(distinct, "column_name", "left")
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "data_type",
                "rows",
                "non_null",
                (F.col("rows") - F.col("non_null")).alias("nulls"),
                "duplicates",
                F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_price_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with prices but no company row, with the price rows the join drops."""
    return quality.orphan_price_tickers(read_prices(spark, data_dir), read_stocks(spark, data_dir))


def repeated_stock_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers listed more than once, with their names and exact repeats."""
    return quality.repeated_stock_tickers(read_stocks(spark, data_dir))


def ticker_year_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: row counts that decide which years the trend readings use."""
    return quality.ticker_year_quality(read_prices(spark, data_dir))


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: counts of rows that would distort yearly statistics."""
    return quality.price_quality_report(read_prices(spark, data_dir), read_stocks(spark, data_dir))


def preview_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of the company list."""
    return profiling.preview(read_stocks(spark, data_dir), 5)


def profile_stock_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the company list: its type, non-null values and the row count."""
    return profiling.profile_columns(read_stocks(spark, data_dir))


def stock_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the company list: how many values are null."""
    return profiling.null_counts(read_stocks(spark, data_dir))
