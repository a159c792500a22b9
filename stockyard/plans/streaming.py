"""Streaming jobs over a data folder: the stored tables are read as file streams.

Each job runs its stream until it has caught up, then starts it again from the same
checkpoint (a restart finds nothing new and leaves the results as they are), and returns
the maintained table.
"""

from pyspark.sql import DataFrame, SparkSession

from stockyard.session import new_run_dir
from stockyard.sources.tables import read_stocks, stream_source
from stockyard.streaming import jobs


DAILY_ACTIVITY_SQL = """
SELECT date, count(DISTINCT ticker) AS tickers, count(*) AS rows, sum(volume)::BIGINT AS volume
FROM prices GROUP BY date
"""


def _reports(spark: SparkSession, data_dir: str, reports) -> DataFrame:
    run = new_run_dir(spark, "stream_reports")
    stocks = read_stocks(spark, data_dir)
    for _ in range(2):
        store = jobs.maintain_reports(
            spark, jobs.price_stream(spark, stream_source(data_dir, "prices")), stocks, f"{run}/store", f"{run}/checkpoint", reports
        )
    return store


def streaming_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly stock statistics maintained while price rows stream in."""
    return _reports(spark, data_dir, ("yearly_stats",)).yearly_stats()


def streaming_industry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-industry yearly report maintained while price rows stream in."""
    return _reports(spark, data_dir, ("industry_report",)).industry_report()


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading date: distinct tickers, rows and volume, maintained from a stream."""
    return _reports(spark, data_dir, ("daily_activity",)).daily_activity()


def streaming_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from streamed delivered price lines; bad lines are quarantined."""
    run = new_run_dir(spark, "stream_ingest")
    for _ in range(2):
        jobs.ingest_price_lines(
            spark, jobs.line_stream(spark, stream_source(data_dir, "feed_lines")), f"{run}/tables", f"{run}/checkpoint"
        )
    return spark.read.parquet(f"{run}/tables/prices").drop("batch")
