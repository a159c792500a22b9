"""Readers for the stored input tables (one Parquet dataset per table in a data folder)."""

from pyspark.sql import DataFrame, SparkSession

from stockyard import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one stored table; a declared schema is applied when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price bars: ticker, open, close, adj_close, low, high, volume, date."""
    return read_table(spark, data_dir, "prices", schemas.PRICES)


def read_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company list: ticker, exchange, name, sector, industry."""
    return read_table(spark, data_dir, "stocks", schemas.STOCKS)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered files: line_id, file, line_no, line."""
    return read_table(spark, data_dir, "feed_lines", schemas.FEED_LINES)


def stream_source(data_dir: str, name: str) -> str:
    """The path to read table ``name`` from as a file stream.  Its last letter is written as a
    pattern, because Spark streams a path without one only if it is a folder, and a table may
    be a folder of Parquet files or a single file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
