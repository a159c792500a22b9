"""Jobs over the delivered text lines (the ``feed_lines`` table of a data folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.session import new_run_dir
from stockyard.sources import feed
from stockyard.sources.tables import read_feed_lines


_CLEAN_SQL = "regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^[ \\r]+|[ \\r]+$', '', 'g')"

DROP_REPEATED_HEADERS_SQL = f"""
SELECT line_id, file, line_no, line FROM feed_lines
WHERE {_CLEAN_SQL} NOT IN ('{schemas.PRICES_HEADER}', '{schemas.STOCKS_HEADER}', '{schemas.MERGED_HEADER}')
"""

POSITIONAL_MERGED_FIELDS_SQL = f"""
WITH l AS (
  SELECT file, line_no, string_split(line, ';') AS f FROM feed_lines
  WHERE file LIKE 'merged\\_%' ESCAPE '\\' AND line_no <> 1 AND line <> '{schemas.MERGED_HEADER}'
)
SELECT file, line_no, f[1] AS ticker, f[8] AS date_text, substr(f[8], 1, 4)::INT AS year,
       TRY_CAST(f[3] AS DOUBLE) AS close, f[10] AS name, f[11] AS sector, f[12] AS industry
FROM l
WHERE len(f) >= 12 AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL AND regexp_matches(f[8], '^[0-9]{{4}}')
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, data_dir)


def drop_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line except header lines, wherever they appear."""
    return feed.drop_repeated_headers(_lines(spark, data_dir))


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars from the delivered price files, read with the declared schema; the
    number of data lines kept and dropped per file is stored in a fresh run folder."""
    lines = _lines(spark, data_dir)
    feed.price_file_report(lines).write.parquet(new_run_dir(spark, "price_file_report"))
    return feed.read_price_files(lines)


def read_stock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows from the delivered company files."""
    return feed.read_stock_files(_lines(spark, data_dir))


def read_merged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price-and-company rows from the delivered merged files."""
    return feed.read_merged_files(_lines(spark, data_dir))


def split_mixed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and price lines of the mixed files, split into fields."""
    return feed.split_mixed_feed(_lines(spark, data_dir))


def positional_merged_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker, date, year, close and company fields picked by position from merged lines."""
    return feed.positional_merged_fields(_lines(spark, data_dir))


def mixed_feed_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines of the mixed files with their company names."""
    return feed.mixed_feed_name_join(_lines(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid rows of their file kind, with the reason; the quarantine
    is also stored as its own Parquet table in a fresh run folder."""
    folder = new_run_dir(spark, "quarantine")
    feed.quarantine_malformed_lines(_lines(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def delivered_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, blank, header, valid and quarantined lines by reason."""
    return feed.delivered_file_counts(_lines(spark, data_dir))


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered price files read as headed CSV with column types inferred from the
    values.  Each delivered file is first laid out as a text file of its own (one writing
    task per file, lines in order), then read back by Spark's CSV reader."""
    folder = new_run_dir(spark, "price_files")
    lines = feed.lines_of_kind(_lines(spark, data_dir), "prices_")
    (
        lines.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", F.col("line").alias("value"))
        .write.partitionBy("file")
        .text(folder)
    )
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(folder)
    )
