"""Readers for delivered files stored as text, given their paths.

These read files directly (for example a landing folder of CSV deliveries); the readers in
``stockyard.sources.feed`` work on the same lines once they are held in a table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard import schemas
from stockyard.functions.text import split_plain
from stockyard.sources import feed


def read_csv_inferred(spark: SparkSession, path) -> DataFrame:
    """A headed comma-separated file (or folder of files) with column types inferred from
    the values.  Inference reads the data an extra time; declared schemas avoid that."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def read_delimited(spark: SparkSession, path, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited files with a declared schema; quoted fields may hold the separator, doubled
    quotes and line breaks.  Rows that do not fit the schema become nulls in the affected
    fields.  Because of the line breaks a file is read by one task."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "true" if header else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", "true")
        .csv(path)
    )


def read_lines(spark: SparkSession, path) -> DataFrame:
    """Every line of the text files under ``path`` as (file, line_no, line), file being the
    file's name.

    Line numbers keep file order without moving a file into one task: each file split is
    counted on its own (one small row per split), the splits of a file are ordered by their
    start offset to give each split its count of earlier lines, and a line adds its
    position within its split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["_path", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return numbered.select("file", line_no.alias("line_no"), "line")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a folder of delivered files as (file, line).  A delivery is a text file
    named for its kind, such as ``prices_000001.csv``, or a folder of that name (or
    ``file=`` and that name) holding part files.  Other files are left out."""
    name = F.regexp_extract(
        "_metadata.file_path", r"[/=]((?:prices|stocks|merged|mixed)_[^/]*)(?:/part-[^/]*)?$", 1
    )
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(name.alias("file"), F.col("value").alias("line")).where(F.col("file") != "")


def read_text_fields(spark: SparkSession, path, sep: str, positions: dict[str, int]) -> DataFrame:
    """Fields picked by 0-based position from lines split on every ``sep`` (no quoting)."""
    parts = split_plain("value", sep)
    return spark.read.text(path).select(*[F.get(parts, i).alias(name) for name, i in positions.items()])


def read_mixed_feed(spark: SparkSession, path) -> tuple[DataFrame, DataFrame]:
    """Company rows and price rows from files that mix 5-field company lines and 8-field
    price lines; other lines are dropped.  Returns (stocks, prices) as text fields."""
    lines = read_lines(spark, path).withColumn("line_id", F.lit(None).cast("long"))
    split = feed.split_mixed_feed(lines)
    f = F.col("fields")
    stocks = split.where(F.col("kind") == "stock").select(
        *[F.get(f, i).alias(c) for i, c in enumerate(schemas.STOCK_COLUMNS)]
    )
    prices = split.where(F.col("kind") == "price").select(
        *[F.get(f, i).alias(c) for i, c in enumerate(schemas.PRICE_COLUMNS)]
    )
    return stocks, prices
