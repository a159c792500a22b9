"""Structured Streaming jobs over price rows and delivered lines.

Every job reads files as a stream, hands each micro-batch to ``foreachBatch`` and keeps its
results in tables partitioned so that a micro-batch only rewrites what it touches.  No
watermark is set, so no late row is ever dropped: a row dated years back updates that
year.  Progress is checkpointed; after a stop the job resumes where it left off, and a
micro-batch replayed after a failure overwrites its own partitions instead of adding to
them, so every row is counted exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators.incremental import YearPartitionedStore
from stockyard.sources import feed


def price_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int = 64
) -> DataFrame:
    """Price rows of the Parquet files in ``folder`` (matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schemas.PRICES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def line_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int = 64
) -> DataFrame:
    """Delivered lines (line_id, file, line_no, line) of Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.FEED_LINES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str, name: str) -> None:
    """Process everything available now, in micro-batches, then stop.  Calling it again
    with the same checkpoint resumes after the last completed micro-batch."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_reports(
    spark: SparkSession, prices: DataFrame, stocks: DataFrame, store_root: str, checkpoint: str, reports
) -> YearPartitionedStore:
    """Keep the chosen year-partitioned reports up to date while price rows stream in."""
    store = YearPartitionedStore(spark, store_root, stocks, reports=reports)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The store may read the micro-batch more than once (daily bars, activity parts).
        batch = batch.persist()
        store.add_batch(batch, f"stream-{batch_id}")
        batch.unpersist()

    run_until_caught_up(prices, handle, checkpoint, "maintain_reports")
    return store


def ingest_price_lines(spark: SparkSession, lines: DataFrame, target_root: str, checkpoint: str) -> None:
    """Turn streamed ``prices_*`` lines into typed rows and quarantined lines.

    Each micro-batch writes its typed rows to ``target_root/prices`` and its bad lines with
    the reason to ``target_root/quarantine``, both partitioned by micro-batch, so a replayed
    micro-batch replaces its own output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        priced = feed.lines_of_kind(batch, "prices_")
        good = feed.read_price_files(priced, with_line_id=True).withColumn("batch", F.lit(batch_id))
        bad = feed.quarantine_malformed_lines(priced).withColumn("batch", F.lit(batch_id))
        for df, name in ((good, "prices"), (bad, "quarantine")):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(f"{target_root}/{name}")
            )
        batch.unpersist()

    run_until_caught_up(lines, handle, checkpoint, "ingest_price_lines")
