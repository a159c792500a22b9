"""Year-partitioned stores that absorb price rows batch by batch.

Each batch is reduced to partial daily bars and stored under (year, batch); the reports
kept in the store are recomputed only for the years the batch touches and written back
with dynamic partition overwrite, so other years are never rewritten.  Writing a batch
again (a rerun, or a micro-batch replayed after a failure) replaces its own partitions, so
results never count a batch twice.  Late rows for old years simply touch those years.  A
corrected batch also touches the years that only its earlier version had: an empty row takes
the place of that version's rows there, and readers skip such rows.
Batches of one year are merged from time to time, so that a new one doesn't read all before it.
Before a report is written its rows are gathered by year, a large year being spread over
several tasks and files.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import industry, yearly
from stockyard.operators.daily import daily_bars, merge_bars, yearly_rollup

YEARS = "year int"


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _with_empty_rows(df: DataFrame, years: DataFrame) -> DataFrame:
    """``df`` and, for each row of ``years``, one row without any other value, so that an
    overwrite also replaces the partitions of years that ``df`` has no rows for."""
    return df.unionByName(years, allowMissingColumns=True)


def _without_empty_rows(df: DataFrame) -> DataFrame:
    return df.dropna("all", subset=[c for c in df.columns if c not in ("year", "batch")])


def merge_activity(parts: DataFrame) -> DataFrame:
    """Combine counts of the same (date, ticker) from separate batches."""
    return parts.groupBy("date", "ticker").agg(F.sum("rows").alias("rows"), F.sum("volume").alias("volume"))


class BatchParts:
    """Partial results of each batch in ``path``, by year and batch, and their merged copies.

    Once ``merge_after`` batches of a year are unmerged, all rows of the year are merged into one
    partition of ``path`` + ``_merged``.  Its one row with ``held`` lists the batches in it.
    Readers take that partition and the batches it doesn't hold, at most ``merge_after`` a
    year.  The batches themselves stay: when one of them is written again, the merged copies
    that hold it are emptied first and made anew later.  ``merge`` combines rows of the same date
    and ticker, and may be applied to its own results.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], merge_after: int):
        self.spark, self.path, self.merge, self.merge_after = spark, path, merge, merge_after
        self.merged_path = f"{path}_merged"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @staticmethod
    def _label(batch_id: str) -> str:
        """A batch's partition value, which Spark can't take for a number or date."""
        return f"batch-{batch_id}"

    def years_of(self, batch_id: str) -> list[int]:
        """The years that rows of a batch are stored for."""
        stored = self._read(self.path)
        if stored is None:
            return []
        own = stored.where((F.col("batch") == self._label(batch_id)) & F.col("year").isNotNull())
        return sorted(row.year for row in own.select("year").distinct().collect())

    def _held(self, years: list[int]) -> dict[int, list[str]]:
        """Per year that has a merged partition, the batches in it."""
        merged = self._read(self.merged_path)
        if merged is None:
            return {}
        lists = merged.where(F.col("year").isin(years) & F.col("held").isNotNull()).select("year", "held")
        return {row.year: row.held for row in lists.collect()}

    def replace(self, parts: DataFrame, batch_id: str) -> list[int]:
        """Store the rows of a batch in place of its earlier version, if any.  Returns the years that
        either version has rows for."""
        label = self._label(batch_id)
        before = self.years_of(batch_id)
        stale = [(year, []) for year, held in self._held(before).items() if label in held] if before else []
        if stale:
            no_batches = self.spark.createDataFrame(stale, f"{YEARS}, held array<string>")
            columns = self._read(self.merged_path).where(F.lit(False))
            _overwrite_partitions(_with_empty_rows(columns, no_batches), self.merged_path, "year")
        emptied = self.spark.createDataFrame([(year,) for year in before], YEARS)
        rows = _with_empty_rows(parts.withColumn("year", F.year("date")), emptied)
        _overwrite_partitions(rows.withColumn("batch", F.lit(label)), self.path, "year", "batch")
        return self.years_of(batch_id)

    def _unmerged(self, held: dict[int, list[str]], years: list[int]) -> DataFrame:
        """The stored rows of batches that no merged partition holds; others aren't read."""
        known = [f"{year}/{label}" for year, labels in held.items() for label in labels]
        return self._read(self.path).where(
            F.col("year").isin(years) & ~F.concat_ws("/", "year", "batch").isin(known)
        )

    def _all_rows(self, held: dict[int, list[str]], years: list[int]) -> DataFrame:
        rows = _without_empty_rows(self._unmerged(held, years)).drop("batch")
        if held:
            merged = self._read(self.merged_path).where(F.col("year").isin(years) & F.col("held").isNull())
            rows = rows.unionByName(merged.drop("held"), allowMissingColumns=True)
        return self.merge(rows)

    def rows(self, years: list[int]) -> DataFrame:
        """One row per date and ticker of the given years, over all batches."""
        return self._all_rows(self._held(years), years)

    def merge_batches(self, years: list[int]) -> None:
        """Merge those of the given years that have ``merge_after`` unmerged batches or more."""
        held = self._held(years)
        unmerged: dict[int, list[str]] = {}
        for row in self._unmerged(held, years).select("year", "batch").distinct().collect():
            unmerged.setdefault(row.year, []).append(row.batch)
        full = {y: sorted({*held.get(y, []), *new}) for y, new in unmerged.items() if len(new) >= self.merge_after}
        if not full:
            return
        lists = self.spark.createDataFrame(list(full.items()), f"{YEARS}, held array<string>")
        rows = self._all_rows({y: labels for y, labels in held.items() if y in full}, list(full))
        merged = rows.withColumn("year", F.year("date")).unionByName(lists, allowMissingColumns=True)
        _overwrite_partitions(merged.hint("rebalance", "year"), self.merged_path, "year")


class YearPartitionedStore:
    """Partial daily bars per delivery batch plus reports kept per year, under ``root``.

    Layout: ``root/bars`` and ``root/activity_parts`` (see ``BatchParts``) and one folder per
    maintained report (partitioned by year).  ``stocks`` is the company list the reports look
    names and industries up in.
    """

    REPORTS = ("yearly_stats", "industry_report", "daily_activity")

    def __init__(
        self, spark: SparkSession, root: str, stocks: DataFrame, reports=REPORTS, merge_after: int = 16
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stocks = stocks
        self.reports = tuple(reports)
        self.bars = BatchParts(spark, self.path("bars"), merge_bars, merge_after)
        self.activity = BatchParts(spark, self.path("activity_parts"), merge_activity, merge_after)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def add_batch(self, prices: DataFrame, batch_id: str) -> None:
        """Store one batch of price rows and refresh the years it touches.  Only the parts
        the maintained reports need are stored: daily bars for the yearly and industry
        reports, per (date, ticker) counts for the daily activity."""
        if {"yearly_stats", "industry_report"} & set(self.reports):
            years = self.bars.replace(daily_bars(prices), batch_id)
            self.bars.merge_batches(years)
            self._refresh_yearly(years)
        if "daily_activity" in self.reports:
            counts = prices.groupBy("date", "ticker").agg(
                F.count(F.lit(1)).alias("rows"), F.sum("volume").alias("volume")
            )
            years = self.activity.replace(counts, batch_id)
            self.activity.merge_batches(years)
            activity = (
                self.activity.rows(years)
                .groupBy("date")
                .agg(
                    F.count(F.lit(1)).alias("tickers"),
                    F.sum("rows").alias("rows"),
                    F.sum("volume").alias("volume"),
                )
                .withColumn("year", F.year("date"))
            )
            self._write_report(activity, years, "daily_activity")

    def _refresh_yearly(self, years: list[int]) -> None:
        rollup = yearly_rollup(self.bars.rows(years)).cache()
        if "yearly_stats" in self.reports:
            stats = yearly.yearly_stock_stats(None, self.stocks, years=rollup, ordered=False)
            self._write_report(stats, years, "yearly_stats")
        if "industry_report" in self.reports:
            report = industry.industry_yearly_report(None, self.stocks, years=rollup)
            self._write_report(report, years, "industry_report")
        rollup.unpersist()

    def _write_report(self, report: DataFrame, years: list[int], name: str) -> None:
        touched = self.spark.createDataFrame([(year,) for year in years], YEARS)
        rows = _with_empty_rows(report, touched).hint("rebalance", "year")
        _overwrite_partitions(rows, self.path(name), "year")

    def read(self, report: str) -> DataFrame:
        """A maintained report as stored (the ``year`` partition column included)."""
        return _without_empty_rows(self.spark.read.parquet(self.path(report)))

    def yearly_stats(self) -> DataFrame:
        return self.read("yearly_stats").select(
            "ticker", "name", "year", "percent_change", "min_price", "max_price", "avg_volume"
        )

    def industry_report(self) -> DataFrame:
        return self.read("industry_report").select(
            "sector", "industry", "year", "industry_change", "top_gainer", "top_gain", "most_traded", "top_volume"
        )

    def daily_activity(self) -> DataFrame:
        return self.read("daily_activity").select("date", "tickers", "rows", "volume")
