"""Reports straight from a folder of delivered files, without stored tables.

Each job takes the folder (see ``stockyard.sources.files.read_deliveries`` for what it may
hold), returns the report and writes it as text in a fresh run folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.text import is_missing
from stockyard.operators import industry, trends, yearly
from stockyard.plans.industry import report_line
from stockyard.plans.trends import OBSERVED
from stockyard.session import checkpointed, new_run_dir
from stockyard.sources import feed, sinks
from stockyard.sources.files import read_deliveries


def yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and year of the price, company and mixed files: change, price extremes and
    mean volume with the company name; written as tab-separated lines."""
    report = checkpointed(yearly.yearly_stock_stats(*feed.bars_and_companies(read_deliveries(spark, folder))))
    sinks.write_tsv(report, new_run_dir(spark, "delivered_yearly_stats"))
    return report


def _merged_rows(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_deliveries(spark, folder).withColumn("line_no", F.lit(None).cast("int"))
    return feed.read_merged_files(lines)


def industry_report(spark: SparkSession, folder: str) -> DataFrame:
    """The industry-year report from the merged files alone, over their classified lines with a
    volume, ordered by industry change descending; written with two-decimal changes."""
    rows = _merged_rows(spark, folder).where(
        F.col("volume").isNotNull() & ~is_missing("sector") & ~is_missing("industry")
    )
    report = checkpointed(
        industry.industry_yearly_report(rows, None).orderBy(
            F.desc("industry_change"), "sector", "industry", "year"
        )
    )
    sinks.write_text(report_line(report), "line", new_run_dir(spark, "delivered_industry_report"))
    return report


def shared_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stocks with equal whole-percent changes in three successive years, from the
    merged files alone, ordered by first year, then first change descending; written as
    sentences."""
    changes = trends.merged_yearly_changes(_merged_rows(spark, folder), None, **OBSERVED)
    groups = checkpointed(
        trends.shared_windows(trends.year_windows(changes), with_names=True).orderBy(
            "year1", F.desc("change1"), "year2", "change2", "year3", "change3"
        )
    )
    sinks.write_text(trends.trend_line(groups, digits=0), "line", new_run_dir(spark, "delivered_shared_trends"))
    return groups
