"""Published results: each run of a job replaces the rows of the run before, and nothing else."""

import uuid

import pytest

from stockyard.plans import cleaning, industry
from stockyard.sources import files
from stockyard.sources.tables import read_prices, read_stocks
from stockyard import schemas


def fresh(name):
    return f"{name}_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def smaller(spark, sf001, tmp_path):
    """A data folder with the prices of some years only."""
    read_prices(spark, sf001).where("year(date) >= 2010").write.parquet(str(tmp_path / "prices.parquet"))
    read_stocks(spark, sf001).write.parquet(str(tmp_path / "stocks.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.prepare_merged_dataset,
        cleaning.prices_with_year,
        cleaning.yearly_range_stats,
        industry.industry_ticker_report,
        industry.industry_report_text,
    ],
)
def test_a_second_run_replaces_the_first(spark, sf001, smaller, job):
    table = fresh("target")
    before = job(spark, sf001, table).count()
    assert spark.table(table).count() == before
    after = job(spark, smaller, table).count()
    assert 0 < after < before
    assert spark.table(table).count() == after


def test_delimited_files_may_hold_line_breaks(spark, tmp_path):
    path = str(tmp_path / "companies")
    rows = spark.createDataFrame([("A", "NYSE", "TWO\nLINES; \"X\"", "S", "I"), ("B", "NYSE", "ONE", "S", "I")], schemas.STOCKS)
    rows.write.option("header", "true").option("escape", '"').csv(path)
    assert sorted(files.read_delimited(spark, path, schemas.STOCKS).collect()) == sorted(rows.collect())
