import uuid

import pytest
from conftest import approx_equal_rows, rows_of
from pyspark.sql import functions as F

from stockyard.operators.cleaning import prepare_merged
from stockyard.plans import cleaning, industry
from stockyard.sources import sinks
from stockyard.sources.tables import read_prices, read_stocks


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 400)


@pytest.fixture
def merged_folder(spark, sf001, tmp_path, small_files):
    folder = str(tmp_path / "merged")
    sinks.write_merged_csv(prepare_merged(read_prices(spark, sf001), read_stocks(spark, sf001)), folder)
    return folder


def assert_bounded(rows):
    """Each file is read by one task, so none may hold more rows than the limit."""
    sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 400


def test_industry_report_from_bounded_files(spark, sf001, merged_folder):
    assert_bounded(cleaning.read_merged_csv(spark, merged_folder))
    report = industry.industry_report_from_merged_file(spark, merged_folder)
    approx_equal_rows(rows_of(report), rows_of(industry.industry_yearly_report(spark, sf001).select(report.columns)))


def test_round_trip_over_bounded_files(spark, sf001, small_files):
    back = cleaning.merged_csv_round_trip(spark, sf001)
    assert_bounded(back)
    merged = prepare_merged(read_prices(spark, sf001), read_stocks(spark, sf001))
    assert back.exceptAll(merged).count() == merged.exceptAll(back).count() == 0


def test_merged_table_shows_bounded_files(spark, sf001, small_files):
    shown = cleaning.prepare_merged_dataset(spark, sf001, f"merged_{uuid.uuid4().hex[:8]}")
    assert_bounded(shown)
    assert shown.count() == prepare_merged(read_prices(spark, sf001), read_stocks(spark, sf001)).count()
