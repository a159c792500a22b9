"""Reports that promise an order return their rows in it."""

import pytest
from conftest import from_merged_file

from stockyard.plans import industry, yearly


@pytest.mark.parametrize(
    "job,key",
    [
        (yearly.yearly_stock_stats, lambda r: (r.ticker, r.year)),
        (from_merged_file(industry.industry_report_from_merged_file), lambda r: (r.industry_change is None, -(r.industry_change or 0))),
    ],
)
def test_rows_come_in_order(spark, sf01, job, key):
    keys = [key(row) for row in job(spark, sf01).collect()]
    assert len(keys) > 1 and keys == sorted(keys)
