"""Properties: results do not depend on row order or partitioning, and plans stay on the JVM
without cartesian products or single-partition exchanges."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import approx_equal_rows, rows_of
from stockyard.operators import cleaning, industry, yearly
from stockyard.sources.tables import read_prices, read_stocks


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    return read_prices(spark, sf01), read_stocks(spark, sf01)


def _shuffled(df, n):
    return df.withColumn("_k", F.rand(seed=11)).repartition(n).sortWithinPartitions("_k").drop("_k")


@pytest.mark.parametrize(
    "report",
    [
        lambda p, s: yearly.yearly_stock_stats(p, s),
        lambda p, s: industry.industry_yearly_report(p, s),
        lambda p, s: industry.industry_ticker_report(p, s),
    ],
)
def test_row_order_and_partitioning_do_not_matter(spark, inputs, report):
    prices, stocks = inputs
    base = rows_of(report(prices, stocks))
    for n in (1, 7):
        approx_equal_rows(rows_of(report(_shuffled(prices, n), _shuffled(stocks, n))), base)


def _plan_text(spark, df):
    view = f"v_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return "\n".join(r[0] for r in spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect())


@pytest.mark.parametrize(
    "report",
    [
        lambda p, s: cleaning.prepare_merged(p, s),
        lambda p, s: yearly.yearly_stock_stats(p, s, ordered=False),
        lambda p, s: yearly.yearly_range_stats(p, s),
        lambda p, s: industry.industry_yearly_report(p, s),
        lambda p, s: industry.industry_ticker_report(p, s),
    ],
)
def test_plans_stay_distributed(spark, inputs, report):
    text = _plan_text(spark, report(*inputs))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert bad not in text, bad


def test_price_scan_reads_only_needed_columns(spark, inputs):
    text = _plan_text(spark, yearly.yearly_stock_stats(*inputs, ordered=False))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "close" in line]
    assert scans and all("open" not in s and "adj_close" not in s for s in scans)
