import datetime
import os

import pytest

from conftest import approx_equal_rows, duck, from_merged_file, rows_of
from stockyard import schemas
from stockyard.operators import industry
from stockyard.plans import industry as plans


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.industry_yearly_report, plans.INDUSTRY_YEARLY_REPORT_SQL),
        (from_merged_file(plans.industry_report_from_merged_file), plans.INDUSTRY_YEARLY_REPORT_SQL),
        (plans.industry_basket_change, plans.INDUSTRY_BASKET_CHANGE_SQL),
        (plans.industry_top_gainer, plans.INDUSTRY_TOP_GAINER_SQL),
        (plans.industry_most_traded, plans.INDUSTRY_MOST_TRADED_SQL),
        (plans.industry_ticker_report, plans.INDUSTRY_TICKER_REPORT_SQL),
        (plans.industry_sector_order_report, plans.INDUSTRY_SECTOR_ORDER_REPORT_SQL),
        (plans.industry_report_text, plans.INDUSTRY_REPORT_TEXT_SQL),
        (plans.industry_daily_index, plans.INDUSTRY_DAILY_INDEX_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_industry_jobs_match_sql(spark, data_root, folder, job, sql):
    sf01 = os.path.join(data_root, folder)
    got = rows_of(job(spark, sf01))
    want = duck(sf01).execute(sql).fetchall()
    assert len(got) > 0
    approx_equal_rows(got, want)


def test_sector_order_rank_is_ordered(spark, sf01):
    rows = plans.industry_sector_order_report(spark, sf01).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.sector, r.industry_change) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1]), reverse=True) or all(
        a[0] >= b[0] for a, b in zip(keys, keys[1:])
    )


def test_report_text_lines(spark, sf01):
    lines = plans.industry_report_text(spark, sf01).orderBy("rank").collect()
    assert lines[0]["rank"] == 1
    fields = lines[0].line.split("\t")
    assert len(fields) == 8
    assert len(fields[3].split(".")[1]) == 2


def _frames(spark, closes_by_ticker, sector="S", industry_name="I", volumes=None):
    """Prices and company rows made up for the test: one row per close, daily from 3 Jan 2005."""
    rows = []
    for t, closes in closes_by_ticker.items():
        for i, c in enumerate(closes):
            v = (volumes or {}).get(t, 100)
            rows.append((t, c, c, c, c, c, v, datetime.date(2005, 1, 3 + i)))
    prices = spark.createDataFrame(rows, schemas.PRICES)
    stocks = spark.createDataFrame(
        [(t, "NYSE", t + " INC", sector, industry_name) for t in closes_by_ticker], schemas.STOCKS
    )
    return prices, stocks


def test_basket_weighting_and_winners(spark):
    prices, stocks = _frames(spark, {"A": [10.0, 20.0], "B": [90.0, 90.0]})
    (r,) = industry.industry_yearly_report(prices, stocks).collect()
    assert r.industry_change == 10.0
    assert r.top_gainer == "A" and r.top_gain == 100.0


def test_all_fall_and_ties(spark):
    prices, stocks = _frames(spark, {"B": [10.0, 5.0], "A": [10.0, 9.0]})
    (r,) = industry.industry_yearly_report(prices, stocks).collect()
    assert r.top_gainer == "A" and r.top_gain == pytest.approx(-10.0)
    prices, stocks = _frames(spark, {"B": [10.0, 11.0], "A": [10.0, 11.0]})
    (r,) = industry.industry_yearly_report(prices, stocks).collect()
    assert r.top_gainer == "A" and r.most_traded == "A"


def test_day_weighted_change(spark):
    prices, stocks = _frames(spark, {"T": [10.0, 20.0, 5.0, 8.0]})
    (r,) = industry.industry_ticker_report(prices, stocks).collect()
    assert r.peak_gain == 100.0 and r.industry_change == pytest.approx(7.5)


def test_daily_index_ignores_entries_and_leaves(spark):
    """Made-up closes: A doubles, B enters at any price and halves after A has left."""
    days = [datetime.date(2011, 1, d) for d in range(3, 8)]
    closes = [("A", 10.0, 0), ("A", 20.0, 1), ("A", 20.0, 2), ("B", 900.0, 2), ("B", 0.0, 3), ("B", 450.0, 4), ("C", 5.0, 0)]
    prices = spark.createDataFrame([(t, None, c, None, None, None, None, days[d]) for t, c, d in closes], schemas.PRICES)
    stocks = spark.createDataFrame([(t, "NYSE", None, "S", "I") for t in ("A", "B", "B")] + [("C", "NYSE", None, "S", "N/A")], schemas.STOCKS)
    got = industry.industry_daily_index(prices.union(prices), stocks).orderBy("date")
    want = [(days[0], 1, 100.0), (days[1], 1, 200.0), (days[2], 2, 200.0), (days[4], 1, 100.0)]
    assert rows_of(got.drop("sector", "industry")) == want
    assert industry.industry_daily_index(prices.limit(0), stocks).count() == 0
