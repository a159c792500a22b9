"""Price-history jobs: gaps, risk and corrections by delivered lines."""

import csv
import datetime
import os
import re
import statistics

import pytest
from conftest import approx_equal_rows, duck, rows_of

from stockyard import schemas
from stockyard.operators import history, yearly
from stockyard.plans import history as plans
from stockyard.sources import feed
from stockyard.sources.tables import read_feed_lines, read_prices, read_stocks

DAY = datetime.date
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.price_history_gaps, plans.PRICE_HISTORY_GAPS_SQL),
        (plans.yearly_risk_report, plans.YEARLY_RISK_REPORT_SQL),
        (plans.market_breadth, plans.MARKET_BREADTH_SQL),
        (plans.yearly_momentum_report, plans.YEARLY_MOMENTUM_REPORT_SQL),
        (plans.closest_peers, plans.CLOSEST_PEERS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf01, job, sql):
    approx_equal_rows(rows_of(job(spark, sf01)), duck(sf01).execute(sql).fetchall())


def bars(spark, *rows):
    """Price rows from (ticker, close, date)."""
    return spark.createDataFrame([(t, None, c, None, None, None, None, d) for t, c, d in rows], schemas.PRICES)


def test_gap_runs_over_market_days_only(spark):
    friday, monday, tuesday, wednesday = DAY(2010, 12, 31), DAY(2011, 1, 3), DAY(2011, 1, 4), DAY(2011, 1, 5)
    market = [("M", 1.0, d) for d in (friday, monday, tuesday, wednesday)]
    own = [("A", None, friday), ("A", 1.0, wednesday), ("a", 1.0, monday), ("a", 1.0, monday)]
    assert rows_of(history.price_history_gaps(bars(spark, *market, *own))) == [("A", monday, tuesday, 2)]
    assert rows_of(history.price_history_gaps(bars(spark))) == []


def test_risk_of_few_and_falling_days(spark):
    rows = [("A", c, DAY(2011, 1, d)) for d, c in enumerate((10.0, 20.0, 5.0, 0.0, None, 10.0), 1)]
    ((ticker, year, days, volatility, drawdown),) = rows_of(history.yearly_risk_report(bars(spark, *rows, *rows)))
    assert (ticker, year, days, drawdown) == ("A", 2011, 4, -75.0)
    assert volatility == pytest.approx(statistics.stdev([100.0, -75.0, 100.0]))
    assert rows_of(history.yearly_risk_report(bars(spark, *rows[:2]))) == [("A", 2011, 2, None, 0.0)]


def delivered_bars(data_dir):
    """The last valid bar of each ticker and date, read line by line in Python."""
    found = {}
    lines = duck(data_dir).execute("SELECT file, line FROM feed_lines ORDER BY line_id").fetchall()
    for file, line in lines:
        fields = next(csv.reader([line.removeprefix("﻿").strip(" \r")]), [])
        if not file.startswith(("prices_", "mixed_")) or len(fields) != 8 or not fields[2]:
            continue
        try:
            day = DAY.fromisoformat(fields[7])
            values = [float(v) if v else None for v in fields[1:6]]
            volume = int(fields[6]) if fields[6] else None
        except ValueError:
            continue
        if len(fields[7]) == 10 and all(NUMBER.fullmatch(v) for v in fields[1:6] if v):
            found[fields[0], day] = (fields[0], *values, volume, day)
    return found


def test_delivered_bars_replace_their_days_once(spark, sf01):
    want = delivered_bars(sf01)
    stored = duck(sf01).execute("SELECT * FROM prices").fetchall()
    merged = plans.merge_delivered_prices(spark, sf01)
    approx_equal_rows(rows_of(merged), [r for r in stored if (r[0], r[-1]) not in want] + list(want.values()))
    again = history.with_corrections(merged, feed.latest_bars(spark.read.parquet(os.path.join(sf01, "feed_lines.parquet"))))
    assert again.exceptAll(merged).isEmpty() and merged.exceptAll(again).isEmpty()


def test_restated_figures_are_those_that_change(spark, sf01):
    prices, stocks = read_prices(spark, sf01), read_stocks(spark, sf01)
    bars = feed.latest_bars(read_feed_lines(spark, sf01)).cache()
    corrected = history.with_corrections(prices, bars).cache()
    before, after = (
        {(r["ticker"], r["year"]): tuple(r)[3:] for r in yearly.yearly_stock_stats(rows, stocks).collect()}
        for rows in (prices, corrected)
    )
    want = {key: (before.get(key, (None,) * 4), new) for key, new in after.items() if before.get(key) != new}
    rows = plans.restated_yearly_stats(spark, sf01).collect()
    got = {(r["ticker"], r["year"]): (tuple(r)[3:11:2], tuple(r)[4:11:2]) for r in rows}
    assert got == want and len(rows) == len(want) > 0
    days = {(r["ticker"], r["date"]) for r in prices.select("ticker", "date").distinct().collect()}
    delivered = [(r["ticker"], r["date"]) for r in bars.collect()]
    for r in rows:
        own = [day in days for day in delivered if day[0] == r["ticker"] and day[1].year == r["year"]]
        assert (r["corrected_days"], r["added_days"]) == (sum(own), len(own) - sum(own))
    assert history.restated_yearly_stats(corrected, stocks, bars).count() == 0
