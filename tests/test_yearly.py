import datetime
import os

import pytest

from conftest import approx_equal_rows, duck, rows_of
from stockyard import schemas
from stockyard.operators import yearly
from stockyard.plans import yearly as plans


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.yearly_endpoints, plans.YEARLY_ENDPOINTS_SQL),
        (plans.yearly_change, plans.YEARLY_CHANGE_SQL),
        (plans.yearly_volume_and_extremes, plans.YEARLY_VOLUME_AND_EXTREMES_SQL),
        (plans.yearly_stock_stats, plans.YEARLY_STOCK_STATS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_jobs_match_sql(spark, data_root, folder, job, sql):
    sf01 = os.path.join(data_root, folder)
    got = rows_of(job(spark, sf01))
    want = duck(sf01).execute(sql).fetchall()
    assert len(got) > 0
    approx_equal_rows(got, want)


def _prices(spark, rows):
    """Price rows made up for the test."""
    return spark.createDataFrame(rows, schemas.PRICES)


def _bar(ticker, day, close, volume=100, low=None, high=None):
    return (ticker, close, close, close, low, high, volume, day)


def test_same_date_twice_smallest_first_largest_last(spark):
    d = datetime.date(2001, 3, 1)
    df = _prices(spark, [_bar("A", d, 12.0), _bar("A", d, 10.0)])
    (row,) = yearly.yearly_endpoints(df).collect()
    assert row.first_close == 10.0 and row.last_close == 12.0 and row.quotes == 2


def test_change_zero_start_and_null_closes(spark):
    rows = [
        _bar("Z", datetime.date(2001, 1, 2), 0.0),
        _bar("Z", datetime.date(2001, 1, 3), 5.0),
        _bar("Z", datetime.date(2001, 1, 4), None),
        _bar("N", datetime.date(2002, 1, 2), None),
    ]
    got = {r.ticker: r for r in yearly.yearly_change(_prices(spark, rows)).collect()}
    assert got["Z"].change == 0.0 and got["Z"].quotes == 2
    assert "N" not in got  # no non-null close: no change row


def test_half_to_even_rounding(spark):
    rows = [
        _bar("H", datetime.date(2001, 1, 2), 24.0),
        _bar("H", datetime.date(2001, 6, 2), 27.0),
    ]
    (r,) = yearly.yearly_change(_prices(spark, rows)).collect()
    assert r.change == 12.5 and r.change_0 == 12.0 and r.change_1 == 12.5


def test_stock_stats_close_order_and_names(spark):
    days = [datetime.date(2010, 1, d) for d in (4, 5, 6, 7)]
    rows = [_bar("T", d, c, volume=v, low=c - 1, high=c + 1) for d, c, v in
            zip(days, [10.0, 20.0, 5.0, 8.0], [1, 2, 3, 3_000_000_000])]
    rows.append(_bar("ORPHAN", days[0], 1.0))
    stocks = spark.createDataFrame(
        [("T", "NYSE", "B NAME", "N/A", "X"), ("T", "NYSE", "A NAME", None, None),
         ("T", "NYSE", "", "S", "I")],
        schemas.STOCKS,
    )
    out = yearly.yearly_stock_stats(_prices(spark, rows), stocks).collect()
    assert len(out) == 1
    r = out[0]
    assert r.name == "A NAME" and r.percent_change == -20.0
    assert r.min_price == 4.0 and r.max_price == 21.0
    assert r.avg_volume == round((1 + 2 + 3 + 3_000_000_000) / 4, 2)


def test_range_stats_spread_and_null_name_group(spark):
    days = [datetime.date(2010, 1, d) for d in (4, 5, 6, 7)]
    rows = [_bar("T", d, c, volume=2, low=1.0, high=30.0)
            for d, c in zip(days, [10.0, 20.0, 5.0, 8.0])]
    stocks = spark.createDataFrame(
        [("T", "NYSE", "ONE", "S", "I"), ("T", "NYSE", None, "S", "I"),
         ("T", "NYSE", "ONE", "S", "I")],
        schemas.STOCKS,
    )
    out = yearly.yearly_range_stats(_prices(spark, rows), stocks).collect()
    assert len(out) == 2
    assert {r.name for r in out} == {"ONE", None}
    assert all(r.range_percent == 300.0 and r.avg_volume == 2.0 for r in out)


def _python_change(rows):
    """First/last close per ticker-year by the rule: earliest/latest date among non-null
    closes, smallest close first and largest last on a shared date."""
    out = {}
    by = {}
    for t, c, d in rows:
        if c is not None:
            by.setdefault((t, d.year), []).append((d, c))
    for key, quotes in by.items():
        first_day = min(d for d, _ in quotes)
        last_day = max(d for d, _ in quotes)
        first = min(c for d, c in quotes if d == first_day)
        last = max(c for d, c in quotes if d == last_day)
        change = 0.0 if first == 0 else (last - first) / first * 100.0
        out[key] = (first, last, change, len(quotes))
    return out


def test_yearly_change_random_rows_against_python(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(5)
    rows = []
    # Price rows made up for the test, with null and zero closes and repeated dates.
    for _ in range(400):
        t = rng.choice(["A", "B", "C"])
        d = datetime.date(rng.choice([2001, 2002]), rng.randint(1, 12), rng.randint(1, 28))
        c = rng.choice([None, 0.0, 1.0, 2.5, 3.0, 10.0, 12.25])
        rows.append((t, c, d))
    df = spark.createDataFrame([(t, c, c, c, c, c, 1, d) for t, c, d in rows], schemas.PRICES)
    got = {
        (r.ticker, r.year): (r.first_close, r.last_close, r.change, r.quotes)
        for r in yearly.yearly_endpoints(df)
        .join(yearly.yearly_change(df), ["ticker", "year", "quotes"])
        .select("ticker", "year", "first_close", "last_close", "change", F.col("quotes"))
        .collect()
    }
    assert got == _python_change(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.adjusted_yearly_change, plans.ADJUSTED_YEARLY_CHANGE_SQL),
        (plans.exchange_yearly_report, plans.EXCHANGE_YEARLY_REPORT_SQL),
    ],
)
def test_adjusted_and_exchange_changes(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    approx_equal_rows(rows_of(job(spark, data_dir)), duck(data_dir).execute(sql).fetchall())
