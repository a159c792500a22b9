"""Peers of a stock: blocks of an industry against all pairs at once, and stocks that hardly move."""

import datetime
import math
import random
import statistics

import pytest
from conftest import approx_equal_rows, rows_of

from stockyard import schemas
from stockyard.operators.peers import closest_peers


def inputs(spark, series, industries):
    """Month-end closes of each ticker from January 2000 on, and company rows."""
    prices = [
        (ticker, None, close, None, None, None, None, datetime.date(2000 + month // 12, month % 12 + 1, 28))
        for ticker, closes in series.items()
        for month, close in enumerate(closes)
        if close is not None
    ]
    stocks = [(ticker, "NYSE", None, "S", industry) for ticker, industry in industries]
    return spark.createDataFrame(prices, schemas.PRICES), spark.createDataFrame(stocks, schemas.STOCKS)


def all_pairs(series, industries, count):
    returns = {
        ticker: {m: (b - a) / a for m, (a, b) in enumerate(zip(closes, closes[1:])) if None not in (a, b)}
        for ticker, closes in series.items()
    }
    for ticker in series:
        own = {industry for other, industry in industries if other == ticker}
        found = []
        for peer in {other for other, industry in industries if industry in own} - {ticker}:
            common = sorted(returns[ticker].keys() & returns[peer].keys())
            sides = [[returns[name][m] for m in common] for name in (ticker, peer)]
            if len(common) >= 24 and all(len(set(side)) > 1 for side in sides):
                found.append((-round(statistics.correlation(*sides), 6), peer, len(common)))
        for rank, (value, peer, months) in enumerate(sorted(found)[:count], 1):
            yield ticker, rank, peer, -value, months


@pytest.mark.parametrize("block_size", [500, 3])
def test_blocks_find_the_peers_of_all_pairs(spark, block_size):
    rng = random.Random(3)
    series = {f"T{i:02}": [math.exp(rng.gauss(3, 0.2)) for _ in range(40)] for i in range(14)}
    series["T01"] = [2 * close for close in series["T00"]]  # moves exactly as T00: a tie for all others
    series["T02"] = [7.0] * 40  # never moves
    series["T03"] = [2.0**month for month in range(40)]  # doubles each month: returns are all equal
    series["T04"] = [None if month % 5 == 0 else close for month, close in enumerate(series["T04"])]
    series["T05"] = series["T05"][:24]  # one return too few
    series["T06"] = [100 * (1.5 + 1e-6 * (month % 3 == 0)) ** month for month in range(40)]  # nearly equal returns
    industries = [(ticker, "A") for ticker in series] + [("T07", "B"), ("T08", "B"), ("T08", "B")]
    prices, stocks = inputs(spark, series, industries)
    got = closest_peers(prices.union(prices), stocks, block_size=block_size)
    approx_equal_rows(rows_of(got), list(all_pairs(series, industries, 5)))


def test_no_prices_or_companies(spark):
    prices, stocks = inputs(spark, {"A": [1.0, 2.0] * 20, "B": [3.0, 2.0] * 20}, [("A", "X"), ("B", "X")])
    assert closest_peers(prices.limit(0), stocks).count() == 0
    assert closest_peers(prices, stocks.limit(0)).count() == 0
