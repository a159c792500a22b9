"""Stocks that move together: the most correlated stocks of the same industry.

Every two stocks of an industry have to be compared, but no row per pair is ever made.  An
industry is cut into blocks of stocks.  One task compares two blocks with a few matrix products
and passes on only the best peers of each stock, so it needs the same memory however large the
industry is.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.cleaning import industry_memberships
from stockyard.session import share_package, stored

BLOCK_SIZE = 500
BLOCKS = ["sector", "industry", "block", "other_block"]


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Per ticker and calendar month (numbered through all years): the change from the last close of
    the month before, as a fraction.  Months without a close in the month before are left out.
    Of several closes on one date the largest counts; closes of 0 or less don't."""
    order = Window.partitionBy("ticker").orderBy("month")
    before = F.when(F.lag("month").over(order) == F.col("month") - 1, F.lag("close").over(order))
    return (
        prices.where(F.col("close") > 0)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"))
        .groupBy("ticker", (12 * F.year("date") + F.month("date")).alias("month"))
        .agg(F.max_by("close", "date").alias("close"))
        .select("ticker", "month", ((F.col("close") - before) / before).alias("change"))
        .where(F.col("change").isNotNull())
    )


def _table(stocks: pd.DataFrame, first: int, months: int) -> tuple[np.ndarray, np.ndarray]:
    """The returns of each stock by month, 0 where it has none, and 1 where it has one."""
    changes, known = np.zeros((2, len(stocks), months))
    for row, (at, values) in enumerate(zip(stocks["months"], stocks["changes"])):
        changes[row, at - first] = values
        known[row, at - first] = 1
    return changes, known


def _correlations(a, in_a, b, in_b, min_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over their common months, and the
    number of these; NaN with too few months, or where a side never changes."""
    months = in_a @ in_b.T
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    squares_a, squares_b = months * ((a * a) @ in_b.T), months * (in_a @ (b * b).T)
    spread_a, spread_b = squares_a - sum_a**2, squares_b - sum_b**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (months * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
    found[(months < min_months) | (squares_a == 0) | (squares_b == 0)] = np.nan
    # Sums of squares lose their precision when returns hardly differ: compare those directly.
    unsure = (spread_a <= 1e-6 * squares_a) | (spread_b <= 1e-6 * squares_b)
    for i, j in np.argwhere(unsure & (months >= min_months) & (squares_a > 0) & (squares_b > 0)):
        common = (in_a[i] * in_b[j]) > 0
        x, y = a[i, common], b[j, common]
        if np.ptp(x) == 0 or np.ptp(y) == 0:
            found[i, j] = np.nan
        else:
            x, y = x - x.mean(), y - y.mean()
            found[i, j] = (x @ y) / np.sqrt((x @ x) * (y @ y))
    return found, months


def _best_peers(count: int, min_months: int):
    def compare(stocks: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        names = ["ticker", "peer", "correlation", "months"]
        if stocks.empty or others.empty:
            return pd.DataFrame(columns=names)
        others = others.sort_values("ticker", ignore_index=True)
        ends = [(m.min(), m.max()) for side in (stocks, others) for m in side["months"]]
        first = min(low for low, _ in ends)
        width = max(high for _, high in ends) - first + 1
        found, months = _correlations(*_table(stocks, first, width), *_table(others, first, width), min_months)
        found = np.round(found, 6) + 0.0
        tickers, peers = stocks["ticker"].to_numpy(), others["ticker"].to_numpy()
        found[tickers[:, None] == peers[None, :]] = np.nan
        best = np.argsort(-found, axis=1, kind="stable")[:, :count]
        row, column = np.repeat(np.arange(len(tickers)), best.shape[1]), best.ravel()
        values = (tickers[row], peers[column], found[row, column], months[row, column].astype("int64"))
        return pd.DataFrame(dict(zip(names, values))).dropna(subset=["correlation"])

    return compare


def closest_peers(
    prices: DataFrame, stocks: DataFrame, count: int = 5, min_months: int = 24, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Per ticker its ``count`` peers with the largest correlation of monthly returns, rounded to 6
    places, ties going to the smaller ticker.  Peers share an industry and at least ``min_months``
    months with a return; pairs in which one side's returns are all equal are left out."""
    share_package(prices.sparkSession)
    series = (
        monthly_returns(prices)
        .groupBy("ticker")
        .agg(F.collect_list(F.struct("month", "change")).alias("series"))
        .where(F.size("series") >= min_months)
        .select("ticker", F.col("series.month").alias("months"), F.col("series.change").alias("changes"))
    )
    members = stored(series.join(industry_memberships(stocks).drop("copies"), "ticker"), "industry_returns")
    blocks = members.groupBy("sector", "industry").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks"))
    own = F.pmod(F.xxhash64("ticker"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.join(blocks, ["sector", "industry"])
    values = ["sector", "industry", "ticker", "months", "changes"]
    left = placed.select(*values, own.alias("block"), every.alias("other_block"))
    right = placed.select(*values, every.alias("block"), own.alias("other_block"))
    right = right.toDF(*right.columns)  # new columns: Spark must tell both sides apart
    best = (
        left.groupBy(*BLOCKS)
        .cogroup(right.groupBy(*BLOCKS))
        .applyInPandas(_best_peers(count, min_months), "ticker string, peer string, correlation double, months long")
    )
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (
        best.groupBy("ticker", "peer")
        .agg(F.max("correlation").alias("correlation"), F.max("months").alias("months"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("ticker", "rank", "peer", "correlation", "months")
    )
