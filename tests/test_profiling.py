import datetime
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import approx_equal_rows, duck, rows_of
from stockyard import schemas
from stockyard.operators import profiling, quality
from stockyard.plans import profiling as plans


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.profile_columns, plans.PROFILE_COLUMNS_SQL),
        (plans.null_counts, plans.NULL_COUNTS_SQL),
        (plans.duplicate_count, plans.DUPLICATE_COUNT_SQL),
        (plans.describe_numeric, plans.DESCRIBE_NUMERIC_SQL),
        (plans.describe_text, plans.DESCRIBE_TEXT_SQL),
        (plans.orphan_price_tickers, plans.ORPHAN_PRICE_TICKERS_SQL),
        (plans.repeated_stock_tickers, plans.REPEATED_STOCK_TICKERS_SQL),
        (plans.price_quality_report, plans.PRICE_QUALITY_REPORT_SQL),
        (plans.preview_rows, plans.PREVIEW_ROWS_SQL),
        (plans.ticker_year_quality, plans.TICKER_YEAR_QUALITY_SQL),
        (plans.input_profile_report, plans.INPUT_PROFILE_REPORT_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiling_jobs_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows_of(job(spark, data_dir))]
    want = [tuple(tuple(x) if isinstance(x, list) else x for x in r)
            for r in duck(data_dir).execute(sql).fetchall()]
    approx_equal_rows(got, want)


def test_input_profile_report(spark, sf01):
    got = {(r.table_name, r.column_name): r for r in plans.input_profile_report(spark, sf01).collect()}
    con = duck(sf01)
    for t, cols in (("prices", schemas.PRICE_COLUMNS), ("stocks", schemas.STOCK_COLUMNS)):
        rows = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        dups = rows - con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})").fetchone()[0]
        for c in cols:
            nn, dv = con.execute(f"SELECT count({c}), count(DISTINCT {c}) FROM {t}").fetchone()
            r = got[(t, c)]
            assert (r.rows, r.non_null, r.nulls, r.duplicates, r.distinct_values) == (
                rows, nn, rows - nn, dups, dv)


def test_approx_distinct_within_bounds(spark, sf01):
    got = {(r.table_name, r.column_name): r.approx_distinct
           for r in plans.approx_distinct_values(spark, sf01).collect()}
    con = duck(sf01)
    errors = []
    for (t, c), est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM {t}").fetchone()[0]
        errors.append(abs(est - exact) / max(exact, 1))
    assert len(errors) == 13 and max(errors) <= 0.10 and sum(e > 0.05 for e in errors) <= 1


def test_approx_quantiles_rank_error(spark, sf01):
    con = duck(sf01)
    for r in plans.approx_price_quantiles(spark, sf01).collect():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT {r.column_name}::DOUBLE FROM prices WHERE {r.column_name} IS NOT NULL").fetchall())
        n = len(vals)
        assert r["count"] == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            import bisect
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q)
            assert lo < hi  # a value of the column
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_exact_quantiles_small(spark):
    # Values made up for the test.
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [1, 2, 2, 3, 10, None]], "x double")
    (r,) = profiling.describe_numeric(df, ["x"]).collect()
    assert (r["count"], r["min"], r.q25, r.q50, r.q75, r["max"]) == (5, 1.0, 2.0, 2.0, 3.0, 10.0)
    assert r.mean == pytest.approx(3.6)


def test_deviation_spreads_the_values_of_a_column(spark):
    column = F.when(F.col("id") < 1000, "x").otherwise("y")
    values = spark.range(2000).select(column.alias("column_name"), F.col("id").cast("double").alias("value"), F.lit(2).alias("n"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no size were known
    try:
        found = profiling.moments(values)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert found.where("column_name = 'x'").first()["std"] == pytest.approx(math.sqrt(2 * sum((k - 499.5) ** 2 for k in range(1000)) / 1999))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_duplicate_count_nulls_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "k string, v int")
    (r,) = profiling.duplicate_count(df).collect()
    assert (r.rows, r.duplicates) == (4, 2)


def test_latest_delivery(spark):
    d = datetime.date(2001, 1, 2)
    df = spark.createDataFrame(
        [("A", d, 1.0, 0), ("A", d, 2.0, 5), ("A", d, 3.0, 3), ("B", d, 9.0, 1)],
        "ticker string, date date, close double, pos long")
    got = {r.ticker: (r.close, r.deliveries) for r in quality.latest_delivery(df, ["pos"]).collect()}
    assert got == {"A": (2.0, 3), "B": (9.0, 1)}


def test_exact_quantiles_over_many_refinements(spark, monkeypatch):
    """Small limits make the value ranges shrink several times; values differ by many powers of ten."""
    monkeypatch.setattr(profiling, "RANGE_CELLS", 4)
    monkeypatch.setattr(profiling, "SORTED_VALUES", 2)
    draw = random.Random(4)
    columns = {
        "wide": [draw.choice([-1, 1]) * 10 ** draw.uniform(-300, 300) for _ in range(400)] + [0.0] * 30,
        "close": [1 + draw.random() * 1e-9 for _ in range(301)],
        "odd": [float("inf")] * 3 + [float("-inf")] + [5e-324, -5e-324, 1.7e308],
        "one": [7.0],
    }
    rows = [(name, value) for name, values in columns.items() for value in values]
    counts = profiling.value_counts_long(spark.createDataFrame(rows, "column_name string, value double"))
    probs = (0.0, 0.1, 0.5, 0.75, 1.0)
    got = {(row["column_name"], row["p"]): row["quantile"] for row in profiling.exact_quantiles(counts, probs).collect()}
    for name, values in columns.items():
        values = sorted(values)
        for p in probs:
            at = p * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            want = low + (high - low) * (at - math.floor(at))
            assert got[name, p] == want or (math.isnan(got[name, p]) and math.isnan(want))
