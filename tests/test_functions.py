"""Column expressions and helpers against plain-Python versions."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change, round_half_even
from stockyard.functions.text import split_csv
from stockyard.operators.ordering import rank_rows

# Field text made up for the test: letters, separators, quotes and spaces.
FIELD = st.text(alphabet='ab ,;"Ü.-', max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=8), st.sampled_from([",", ";"]))
def test_split_csv_recovers_written_fields(spark, rows, sep):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, delimiter=sep, quotechar='"', doublequote=True, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_csv("line", sep).alias("f")).collect()}
    for i, fields in enumerate(rows):
        # A single empty field is written as an empty line (or as ""), which reads back as one empty field.
        assert got[i] == (fields if fields != [""] else [""])


def test_percent_change_and_rounding(spark):
    df = spark.createDataFrame(
        [(10.0, 20.0), (0.0, 5.0), (None, 1.0), (24.0, 27.0), (8.0, 7.99)], "s double, e double"
    )
    got = [tuple(r) for r in df.select(
        percent_change("s", "e"), round_half_even(percent_change("s", "e"), 0), round_half_even(F.lit(-0.001), 2)
    ).collect()]
    assert got[0][:2] == (100.0, 100.0)
    assert got[1][:2] == (0.0, 0.0)
    assert got[2][:2] == (None, None)
    assert got[3][:2] == (12.5, 12.0)
    assert str(got[4][2]) == "0.0"  # -0 becomes 0


def test_grouped_rank_spreads_a_large_group(spark):
    big = spark.range(3000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 3000).alias("v"))
    small = spark.range(10).select(F.lit("cold").alias("g"), F.col("id").alias("v"))
    df = big.unionByName(small).repartition(9)
    out = rank_rows(df, ["v"], rank_col="n", group_cols=["g"]).collect()
    for g, size in (("hot", 3000), ("cold", 10)):
        pairs = sorted((r.n, r.v) for r in out if r.g == g)
        assert [n for n, _ in pairs] == list(range(1, size + 1))
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)


def test_grouped_rank_numbers_identical_copies(spark):
    # Many identical rows made up for the test, spread over partitions.
    df = spark.range(4000).select(F.lit("hot").alias("g"), F.lit(1).alias("v")).repartition(8)
    ranked = rank_rows(df, ["v"], rank_col="n", group_cols=["g"])
    assert sorted(r.n for r in ranked.collect()) == list(range(1, 4001))
