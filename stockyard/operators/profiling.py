"""Table profiling as distributed aggregations that return small tables.

Column-wise statistics are computed on a long form (column_name, value) of the table, so a
single grouped aggregation serves every column and the work is spread over the cluster;
only small summaries (counts of a fixed number of value ranges) are brought to Spark's driver.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import checkpointed

RANGE_CELLS = 256  # parts that a value range is cut into at a time
SORTED_VALUES = 1 << 17  # distinct values that one task sorts at most


def _type_name(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def long_form(df: DataFrame, cols: list[str], value_type: str) -> DataFrame:
    """(column_name, value) rows, one per input row and column, values cast to one type."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    )
    return df.select(F.inline(pairs))


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` (default: all columns ascending, nulls
    first, strings in binary order).  A top-n sort: each task keeps only ``n`` rows."""
    cols = order_by or [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*cols).limit(n)


def ranked_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """``preview`` with ``rank``, the 1-based position of each of the ``n`` rows."""
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
    return preview(df, n).withColumn("rank", F.row_number().over(order).cast("long"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, Spark type name, non-null count, and the table's
    row count.  One pass over the table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    )
    meta = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(_type_name(df, c)).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col("_rows").alias("rows"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(meta))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: the number of null values.  One pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """rows and duplicates = rows minus distinct rows (nulls equal nulls).  Grouping on all
    columns with map-side combine, so repeated rows collapse before the shuffle."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicates"),
    ).select(
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("duplicates", F.lit(0)).alias("duplicates")
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n): frequency of each non-null value of each column."""
    return (
        long_form(df, cols, "string")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def describe_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per text column: count of non-null values, distinct values, the most frequent value
    (ties to the smallest in binary order) and its frequency."""
    cols = cols or [c for c in df.columns if _type_name(df, c) == "string"]
    best = F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("value")))
    per_col = value_counts(df, cols).groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        best.alias("best"),
    )
    base = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name")) for c in cols]))
    names = df.sparkSession.range(1).select(base)
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("unique", F.lit(0)).alias("unique"),
        F.col("best.value").alias("top"),
        (-F.col("best.k")).alias("freq"),
    )


def distinct_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: exact number of distinct non-null values (text compared exactly)."""
    cols = cols or df.columns
    return value_counts(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )


def approx_distinct(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-null values (relative standard
    deviation ``rsd``); one pass, constant memory per column."""
    cols = cols or df.columns
    agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("approx_distinct"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def approx_quantiles(
    df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Per column: exact non-null count and approximate quantiles; each returned value is a
    value of the column whose rank is within n/accuracy of the exact rank."""
    out = long_form(df, cols, "double").groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", list(probs), accuracy).alias("q"),
    )
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select("column_name", "count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def value_counts_long(long_df: DataFrame) -> DataFrame:
    """(column_name, value, n): how often each non-null value occurs in each column."""
    return (
        long_df.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def magnitude(value: Column) -> Column:
    """A whole number that never falls as a double grows: its sign and its power of two.  Zero
    is 0, infinities are beyond all other numbers, and NaN comes last."""
    size = F.abs(value)
    power = F.when(size == float("inf"), 3000).otherwise(F.floor(F.log2(size)) + 1200)
    return F.when(F.isnan(value), 4000).when(value == 0, 0).otherwise(F.signum(value) * power).cast("int")


def _holding(cells: list, positions: dict[str, list[int]]) -> list[tuple]:
    """Of some value ranges in ascending order, (column_name, low, high, before, values) of those
    that hold a wanted position; ``before`` counts the values below a range."""
    held, before, within = [], 0, None
    for cell in cells:
        if within != (cell["column_name"], cell["start"]):
            within, before = (cell["column_name"], cell["start"]), cell["start"]
        end = before + cell["rows"]
        if any(before <= position < end for position in positions[cell["column_name"]]):
            held.append((cell["column_name"], cell["low"], cell["high"], before, cell["values"]))
        before = end
    return held


def exact_quantiles(counts: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (0-based position
    p * (count - 1)), per column, from (column_name, value, n) counts.

    The values of each column are counted by magnitude, and the ranges that hold a wanted
    position are cut again into ``RANGE_CELLS`` cells, until none has more than ``SORTED_VALUES``
    values.  Only these are sorted, so no task sorts more as the table grows.  The driver gets
    counts of cells, whose number does not depend on the table either.
    """
    spark = counts.sparkSession
    summary = [
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("rows"), F.count("n").alias("values")
    ]
    cells = (
        counts.groupBy("column_name", magnitude(F.col("value")).alias("cell"))
        .agg(*summary).withColumn("start", F.lit(0)).orderBy("column_name", "cell").collect()
    )
    totals: dict[str, int] = {}
    for cell in cells:
        totals[cell["column_name"]] = totals.get(cell["column_name"], 0) + cell["rows"]
    positions = {
        column: sorted({round_(p * (total - 1)) for p in probs for round_ in (math.floor, math.ceil)})
        for column, total in totals.items()
    }
    schema = "column_name string, low double, high double, start long, values long"

    def inside(ranges: list[tuple]) -> DataFrame:
        table = F.broadcast(spark.createDataFrame(ranges, schema).drop("values")).alias("range")
        same = (F.col("counts.column_name") == F.col("range.column_name")) & F.col("value").between(F.col("low"), F.col("high"))
        return counts.alias("counts").join(table, same).select("counts.*", "low", "high", "start")

    ranges = _holding(cells, positions)
    while large := [one for one in ranges if one[4] > SORTED_VALUES]:
        share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
        cell = F.least(F.floor(share * RANGE_CELLS), F.lit(RANGE_CELLS - 1)).alias("cell")
        cells = (
            inside(large).groupBy("column_name", "start", cell).agg(*summary)
            .orderBy("column_name", "start", "cell").collect()
        )
        ranges = [one for one in ranges if one[4] <= SORTED_VALUES] + _holding(cells, positions)

    order = Window.partitionBy("column_name", "start").orderBy("value")
    end = F.col("start") + F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = inside(ranges).select("column_name", "value", (end - F.col("n")).alias("first"), end.alias("end"))
    wanted = [
        (column, p, math.floor(at), math.ceil(at), at - math.floor(at))
        for column, total in totals.items() for p in probs for at in [p * (total - 1)]
    ]
    targets = spark.createDataFrame(wanted, "column_name string, p double, below long, above long, share double")
    holds = lambda position: (F.col("first") <= F.col(position)) & (F.col(position) < F.col("end"))
    picked = (
        placed.join(F.broadcast(targets), "column_name")
        .where(holds("below") | holds("above"))
        .groupBy("column_name", "p", "share")
        .agg(F.max(F.when(holds("below"), F.col("value"))).alias("low"), F.max(F.when(holds("above"), F.col("value"))).alias("high"))
    )
    return picked.select("column_name", "p", (F.col("low") + (F.col("high") - F.col("low")) * F.col("share")).alias("quantile"))


def moments(counts: DataFrame) -> DataFrame:
    """Per column from (column_name, value, n): count, mean, sample standard deviation
    (null below two values), min and max.  The deviation uses the two-pass form: squared
    distances from the mean, summed over distinct values.  The means, one a column, are sent
    to the counts, so that no task gets all values of a column."""
    first = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spread = (
        counts.join(F.broadcast(first.select("column_name", "mean")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("m2"))
    )
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("m2") / (F.col("count") - 1)))
    return first.join(spread, "column_name").select(
        "column_name", "count", "mean", std.alias("std"), "min", "max"
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sample standard deviation, min, exact quartiles
    (linear interpolation) and max, all as double except the count.  The table is read
    once, into per-column value counts that are checkpointed; every statistic is computed
    from those."""
    counts = checkpointed(value_counts_long(long_form(df, cols, "double")))
    q = exact_quantiles(counts).groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
            for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
        ]
    )
    names = df.sparkSession.range(1).select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name")) for c in cols])))
    return (
        names.join(moments(counts), "column_name", "left")
        .join(q, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )
