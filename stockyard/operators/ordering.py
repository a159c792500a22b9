"""Distributed ordering helpers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import checkpointed


def rank_rows(df: DataFrame, order_cols, rank_col: str = "rank", group_cols=()) -> DataFrame:
    """Number rows 1, 2, ... in the given order, within each group of ``group_cols`` (or
    over the whole frame), without moving a group into one task.

    The frame is range-partitioned by (group, order) and checkpointed, so each row keeps
    its partition and position; a very large group is spread over many partitions by the
    range partitioner, and identical rows are told apart by a row id so that many copies of
    one row are spread too.  Each partition's segment of each group is counted (one small
    row per segment), the segments of a group are ordered by partition to give each one its
    count of earlier rows, and a row adds its position within its segment.  The group and
    ordering columns should form a unique key for a deterministic numbering; rows that tie
    on them get consecutive numbers in an arbitrary order.
    """
    group_cols = list(group_cols)
    pid, pos, tie = "_rank_pid", "_rank_pos", "_rank_tie"
    # The row id taken before sorting breaks ties, so that even many identical copies of
    # one row can be cut into several ranges by the range partitioner.
    placed = checkpointed(
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*group_cols, *order_cols, tie)
        .drop(tie)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(pos, F.monotonically_increasing_id())
    )
    segments = placed.groupBy(pid, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        pid, *group_cols, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per partition and group segment; adaptive execution broadcasts it when small.
    ranked = placed.join(offsets, [pid, *group_cols]).withColumn(
        rank_col, F.col("_before") + F.col(pos) - F.col("_first") + F.lit(1)
    )
    out = ranked.select(*df.columns, rank_col)
    return out if group_cols else out.orderBy(rank_col)
