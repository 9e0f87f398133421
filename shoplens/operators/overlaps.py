"""Counts overlapping intervals per key without comparing pairs.

Interval i meets all intervals that start by its end, but for those that ended before
its start. Both are running counts over one sequence of starts and ends, sorted by key
and time. Each interval of an earlier key adds one to both, so that the counts may run
over the whole table and still give the right difference. The sequence is cut into even
ranges: a key with a large share of the intervals spreads over many tasks, and work grows
with the intervals, not with the pairs that meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.numbering import range_tagged


def overlap_counts(intervals: DataFrame, key: str, start: str, end: str, row: str,
                   num_partitions: int | None = None) -> DataFrame:
    """(row, key, start, others): with how many other intervals of its key each one
    shares a moment, both ends included. ``row`` is unique; only ``end`` may be null,
    for an interval that goes on for ever."""
    moments = intervals.select(row, key, start, F.inline(F.array(
        F.struct(F.lit(0).alias("_ends"), F.lit(False).alias("_open"), F.col(start).alias("_time")),
        F.struct(F.lit(1).alias("_ends"), F.col(end).isNull().alias("_open"), F.col(end).alias("_time")))))
    # At one moment starts come before ends, so intervals that touch count as meeting.
    order = [F.col(c) for c in (key, "_open", "_time", "_ends", row)]
    tagged = range_tagged(moments, order, num_partitions)
    upto = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy("_pid").agg(F.sum("_ends").alias("ended"), F.sum(1 - F.col("_ends")).alias("started"))
    earlier = sums.select("_pid", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}")
                                    for c in ("ended", "started")])
    # One row per range.
    counted = tagged.withColumns({"ended": F.sum("_ends").over(upto), "started": F.sum(1 - F.col("_ends")).over(upto)}) \
        .join(F.broadcast(earlier), "_pid")
    met = F.when(F.col("_ends") == 1, F.col("started") + F.col("_started")).otherwise(-F.col("ended") - F.col("_ended"))
    return counted.groupBy(row, key, start).agg((F.sum(met) - 1).alias("others"))
