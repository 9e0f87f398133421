"""Sessions of timed events per key, without one task per key.

A session is a run of a key's events in which no gap exceeds a bound. A
window or ``session_window`` per key sorts all events of a key in one task,
so a key holding a third of all events makes one task do a third of the work.
Here the events are range-partitioned on (key, time, tie), which cuts a large
key across many balanced partitions:

1. inside each partition, the previous event comes from a window over the
   partition; the first event of a partition takes the last event of the
   nearest earlier non-empty partition from a table of one row per partition;
2. an event starts a session when its previous event is of another key, or
   is more than the gap earlier;
3. the session number is the running count of starts, within the partition
   plus the starts of all earlier partitions (again one row per partition);
4. sessions are summed by number, with partial aggregation, so even a single
   session holding most events is collapsed before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.numbering import range_tagged


def gap_sessions(events: DataFrame, key: str, time: str, tie: str, gap: str,
                 num_partitions: int | None = None) -> DataFrame:
    """One row per session of ``events`` (``key``, ``time``, ``tie``; no
    nulls): ``key``, ``session_start``, ``session_end`` and ``events``. A new
    session starts when the gap to the key's previous event (by time, then
    tie) exceeds ``gap``, an interval such as ``"30 minutes"``."""
    order = [F.col(key), F.col(time), F.col(tie)]
    tagged = range_tagged(events.select(key, time, tie), order, num_partitions)
    in_part = Window.partitionBy("_pid").orderBy("_idx")
    local = tagged.select(
        "*", F.lag(key).over(in_part).alias("_prev_key"),
        F.lag(time).over(in_part).alias("_prev_time"))
    # Last event of each non-empty partition, handed to the next non-empty one.
    tails = tagged.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(time).alias("t")), "_idx").alias("_tail"))
    handed = tails.select(
        "_pid", F.lag("_tail").over(Window.orderBy("_pid")).alias("_handed"))
    # One row per partition.
    linked = local.join(F.broadcast(handed), "_pid", "left").select(
        "_pid", "_idx", key, time,
        F.when(F.col("_idx") == 0, F.col("_handed.k")).otherwise(F.col("_prev_key"))
        .alias("_pk"),
        F.when(F.col("_idx") == 0, F.col("_handed.t")).otherwise(F.col("_prev_time"))
        .alias("_pt"))
    starts = linked.withColumn("_start", F.when(
        F.col("_pk").isNull() | (F.col("_pk") != F.col(key))
        | (F.col(time) > F.col("_pt") + F.expr(f"INTERVAL {gap}")), 1).otherwise(0))
    running = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = starts.withColumn("_local_no", F.sum("_start").over(running))
    per_part = starts.groupBy("_pid").agg(F.sum("_start").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                              .alias("_offset"))
    sessions = numbered.join(F.broadcast(offsets), "_pid").select(
        key, time, (F.col("_offset") + F.col("_local_no")).alias("_session"))
    return sessions.groupBy("_session").agg(
        F.min(key).alias(key), F.min(time).alias("session_start"),
        F.max(time).alias("session_end"), F.count(F.lit(1)).alias("events")).drop("_session")
