"""As-of join over range partitions: what held for a key at a given time.

A window per key would sort all rows of a key in one task. Here events and changes are
put in one sequence by key and time and cut into even ranges, so a key with a large share
of the rows spreads over many tasks. Within a range the last change is carried along;
what held at its start comes from a table of one row per range. A change of another key
says that the event's own key had none before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.numbering import range_tagged


def latest_change(events: DataFrame, changes: DataFrame, key: str, time: str, at: str, tie: str,
                  num_partitions: int | None = None) -> DataFrame:
    """``events`` with ``change``: the row of ``changes``, as a struct, with the same
    ``key`` and the latest ``at`` that isn't after the event's ``time``, or null. Of
    several at one time the one with the largest ``tie`` holds. Changes without a key,
    time or tie never do."""
    usable = changes.dropna(subset=[key, at, tie])
    order = {"_key": F.col(key), "_event": F.lit(0), "_tie": F.col(tie)}
    told = usable.select(*[c.alias(n) for n, c in order.items()], F.col(at).alias("_time"),
                         F.struct(*changes.columns).alias("change"))
    asked = events.select(F.col(key).alias("_key"), F.lit(1).alias("_event"), F.col(time).alias("_time"),
                          F.struct(*events.columns).alias("event"))
    rows = told.unionByName(asked, allowMissingColumns=True)
    tagged = range_tagged(rows, [F.col(c) for c in ("_key", "_time", "_event", "_tie")], num_partitions)
    change = F.when(F.col("_event") == 0, F.struct("_key", "change"))
    ends = tagged.groupBy("_pid").agg(F.max_by(change, F.when(F.col("_event") == 0, F.col("_idx"))).alias("end"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_pid", F.last("end", ignorenulls=True).over(before).alias("start"))
    upto = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = tagged.select("_pid", "_key", "event", F.last(change, ignorenulls=True).over(upto).alias("last")) \
        .where("event is not null")
    # One row per range.
    found = carried.join(F.broadcast(starts), "_pid").withColumn("last", F.coalesce("last", "start"))
    return found.select("event.*", F.when(F.col("last._key") == F.col("_key"), F.col("last.change")).alias("change"))
