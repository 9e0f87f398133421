"""Which ids differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_ids(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change, rows_before, rows_after) of the ids whose rows differ: 'added',
    'removed', or 'changed' if both versions have the id, but not the same rows equally
    often. Null equals null, and the order of rows doesn't matter.

    Equal rows are counted in both versions by one aggregation, so that a row repeated
    many times is one row in the shuffle and no two versions of an id are joined."""
    one, none = F.lit(1), F.lit(0)
    both = before.withColumns({"_before": one, "_after": none}) \
        .unionByName(after.withColumns({"_before": none, "_after": one}))
    rows = both.groupBy(*before.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    ids = rows.groupBy(key).agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
                                F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return ids.where("_differs").select(key, change.alias("change"), "rows_before", "rows_after")
