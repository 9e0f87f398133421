"""Combining single-row aggregates without joining them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Puts the columns of several one-row aggregates side by side.

    The rows are stacked (each frame fills only its own columns) and one
    global aggregate keeps the non-null value of every column, so no join of
    the parts is planned.
    """
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(n).alias(n) for n in names])
