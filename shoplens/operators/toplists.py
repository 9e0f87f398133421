"""The best items of each user by the product of their factors, as a factorisation
gives them.

Users and items are dealt into groups of bounded size, and each pair of groups is one
unit of work. Within it, items lie in blocks of similar ones. The greatest value of each
factor in a block bounds what any of its items can score, so blocks that can't reach a
user's list are left out. The lists are the same as if all items had been scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USERS_AT_ONCE = 100_000
ITEMS_AT_ONCE = 250_000
#: Users and items that are multiplied at once.
CHUNK, BLOCK = 2048, 256
#: Single precision may round a bound below the score that it stands for.
ROUNDING = np.float32(1.00001)


def _alike(factors: np.ndarray) -> np.ndarray:
    """An order that puts rows with the same strongest factors together, large ones first."""
    strongest = np.argsort(-factors, axis=1)[:, :2]
    return np.lexsort((-np.linalg.norm(factors, axis=1), *strongest.T[::-1]))


def best_products(users: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``users`` the rows of ``items`` with the ``k`` greatest dot
    products, and these, in no order. No factor may be negative."""
    k = min(k, len(items))
    order = _alike(items)
    items = items[order]
    starts = np.arange(0, len(items), BLOCK)
    tops = np.maximum.reduceat(items, starts, axis=0) * ROUNDING
    found, scores = np.zeros((len(users), k), np.int64), np.full((len(users), k), -1, np.float32)
    by_likeness = _alike(users)
    for at in range(0, len(users), CHUNK):
        rows = by_likeness[at:at + CHUNK]
        some, bounds = users[rows], users[rows] @ tops.T
        best, which = scores[rows], found[rows]
        least = best.min(1)
        for b in np.argsort(-bounds.mean(0)):
            live = np.flatnonzero(bounds[:, b] > least)
            if not len(live):
                continue
            new = some[live] @ items[starts[b]:starts[b] + BLOCK].T
            better = new.max(1) > least[live]
            live, new = live[better], new[better]
            names = np.broadcast_to(np.arange(starts[b], starts[b] + new.shape[1]), new.shape)
            both, named = np.hstack([best[live], new]), np.hstack([which[live], names])
            pick = np.argpartition(-both, k - 1, axis=1)[:, :k]
            best[live], which[live] = np.take_along_axis(both, pick, 1), np.take_along_axis(named, pick, 1)
            least[live] = best[live].min(1)
        scores[rows], found[rows] = best, which
    return order[found], scores


def _factors(table: pa.Table) -> np.ndarray:
    flat = table.column("features").combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float32).reshape(table.num_rows, -1)


def top_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user, item, score, rank) of the ``k`` best items of each user. Both tables have
    ``id`` and ``features``, an array of factors none of which is negative."""
    parts = -(-users.count() // USERS_AT_ONCE) or 1
    groups = -(-items.count() // ITEMS_AT_ONCE) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({"user": pa.array([], pa.int32()), "item": pa.array([], pa.int32()),
                             "score": pa.array([], pa.float32())})
        found, scores = best_products(_factors(left), _factors(right), k)
        names = [t.column("id").to_numpy() for t in (left, right)]
        return pa.table({"user": pa.array(np.repeat(names[0], found.shape[1]), pa.int32()),
                         "item": pa.array(names[1][found.ravel()], pa.int32()),
                         "score": pa.array(scores.ravel(), pa.float32())})

    pairs = dealt(users, "part", parts, "group", groups).groupBy("part", "group").cogroup(
        dealt(items, "group", groups, "part", parts).groupBy("part", "group"))
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    return pairs.applyInArrow(best, "user int, item int, score float") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
