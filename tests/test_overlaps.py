"""Counts of overlapping intervals against comparing all pairs."""

import random

import pytest

from shoplens.operators.overlaps import overlap_counts


@pytest.mark.parametrize("partitions", [1, 9, 50])
def test_equals_comparing_pairs(spark, partitions):
    draw = random.Random(partitions)
    rows = []
    for n in range(300):
        start = draw.randrange(200)
        rows.append((n, draw.choice([4] * 5 + [1, 2, 3]), start, draw.choice([None, start, *[start + 9] * 5, start + 40])))
    far = 10**6
    want = [(n, k, s, sum(k == k2 and n != n2 and s <= (far if e2 is None else e2) and s2 <= (far if e is None else e)
                          for n2, k2, s2, e2 in rows)) for n, k, s, e in rows]
    frame = spark.createDataFrame(rows, "row int, k int, s int, e int").repartition(3)
    assert sorted(map(tuple, overlap_counts(frame, "k", "s", "e", "row", partitions).collect())) == want
