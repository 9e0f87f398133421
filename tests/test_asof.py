"""The as-of join against a loop per event, with one key that has most rows."""

import random

import pytest

from shoplens.operators.asof import latest_change


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_equals_a_loop(spark, partitions):
    draw = random.Random(partitions)
    key = lambda: draw.choice([5] * 6 + [1, 2, 3, None])
    events = [(n, key(), draw.choice([None, *range(60)])) for n in range(400)]
    changes = [(key(), draw.choice([None, *range(60)]), n, f"s{n}") for n in range(80)]
    want = []
    for n, k, t in events:
        held = [(a, tie, s) for ck, a, tie, s in changes if None not in (k, t, a) and ck == k and a <= t]
        want.append((n, max(held)[2] if held else None))
    got = latest_change(spark.createDataFrame(events, "id int, k int, t int").repartition(3),
                        spark.createDataFrame(changes, "k int, at int, tie int, s string"),
                        "k", "t", "at", "tie", partitions)
    assert got.columns == ["id", "k", "t", "change"]
    assert sorted((r.id, r.change and r.change.s) for r in got.collect()) == want
