"""Differences between two versions of a table against counting rows in Python."""

import random
from collections import Counter

import pytest

from shoplens.operators.differences import changed_ids
from shoplens.sources import warehouse as wh


def test_equals_counting(spark):
    draw = random.Random(4)
    rows = lambda: [(draw.choice([None, *range(30)]), draw.choice([None, "a", "A", "a "]), draw.choice([1, 1, 2]))
                    for _ in range(90)]
    before, after = rows(), rows()
    before += [(99, "x", 1)] * 3 + [(98, "x", 1), (97, None, None)]
    after += [(99, "x", 1)] * 2 + [(96, "x", 1), (97, None, None)]
    want = []
    for i in {r[0] for r in before + after}:
        b, a = (Counter(r for r in side if r[0] == i) for side in (before, after))
        if a != b:
            want.append((i, "changed" if a and b else "added" if a else "removed", b.total(), a.total()))
    frames = [spark.createDataFrame(side, "id int, s string, n int") for side in (before, after)]
    assert sorted(map(tuple, changed_ids(*frames, "id").collect()), key=str) == sorted(want, key=str)
    assert changed_ids(frames[0], frames[0], "id").isEmpty()


def test_loads_of_a_warehouse(spark, edge_dir, odd_dir):
    target = wh.new_warehouse(spark)
    wh.load_shop_warehouse(spark, edge_dir, target)
    old = spark.table(f"{target}.published").first().customers
    wh.load_shop_warehouse(spark, odd_dir, target)
    changes = wh.load_changes(spark, target, old[0])
    kinds = {r.change for r in changes.where("table_name = 'customers'").collect()}
    assert kinds <= {"added", "changed"} and "added" in kinds
    now = spark.table(f"{target}.published").first().customers
    assert wh.load_changes(spark, target, now[0]).isEmpty()
    with pytest.raises(LookupError):
        wh.load_changes(spark, target, "unknown")
