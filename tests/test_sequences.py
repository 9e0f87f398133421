"""Common purchase sequences against trying every customer's orders in turn."""

import random

import pytest

from shoplens.plans.common import shop
from shoplens.plans.sequences import category_purchases, common_sequences


def follows(orders, sequence):
    at = 0
    for category in sequence:
        while at < len(orders) and category not in orders[at]:
            at += 1
        if at == len(orders):
            return False
        at += 1
    return True


def plain(histories, support):
    names = sorted({c for orders in histories for held in orders for c in held})
    out, common = [], [()]
    while common:
        longer = [(*s, c) for s in common for c in names]
        counts = [(s, sum(follows(orders, s) for orders in histories)) for s in longer]
        common = [s for s, n in counts if n >= support * len(histories)]
        out += [(" > ".join(s), len(s), n, n / len(histories)) for s, n in counts if len(s) > 1 and s in common]
    return sorted(out)


@pytest.mark.parametrize("batch", [3, 40, 10_000])
def test_equals_trying_all(spark, batch):
    # Made-up customers; number 5 has most of the orders.
    draw = random.Random(batch)
    histories = {c: [{draw.choice("aabbcd") for _ in range(draw.randint(1, 2))} for _ in range(300 if c == 5 else draw.randint(1, 9))]
                 for c in range(30)}
    rows = [(c, k, sorted(held)) for c, orders in histories.items() for k, held in enumerate(orders)]
    frame = spark.createDataFrame(rows, "customer long, k int, categories array<string>") \
        .selectExpr("customer", "timestampadd(day, k, timestamp_ntz'2025-01-01') as at", "categories").repartition(4)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        assert sorted(map(tuple, common_sequences(frame, 0.5).collect())) == plain(list(histories.values()), 0.5)
    finally:
        spark.conf.set(setting, before)
    assert common_sequences(frame.limit(0)).collect() == []


def test_on_the_shop_tables(spark, odd_dir):
    t = shop(spark, odd_dir)
    purchases = category_purchases(t.order_headers, t.order_lines, t.products)
    histories = {}
    for r in sorted(purchases.collect(), key=lambda r: (r.customer, r.at)):
        histories.setdefault(r.customer, []).append(set(r.categories))
    assert sorted(map(tuple, common_sequences(purchases, 0.3).collect())) == plain(list(histories.values()), 0.3)
