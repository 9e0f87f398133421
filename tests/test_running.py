"""Running totals per key over range partitions against a plain loop."""

import datetime as dt
import random
from decimal import Decimal

from shoplens.operators.running import running_totals


def test_running_totals_match_a_loop_per_key(spark):
    # Made-up payments: order 7 holds most rows, the rest one to three each.
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = [(7, base + dt.timedelta(minutes=i), Decimal(rnd.randint(0, 9999)) / 100)
            for i in range(2500)]
    for order_id in list(range(1, 7)) + list(range(8, 300)):
        for i in range(rnd.randint(1, 3)):
            rows.append((order_id, base + dt.timedelta(days=i), Decimal(rnd.randint(1, 500))))
    df = spark.createDataFrame(rows, "order_id bigint, payment_date timestamp_ntz, "
                                     "paid decimal(38,2)")
    want, sums = {}, {}
    for order_id, when, paid in sorted(rows):
        sums[order_id] = sums.get(order_id, 0) + paid
        want[(order_id, when)] = sums[order_id]
    for parts in [1, 5, 31]:
        got = {(r.order_id, r.payment_date): r.upto
               for r in running_totals(df, "order_id", "payment_date", "paid", "upto",
                                       num_partitions=parts).collect()}
        assert got == want, parts
