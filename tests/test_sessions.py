"""Gap sessions over range partitions against a plain per-key loop."""

import datetime as dt
import random

from shoplens.operators.sessions import gap_sessions
from shoplens.plans.customers import order_sessions

GAP = dt.timedelta(minutes=30)


def brute_force(rows):
    by_key = {}
    for key, time, tie in rows:
        by_key.setdefault(key, []).append((time, tie))
    out = []
    for key, events in by_key.items():
        events.sort()
        start = prev = events[0][0]
        count = 1
        for time, _ in events[1:]:
            if time - prev > GAP:
                out.append((key, start, prev, count))
                start, count = time, 0
            prev = time
            count += 1
        out.append((key, start, prev, count))
    return sorted(out)


def made_up_orders():
    # Made-up orders: customer 1 holds most of them, with gaps just under,
    # exactly at and over 30 minutes, and ties on time; small customers fall
    # on partition edges.
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 1, 8)
    rows, order_id, t = [], 0, base
    for _ in range(3000):
        t += rnd.choice([dt.timedelta(0), dt.timedelta(minutes=29), GAP,
                         GAP + dt.timedelta(microseconds=1), dt.timedelta(hours=5)])
        order_id += 1
        rows.append((1, t, order_id))
    for customer in range(2, 60):
        t = base
        for _ in range(rnd.randint(1, 4)):
            t += rnd.choice([dt.timedelta(minutes=10), dt.timedelta(hours=2)])
            order_id += 1
            rows.append((customer, t, order_id))
    return rows


def test_gap_sessions_match_a_loop_per_customer(spark):
    rows = made_up_orders()
    df = spark.createDataFrame(rows, "customer_id bigint, order_date timestamp_ntz, order_id bigint")
    want = brute_force(rows)
    for parts in [1, 7, 23]:
        got = sorted(tuple(r) for r in gap_sessions(df, "customer_id", "order_date", "order_id",
                                                     "30 minutes", num_partitions=parts).collect())
        assert got == want, parts
    windowed = sorted(tuple(r) for r in order_sessions(df).collect())
    assert windowed == want
