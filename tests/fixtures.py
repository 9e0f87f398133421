"""A tiny hand-made shop (made up for the tests) with the cases the large
tables cannot show: repeated names, a product repeated within an order, an
unknown product, an unknown customer, an order without lines, a null price,
a cancelled but paid order and an unlisted payment method."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.schemas import TABLES


def ts(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2025, 8, day, hour, 0, 0)


EDGE_ROWS = {
    "customers": [
        (1, "Ada Vale", "ada.vale1@example.com", "+1-201-555-0101", "Port Alderwick"),
        (2, "Ada Vale", "ada.vale2@example.com", "+1-201-555-0102", "Fallowmere"),
        (3, "No Orders", None, "(201) 555-0103", " fallowmere"),
    ],
    "products": [
        (1, "Smart Lamp", "Home", Decimal("10.00")),
        (2, "Deluxe Speaker", "Electronics", Decimal("1234.50")),
    ],
    "order_headers": [
        (1, 1, ts(1), "delivered"),
        (2, 2, ts(2), "cancelled"),
        (3, 1, ts(3), "pending"),
        (4, 99, ts(4), "shipped"),
        (5, 2, ts(5), "processing"),
    ],
    "order_lines": [
        (1, 1, 1, 2, Decimal("9.50")),
        (2, 1, 1, 1, Decimal("11.00")),
        (3, 1, 99, 1, Decimal("5.00")),
        (4, 2, 1, 3, Decimal("10.00")),
        (5, 4, 1, 1, Decimal("10.00")),
        (6, 5, 1, 1, None),
    ],
    "payments": [
        (1, 1, ts(2), "credit_card", Decimal("35.00")),
        (2, 2, ts(3), "store_gift_card", Decimal("30.00")),
        (3, 4, ts(5), "paypal", Decimal("9.00")),
    ],
}


def write_tables(spark, folder: str, rows: dict | None = None, skip: tuple = ()) -> str:
    """Writes the five tables (but those in ``skip``) as ``<folder>/<table>.parquet``."""
    for name, schema in TABLES.items():
        if name in skip:
            continue
        data = (rows or EDGE_ROWS)[name]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
