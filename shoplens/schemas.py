"""Declared schemas, keys and foreign keys of the shop tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_date", T.TimestampNTZType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", MONEY),
])

STATUS_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

REFUNDS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("reversed_payment_id", T.LongType()),
])

REFUND_LINES = T.StructType([
    T.StructField("refund_line_id", T.LongType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", MONEY),
])

# The five tables of the warehouse, parents before children (the order loads must follow).
TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
}

# What happened to orders and payments afterwards; only some jobs read these.
FOLLOW_UP_TABLES: dict[str, T.StructType] = {
    "status_changes": STATUS_CHANGES,
    "refunds": REFUNDS,
    "refund_lines": REFUND_LINES,
}

# Primary key of each table: its first column.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("payments", "order_id", "order_headers", "order_id"),
]

# Listed reference values, as the shop defines them.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer", "gift_card"]
CATEGORIES = ["Electronics", "Home", "Clothing", "Sports", "Toys", "Books",
              "Beauty", "Grocery"]

# List-price band of each category, inclusive: (category, low, high).
PRICE_BANDS = [
    ("Electronics", 30, 500),
    ("Home", 10, 300),
    ("Clothing", 10, 200),
    ("Sports", 5, 250),
    ("Toys", 5, 80),
    ("Books", 5, 40),
    ("Beauty", 5, 120),
    ("Grocery", 1, 50),
]
