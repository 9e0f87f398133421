"""Generating a shop's five tables at any size, as Spark jobs.

Each table starts from ``spark.range`` over its keys, and every generated value
is a hash draw: the first eight hex digits of
``md5("<seed>:<field>:<key>[:<line>]")`` read as an integer. A value therefore
depends only on the seed, the field and the row's key, not on partitioning,
task retries or the number of executors, and the same seed gives the same shop
on any cluster. The draws are built-in expressions that DuckDB can reproduce,
which is how the tests check every generated row (``GENERATED_SHOP_SQL``
below).

What is generated, by default 75 customers, 80 products and 120 orders:

* customers: a first and last name, an e-mail made from them and the id, a
  US-style phone number and one of ten cities;
* products: an adjective and a noun, one of eight categories drawn
  independently of the name, and a price within the category's band;
* order headers: any customer, a day 1 to 365 days before ``as_of`` at a time
  between 08:00:00 and 22:59:59, and a status weighted 5:10:30:40:5;
* order lines: 1 to 5 per order, numbered 1..N in order of the order id; each
  draws a product (with replacement), a quantity of 1 to 5 and a unit price of
  the catalogue price times 0.8500 to 1.1500, rounded half up to the cent;
* payments: one per order (``payment_id`` equals ``order_id``) for the full
  value of its lines whatever its status, 0 to 7 days after the order at the
  same time of day, by one of four methods.

Costs at scale: customers, products and headers are narrow scans of a range.
Lines are exploded from the orders; their dense numbering needs per-block line
counts (one row per ``block_rows`` orders, broadcast) and a running count
inside each block (a shuffle of the two-column order table, one block per
task). Spark picks the join that prices the lines by the catalogue's size.
Payments are a per-order sum of the lines, which lie next to each other, so that
partial aggregation leaves one row per order before the shuffle. The order date is
computed again from the order id instead of joined.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.schemas import MONEY, PAYMENT_METHODS, PRICE_BANDS, TABLES

# Name parts and cities of the generated shop.
FIRST_NAMES = [
    "Amara", "Anika", "Bruno", "Chidi", "Dario", "Elif", "Emil", "Freya", "Hana", "Hugo", "Ines",
    "Jonas", "Kenji", "Leila", "Luca", "Maeve", "Mateo", "Noor", "Omar", "Piotr", "Ravi", "Signe",
    "Tobias", "Yara", "Zuri",
]
LAST_NAMES = [
    "Achterberg", "Bianchi", "Brandt", "Castellan", "Demir", "Eriksen", "Farouk", "Haddad",
    "Ivanova", "Kowalski", "Lindqvist", "Mbeki", "Nakamura", "Okafor", "Pereira", "Rao",
    "Silva", "Tanaka", "Vasquez", "Weiss",
]
CITIES = ["Brackenford", "Eastmarsh", "Gull Harbor", "Highmoor", "Larkfield", "Oakhaven",
          "Redwater", "Stonebridge", "Tern Bay", "Windle"]
PRODUCT_ADJECTIVES = ["Compact", "Folding", "Handmade", "Insulated", "Modular", "Quiet",
                      "Rechargeable", "Striped", "Waterproof", "Woven"]
PRODUCT_NOUNS = ["Atlas", "Cushion", "Kettle", "Keyboard", "Lantern", "Notebook", "Puzzle",
                 "Racket", "Scarf", "Soap", "Tea", "Tripod"]
# Order status and its weight (the weights add up to 90).
STATUS_WEIGHTS = [("pending", 5), ("processing", 10), ("shipped", 30), ("delivered", 40),
                  ("cancelled", 5)]

LINES_PER_ORDER = (1, 5)
QUANTITY = (1, 5)
PRICE_FACTOR_BP = (8500, 11500)   # unit price factor in basis points: 0.85 to 1.15
DAYS_BACK = (1, 365)
HOURS = (8, 22)
PAYMENT_DELAY_DAYS = (0, 7)

# Rows generated per task, and orders per numbering block: the broadcast block
# table has one row per BLOCK_ROWS orders (two rows per million orders).
ROWS_PER_TASK = 500_000
BLOCK_ROWS = 500_000


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A uniform integer in [0, 2**32) from the seed, the field and the keys."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def between(seed: int, field: str, lo: int, hi: int, *keys: Column) -> Column:
    """A uniform integer in [lo, hi]."""
    return F.lit(lo) + draw(seed, field, *keys) % F.lit(hi - lo + 1)


def pick(values: list[str], seed: int, field: str, *keys: Column) -> Column:
    """One of ``values``, uniformly."""
    index = (draw(seed, field, *keys) % F.lit(len(values)) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    """Keys 1..n in contiguous ranges: at least one range per core, and
    none over ``ROWS_PER_TASK`` rows."""
    parallelism = spark.sparkContext.defaultParallelism
    parts = max(1, min(n, max(-(-n // ROWS_PER_TASK), parallelism)))
    return spark.range(1, n + 1, 1, parts).select(F.col("id").alias(name))


def generate_customers(spark: SparkSession, n: int = 75, seed: int = 0) -> DataFrame:
    """Customers 1..n with name, e-mail, phone and city."""
    cid = F.col("customer_id")
    named = _ids(spark, n, "customer_id").select(
        "customer_id",
        pick(FIRST_NAMES, seed, "first_name", cid).alias("_first"),
        pick(LAST_NAMES, seed, "last_name", cid).alias("_last"))
    phone = F.concat(F.lit("+1-"), between(seed, "phone_area", 200, 999, cid).cast("string"),
                     F.lit("-"), between(seed, "phone_exchange", 200, 999, cid).cast("string"),
                     F.lit("-"), between(seed, "phone_line", 1000, 9999, cid).cast("string"))
    return named.select(
        "customer_id",
        F.concat_ws(" ", "_first", "_last").alias("name"),
        F.concat(F.lower("_first"), F.lit("."), F.lower("_last"), cid.cast("string"),
                 F.lit("@example.com")).alias("email"),
        phone.alias("phone"),
        pick(CITIES, seed, "city", cid).alias("city"))


def _price_cents(seed: int, pid: Column, band: Column) -> Column:
    low, high = band.getField("low"), band.getField("high")
    span = (high - low) * F.lit(100) + F.lit(1)
    return low * F.lit(100) + draw(seed, "price", pid) % span


def generate_products(spark: SparkSession, n: int = 80, seed: int = 0) -> DataFrame:
    """Products 1..n with name, category and a price within the category's band."""
    pid = F.col("product_id")
    bands = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(lo).alias("low"),
                               F.lit(hi).alias("high"))
                      for c, lo, hi in PRICE_BANDS])
    index = (draw(seed, "category", pid) % F.lit(len(PRICE_BANDS)) + F.lit(1)).cast("int")
    banded = _ids(spark, n, "product_id").select("product_id",
                                                 F.element_at(bands, index).alias("_band"))
    return banded.select(
        "product_id",
        F.concat_ws(" ", pick(PRODUCT_ADJECTIVES, seed, "adjective", pid),
                    pick(PRODUCT_NOUNS, seed, "noun", pid)).alias("product_name"),
        F.col("_band.category").alias("category"),
        (_price_cents(seed, pid, F.col("_band")).cast(MONEY) / F.lit(100)).cast(MONEY)
        .alias("price"))


def _order_date(seed: int, oid: Column, as_of: dt.date) -> Column:
    day = F.date_sub(F.lit(as_of), between(seed, "days_back", *DAYS_BACK, oid).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        between(seed, "hour", *HOURS, oid).cast("int"),
        between(seed, "minute", 0, 59, oid).cast("int"),
        between(seed, "second", 0, 59, oid).cast("decimal(16,6)"))


def _status(seed: int, oid: Column) -> Column:
    total = sum(w for _, w in STATUS_WEIGHTS)
    roll = draw(seed, "status", oid) % F.lit(total)
    bound, result = 0, None
    for status, weight in STATUS_WEIGHTS[:-1]:
        bound += weight
        result = (F.when(roll < F.lit(bound), F.lit(status)) if result is None
                  else result.when(roll < F.lit(bound), F.lit(status)))
    return result.otherwise(F.lit(STATUS_WEIGHTS[-1][0]))


def generate_orders(spark: SparkSession, n: int = 120, customers: int = 75, seed: int = 0,
                    as_of: dt.date | None = None) -> DataFrame:
    """Order headers 1..n, each by a customer in 1..``customers``."""
    as_of = as_of or dt.date.today()
    oid = F.col("order_id")
    return _ids(spark, n, "order_id").select(
        "order_id",
        (F.lit(1) + draw(seed, "customer", oid) % F.lit(customers)).alias("customer_id"),
        _order_date(seed, oid, as_of).alias("order_date"),
        _status(seed, oid).alias("order_status"))


def _line_offsets(spark: SparkSession, n_orders: int, seed: int, block_rows: int) -> DataFrame:
    """Per order: its number of lines and the number of lines of all orders
    before it (so its lines are numbered from ``first_item``)."""
    oid = F.col("order_id")
    counted = _ids(spark, n_orders, "order_id").select(
        "order_id", between(seed, "lines", *LINES_PER_ORDER, oid).cast("int").alias("n_lines"),
        ((oid - F.lit(1)) / F.lit(block_rows)).cast("bigint").alias("_block"))
    per_block = counted.groupBy("_block").agg(F.sum("n_lines").alias("_block_lines"))
    # One row per block of ``block_rows`` orders: bounded by n_orders / block_rows.
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = per_block.select(
        "_block", F.coalesce(F.sum("_block_lines").over(earlier_blocks), F.lit(0))
        .alias("_block_start"))
    earlier_in_block = (Window.partitionBy("_block").orderBy("order_id")
                        .rowsBetween(Window.unboundedPreceding, -1))
    within = counted.withColumn(
        "_before", F.coalesce(F.sum("n_lines").over(earlier_in_block), F.lit(0)))
    return within.join(F.broadcast(block_start), "_block").select(
        "order_id", "n_lines",
        (F.col("_block_start") + F.col("_before") + F.lit(1)).alias("first_item"))


def _lines_without_price(spark: SparkSession, n_orders: int, products: int, seed: int,
                         block_rows: int) -> DataFrame:
    offsets = _line_offsets(spark, n_orders, seed, block_rows)
    exploded = offsets.select("order_id", "first_item",
                              F.explode(F.sequence(F.lit(1), F.col("n_lines"))).alias("_k"))
    oid, k = F.col("order_id"), F.col("_k")
    return exploded.select(
        (F.col("first_item") + k - F.lit(1)).alias("item_id"),
        "order_id",
        (F.lit(1) + draw(seed, "product", oid, k) % F.lit(products)).alias("product_id"),
        between(seed, "quantity", *QUANTITY, oid, k).cast("int").alias("quantity"),
        between(seed, "price_factor", *PRICE_FACTOR_BP, oid, k).alias("_factor_bp"))


def generate_order_lines(spark: SparkSession, orders: int = 120, products: int = 80,
                         seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """1 to 5 lines per order, numbered 1..N by order id, priced from the
    generated catalogue of ``products`` products."""
    bare = _lines_without_price(spark, orders, products, seed, block_rows)
    catalogue = generate_products(spark, products, seed).select(
        "product_id", (F.col("price") * F.lit(100)).cast("bigint").alias("_price_cents"))
    priced = bare.join(catalogue, "product_id")
    # Half-up rounding of cents x basis points to whole cents, in integers.
    cents = (F.col("_price_cents") * F.col("_factor_bp") + F.lit(5000)) / F.lit(10000)
    return priced.select(
        "item_id", "order_id", "product_id", "quantity",
        (F.floor(cents).cast(MONEY) / F.lit(100)).cast(MONEY).alias("unit_price"))


def generate_payments(lines: DataFrame, seed: int = 0, as_of: dt.date | None = None) -> DataFrame:
    """One payment per order for the full value of its generated ``lines``."""
    as_of = as_of or dt.date.today()
    totals = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_total"))
    oid = F.col("order_id")
    delay = between(seed, "payment_delay", *PAYMENT_DELAY_DAYS, oid).cast("int")
    return totals.select(
        oid.alias("payment_id"), "order_id",
        F.timestamp_add("DAY", delay, _order_date(seed, oid, as_of)).alias("payment_date"),
        pick(PAYMENT_METHODS, seed, "method", oid).alias("payment_method"),
        F.col("_total").cast(MONEY).alias("amount"))


def generate_shop(spark: SparkSession, customers: int = 75, products: int = 80,
                  orders: int = 120, seed: int = 0, as_of: dt.date | None = None,
                  block_rows: int = BLOCK_ROWS) -> dict[str, DataFrame]:
    """The five related tables, by table name, with the shop's schemas."""
    for name, n in [("customers", customers), ("products", products), ("orders", orders)]:
        if n < 1:
            raise ValueError(f"{name} must be at least 1, got {n}")
    as_of = as_of or dt.date.today()
    lines = generate_order_lines(spark, orders, products, seed, block_rows)
    tables = {
        "customers": generate_customers(spark, customers, seed),
        "products": generate_products(spark, products, seed),
        "order_headers": generate_orders(spark, orders, customers, seed, as_of),
        "order_lines": lines,
        "payments": generate_payments(lines, seed, as_of),
    }
    for name, df in tables.items():
        if df.schema.simpleString() != TABLES[name].simpleString():
            raise AssertionError(f"generated {name} has schema {df.schema.simpleString()}")
    return tables


def write_generated_shop(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                         **options) -> dict[str, str]:
    """Generates the shop and writes each table to ``out_dir/<table>.<fmt>``
    (``parquet`` or ``csv``); fails if a table is already there. Returns the
    written paths by table name.

    With Parquet, payments are summed from the written lines instead of
    generating the lines a second time."""
    from shoplens.sources.csv_files import TIMESTAMP_FORMAT

    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    tables = generate_shop(spark, **options)
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, f"{name}.{fmt}")
        if name == "payments" and fmt == "parquet":
            df = generate_payments(spark.read.parquet(paths["order_lines"]),
                                   options.get("seed", 0), options.get("as_of"))
        writer = df.write.mode("errorifexists")
        if fmt == "parquet":
            writer.parquet(path)
        else:
            writer.option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path)
        paths[name] = path
    return paths


# DuckDB statement of the generator: ``render_generated_sql`` fills in the
# sizes, seed, date and value lists, and the final SELECT names one table.
GENERATED_SHOP_SQL = """
CREATE OR REPLACE TEMP MACRO draw(f, k) AS
  ('0x' || substr(md5(concat_ws(':', '{seed}', f, CAST(k AS VARCHAR))), 1, 8))::BIGINT;
WITH customers AS (
  SELECT customer_id, first || ' ' || last AS name,
         lower(first) || '.' || lower(last) || CAST(customer_id AS VARCHAR) || '@example.com'
           AS email,
         '+1-' || CAST(200 + draw('phone_area', customer_id) % 800 AS VARCHAR)
           || '-' || CAST(200 + draw('phone_exchange', customer_id) % 800 AS VARCHAR)
           || '-' || CAST(1000 + draw('phone_line', customer_id) % 9000 AS VARCHAR) AS phone,
         {cities}[draw('city', customer_id) % {n_cities} + 1] AS city
  FROM (SELECT range AS customer_id,
               {first_names}[draw('first_name', range) % {n_first} + 1] AS first,
               {last_names}[draw('last_name', range) % {n_last} + 1] AS last
        FROM range(1, {customers} + 1))
), banded AS (
  SELECT range AS product_id, {bands}[draw('category', range) % {n_bands} + 1] AS band
  FROM range(1, {products} + 1)
), products AS (
  SELECT product_id,
         {adjectives}[draw('adjective', product_id) % {n_adjectives} + 1] || ' '
           || {nouns}[draw('noun', product_id) % {n_nouns} + 1] AS product_name,
         band.category AS category,
         CAST((band.low * 100 + draw('price', product_id) % ((band.high - band.low) * 100 + 1))
              / 100.0 AS DECIMAL(18,2)) AS price
  FROM banded
), order_headers AS (
  SELECT order_id, 1 + draw('customer', order_id) % {customers} AS customer_id,
         CAST(DATE '{as_of}' - CAST(1 + draw('days_back', order_id) % 365 AS INTEGER)
              AS TIMESTAMP)
           + to_seconds((8 + draw('hour', order_id) % 15) * 3600
                        + (draw('minute', order_id) % 60) * 60
                        + draw('second', order_id) % 60) AS order_date,
         CASE WHEN draw('status', order_id) % 90 < 5 THEN 'pending'
              WHEN draw('status', order_id) % 90 < 15 THEN 'processing'
              WHEN draw('status', order_id) % 90 < 45 THEN 'shipped'
              WHEN draw('status', order_id) % 90 < 85 THEN 'delivered'
              ELSE 'cancelled' END AS order_status
  FROM (SELECT range AS order_id FROM range(1, {orders} + 1))
), counted AS (
  SELECT order_id, 1 + draw('lines', order_id) % 5 AS n_lines
  FROM (SELECT range AS order_id FROM range(1, {orders} + 1))
), numbered AS (
  SELECT order_id, n_lines,
         1 + coalesce(sum(n_lines) OVER (ORDER BY order_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_item
  FROM counted
), bare AS (
  SELECT order_id, first_item + k - 1 AS item_id,
         1 + draw('product', order_id || ':' || k) % {products} AS product_id,
         CAST(1 + draw('quantity', order_id || ':' || k) % 5 AS INTEGER) AS quantity,
         8500 + draw('price_factor', order_id || ':' || k) % 3001 AS factor_bp
  FROM (SELECT *, unnest(range(1, n_lines + 1)) AS k FROM numbered)
), order_lines AS (
  SELECT b.item_id, b.order_id, b.product_id, b.quantity,
         CAST(((CAST(p.price * 100 AS BIGINT) * b.factor_bp + 5000) // 10000) / 100.0
              AS DECIMAL(18,2)) AS unit_price
  FROM bare b JOIN products p ON p.product_id = b.product_id
), payments AS (
  SELECT h.order_id AS payment_id, h.order_id,
         h.order_date + to_days(CAST(draw('payment_delay', h.order_id) % 8 AS INTEGER))
           AS payment_date,
         {methods}[draw('method', h.order_id) % {n_methods} + 1] AS payment_method,
         CAST(t.total AS DECIMAL(18,2)) AS amount
  FROM order_headers h
  JOIN (SELECT order_id, sum(quantity * unit_price) AS total FROM order_lines GROUP BY order_id) t
    ON t.order_id = h.order_id
)
SELECT * FROM {table}
"""


def render_generated_sql(table: str, customers: int = 75, products: int = 80,
                         orders: int = 120, seed: int = 0,
                         as_of: dt.date | None = None) -> str:
    """``GENERATED_SHOP_SQL`` for one table and one set of parameters."""
    def strings(values):
        return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"

    bands = "[" + ", ".join(f"{{'category': '{c}', 'low': {lo}, 'high': {hi}}}"
                            for c, lo, hi in PRICE_BANDS) + "]"
    return GENERATED_SHOP_SQL.format(
        table=table, customers=customers, products=products, orders=orders, seed=seed,
        as_of=(as_of or dt.date.today()).isoformat(),
        first_names=strings(FIRST_NAMES), n_first=len(FIRST_NAMES),
        last_names=strings(LAST_NAMES), n_last=len(LAST_NAMES),
        cities=strings(CITIES), n_cities=len(CITIES),
        adjectives=strings(PRODUCT_ADJECTIVES), n_adjectives=len(PRODUCT_ADJECTIVES),
        nouns=strings(PRODUCT_NOUNS), n_nouns=len(PRODUCT_NOUNS),
        methods=strings(PAYMENT_METHODS), n_methods=len(PAYMENT_METHODS),
        bands=bands, n_bands=len(PRICE_BANDS))
