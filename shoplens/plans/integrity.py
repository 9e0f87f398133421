"""Integrity checks: keys, foreign keys, the payment rule, bad lines, price
bands, contact details and reference-value spellings.

Every check returns the violating rows; none stops at the first problem.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text, line_value, method_key, total
from shoplens.operators import orders as ops
from shoplens.operators.numbering import dense_item_numbering as number_lines
from shoplens.operators.settle import SETTLED_TABLES_SQL, distinct_rows
from shoplens.plans.common import shop
from shoplens.schemas import (CATEGORIES, FOREIGN_KEYS, KEYS, ORDER_STATUSES,
                              PAYMENT_METHODS, PRICE_BANDS, TABLES)
from shoplens.session import fresh_folder


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more stored rows, or null: ``row_count`` stored
    rows and ``distinct_rows`` different rows among them.

    Rows are first counted per (key, whole row), which collapses copies
    map-side; the second level then sees one row per distinct row.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("row_count"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where((F.col("row_count") >= 2) | F.col(key).isNull()) \
        .select(F.col(key).cast("bigint").alias("key_value"), "row_count", "distinct_rows")


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null first-column keys of the five tables."""
    t = shop(spark, tables_dir)
    parts = [key_violations(t.raw(name), KEYS[name])
             .select(F.lit(name).alias("table_name"), "*") for name in TABLES]
    return reduce(DataFrame.unionByName, parts)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key} AS key_value, CAST(sum(n) AS BIGINT) AS row_count,
           CAST(count(*) AS BIGINT) AS distinct_rows
    FROM (SELECT {key}, count(*) AS n FROM {name} GROUP BY ALL) r
    GROUP BY {key} HAVING sum(n) >= 2 OR {key} IS NULL"""
    .replace("GROUP BY ALL", "GROUP BY " + ", ".join(f.name for f in TABLES[name].fields))
    .replace(f"SELECT {key}, count(*)",
             "SELECT " + ", ".join(f.name for f in TABLES[name].fields) + ", count(*)")
    for name, key in KEYS.items())


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key, for the
    four declared foreign keys."""
    t = shop(spark, tables_dir)
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        child_key = KEYS[child]
        refs = (t.raw(child).where(F.col(column).isNotNull())
                .select(F.col(child_key).alias("row_key"), F.col(column).alias("missing_key"))
                .distinct())
        parents = t.raw(parent).select(F.col(parent_key).alias("missing_key"))
        orphans = refs.join(parents, "missing_key", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(column).alias("column_name"),
                                    "row_key", "missing_key"))
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{child}' AS table_name, '{column}' AS column_name,
           {KEYS[child]} AS row_key, {column} AS missing_key
    FROM {child} WHERE {column} IS NOT NULL
      AND {column} NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)"""
    for child, column, parent, parent_key in FOREIGN_KEYS)


def payment_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders breaking the payment rule (one payment, equal to the line
    total, 0 to 7 days after the order), one row per order and reason, plus
    payments of orders that do not exist.

    Headers, lines and payments are stacked and summed up per order at once, so
    no two tables are joined. An order counts if it has one distinct header.
    """
    t = shop(spark, tables_dir)
    known = F.col("order_id").isNotNull()
    one = F.lit(1).cast("bigint")
    headers = distinct_rows(t.order_headers).select("order_id", "order_date", one.alias("header"))
    due = t.distinct_lines().where(known).select("order_id", total(line_value()).alias("due"))
    paid = t.distinct_payments().where(known).select(
        "order_id", "payment_date", F.col("amount").alias("paid"), one.alias("payment"))
    stacked = (headers.unionByName(due, allowMissingColumns=True)
               .unionByName(paid, allowMissingColumns=True))
    checked = stacked.groupBy("order_id").agg(
        F.count("header").alias("headers"), F.max("order_date").alias("order_date"),
        F.coalesce(F.sum("due"), F.lit(0)).alias("due"),
        F.count("payment").alias("payments"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"),
        F.min("payment_date").alias("first_paid"), F.max("payment_date").alias("last_paid"))
    settled, has_payment = F.col("headers") == 1, F.col("payments") > 0
    bad_date = has_payment & (
        F.col("order_date").isNull()
        | (F.col("first_paid") < F.col("order_date"))
        | (F.col("last_paid") > F.col("order_date") + F.expr("INTERVAL 7 DAYS")))
    reasons = F.array(
        F.when(settled & ~has_payment, F.lit("no_payment")),
        F.when(settled & (F.col("payments") > 1), F.lit("many_payments")),
        F.when(settled & (F.col("paid") != F.col("due")), F.lit("amount")),
        F.when(settled & bad_date, F.lit("date")),
        F.when((F.col("headers") == 0) & has_payment, F.lit("unknown_order")))
    return (checked.select("order_id", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


PAYMENT_MISMATCHES_SQL = SETTLED_TABLES_SQL + """
, due AS (SELECT order_id, sum(quantity * unit_price) AS due FROM dist_lines GROUP BY order_id),
pay AS (SELECT order_id, count(*) AS n, coalesce(sum(amount), 0) AS paid,
               min(payment_date) AS first_paid, max(payment_date) AS last_paid
        FROM dist_payments GROUP BY order_id),
c AS (
  SELECT o.order_id, o.order_date, coalesce(d.due, 0) AS due, coalesce(p.n, 0) AS n,
         coalesce(p.paid, 0) AS paid, p.first_paid, p.last_paid
  FROM settled_orders o LEFT JOIN due d ON d.order_id = o.order_id
  LEFT JOIN pay p ON p.order_id = o.order_id)
SELECT order_id, 'no_payment' AS reason FROM c WHERE n = 0
UNION ALL SELECT order_id, 'many_payments' FROM c WHERE n > 1
UNION ALL SELECT order_id, 'amount' FROM c WHERE paid <> due
UNION ALL SELECT order_id, 'date' FROM c
  WHERE n > 0 AND (order_date IS NULL OR first_paid < order_date
                   OR last_paid > order_date + INTERVAL 7 DAY)
UNION ALL SELECT DISTINCT order_id, 'unknown_order' FROM dist_payments p
  WHERE order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = p.order_id)
"""


def classify_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with ``reason``: the first problem found, or null for
    a clean line. Order and product existence are semi-join flags computed
    against the key columns only."""
    order_ids = headers.select(F.col("order_id").alias("_oid")).distinct()
    product_ids = products.select(F.col("product_id").alias("_pid")).distinct()
    flagged = (lines.join(order_ids, lines.order_id == order_ids._oid, "left")
               .join(product_ids, lines.product_id == product_ids._pid, "left"))
    reason = (F.when(F.col("_oid").isNull(), "unknown_order")
              .when(F.col("_pid").isNull(), "unknown_product")
              .when(F.col("quantity").isNull(), "null_quantity")
              .when(F.col("quantity") <= 0, "non_positive_quantity")
              .when(F.col("unit_price").isNull(), "null_price")
              .when(F.col("unit_price") <= 0, "zero_price"))
    return flagged.select(*lines.columns, reason.alias("reason"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Splits distinct lines into a clean table and a quarantine table (with
    the reason) in one pass, and returns the quarantined lines.

    Both tables are written by a single job partitioned by ``status`` under
    ``out_dir`` (a fresh folder under the work root by default): the clean
    lines in ``status=clean`` and the quarantined ones in
    ``status=quarantine``.
    """
    t = shop(spark, tables_dir)
    target = out_dir or fresh_folder(spark, "line-quarantine")
    classified = classify_lines(t.distinct_lines(), t.order_headers, t.products)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    classified.withColumn("status", status).write.mode("overwrite") \
        .partitionBy("status").parquet(target)
    schema = f"{classified.schema.simpleString()[7:-1].replace(':', ' ')}, status string"
    quarantined = spark.read.schema(schema).parquet(target).where("status = 'quarantine'")
    return quarantined.select("item_id", "order_id", "product_id", "reason")


QUARANTINE_BAD_LINES_SQL = SETTLED_TABLES_SQL + """
SELECT item_id, order_id, product_id, reason FROM (
  SELECT l.*, CASE
    WHEN l.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
    WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    WHEN l.quantity IS NULL THEN 'null_quantity'
    WHEN l.quantity <= 0 THEN 'non_positive_quantity'
    WHEN l.unit_price IS NULL THEN 'null_price'
    WHEN l.unit_price <= 0 THEN 'zero_price' END AS reason
  FROM dist_lines l) x
WHERE reason IS NOT NULL
"""


def _band_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(c.lower(), lo, hi) for c, lo, hi in PRICE_BANDS],
        "band_category string, low int, high int")


def category_price_band_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products whose list price is missing, not positive, of an
    unknown category or outside its category's band."""
    t = shop(spark, tables_dir)
    products = t.distinct_products()
    # Eight bands: a fixed-size lookup, broadcast by construction.
    bands = F.broadcast(_band_table(spark))
    joined = products.join(bands, clean_text("category") == F.col("band_category"), "left")
    price = F.col("price")
    reason = (F.when(price.isNull(), "null_price")
              .when(price <= 0, "non_positive")
              .when(F.col("band_category").isNull(), "unknown_category")
              .when((price < F.col("low")) | (price > F.col("high")), "out_of_band"))
    return (joined.select("product_id", "category", "price", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


CATEGORY_PRICE_BAND_VIOLATIONS_SQL = SETTLED_TABLES_SQL + """
, bands(cat, low, high) AS (VALUES ('electronics', 30, 500), ('home', 10, 300),
  ('clothing', 10, 200), ('sports', 5, 250), ('toys', 5, 80), ('books', 5, 40),
  ('beauty', 5, 120), ('grocery', 1, 50))
SELECT * FROM (
  SELECT p.product_id, p.category, p.price,
         CASE WHEN p.price IS NULL THEN 'null_price'
              WHEN p.price <= 0 THEN 'non_positive'
              WHEN b.cat IS NULL THEN 'unknown_category'
              WHEN p.price < b.low OR p.price > b.high THEN 'out_of_band' END AS reason
  FROM dist_products p LEFT JOIN bands b ON lower(trim(p.category)) = b.cat) x
WHERE reason IS NOT NULL
"""


def price_deviation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines charged outside 85-115% of the catalogue price (half a cent of
    slack for rounding)."""
    t = shop(spark, tables_dir)
    catalogue = t.products.select("product_id", "price").distinct()
    joined = t.distinct_lines().join(catalogue, "product_id", "inner")
    unit, price = F.col("unit_price"), F.col("price")
    low = price * F.lit(0.85).cast("decimal(4,2)") - F.lit(0.005).cast("decimal(4,3)")
    high = price * F.lit(1.15).cast("decimal(4,2)") + F.lit(0.005).cast("decimal(4,3)")
    flagged = joined.where(unit.isNotNull() & price.isNotNull() & ((unit < low) | (unit > high)))
    ratio = F.when(price == 0, F.lit(None)).otherwise(unit.cast("double") / price.cast("double"))
    return flagged.select("item_id", "product_id", "unit_price", "price", ratio.alias("ratio"))


PRICE_DEVIATION_LINES_SQL = SETTLED_TABLES_SQL + """
SELECT l.item_id, l.product_id, l.unit_price, p.price,
       CASE WHEN p.price = 0 THEN NULL ELSE CAST(l.unit_price AS DOUBLE) / CAST(p.price AS DOUBLE) END
         AS ratio
FROM dist_lines l JOIN (SELECT DISTINCT product_id, price FROM products) p
  ON l.product_id = p.product_id
WHERE l.unit_price IS NOT NULL AND p.price IS NOT NULL
  AND (l.unit_price < 0.85 * p.price - 0.005 OR l.unit_price > 1.15 * p.price + 0.005)
"""

# A usable address: one '@', no white space, something before it and a dot
# with text on both sides after it.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def email_is_valid(c: Column) -> Column:
    return F.trim(c).rlike(EMAIL_PATTERN)


def phone_is_valid(c: Column) -> Column:
    """Ten digits once a leading 1 (of 11 digits) or 001 (of 13) is dropped."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    n = F.length(digits)
    return ((n == 10) | ((n == 11) & digits.startswith("1"))
            | ((n == 13) & digits.startswith("001")))


def invalid_customer_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows whose e-mail or phone is missing or malformed, one row
    per (customer, issue, raw value)."""
    rows = shop(spark, tables_dir).customers
    email, phone = F.col("email"), F.col("phone")
    issues = F.array(
        F.when(email.isNull(), F.struct(F.lit("email_missing").alias("issue"),
                                         email.alias("value"))),
        F.when(email.isNotNull() & ~email_is_valid(email),
               F.struct(F.lit("email_malformed").alias("issue"), email.alias("value"))),
        F.when(phone.isNull(), F.struct(F.lit("phone_missing").alias("issue"),
                                         phone.alias("value"))),
        F.when(phone.isNotNull() & ~phone_is_valid(phone),
               F.struct(F.lit("phone_malformed").alias("issue"), phone.alias("value"))))
    found = rows.select("customer_id", F.explode(issues).alias("i")).where(F.col("i").isNotNull())
    return found.select("customer_id", F.col("i.issue").alias("issue"),
                        F.col("i.value").alias("value")).distinct()


INVALID_CUSTOMER_CONTACTS_SQL = """
WITH c AS (
  SELECT customer_id, email, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM customers)
SELECT DISTINCT customer_id, 'email_missing' AS issue, email AS value FROM c WHERE email IS NULL
UNION SELECT customer_id, 'email_malformed', email FROM c
  WHERE email IS NOT NULL AND NOT regexp_matches(trim(email), '""" + EMAIL_PATTERN + """')
UNION SELECT customer_id, 'phone_missing', phone FROM c WHERE phone IS NULL
UNION SELECT customer_id, 'phone_malformed', phone FROM c
  WHERE phone IS NOT NULL AND NOT (length(digits) = 10
        OR (length(digits) = 11 AND starts_with(digits, '1'))
        OR (length(digits) = 13 AND starts_with(digits, '001')))
"""


def reference_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling of status, payment method, category and city with
    its cleaned value, whether that is a listed value, and its row count."""
    t = shop(spark, tables_dir)
    audited = [
        ("order_status", t.order_headers, clean_text, [s for s in ORDER_STATUSES]),
        ("payment_method", t.payments, method_key, [m for m in PAYMENT_METHODS]),
        ("category", t.products, clean_text, [c.lower() for c in CATEGORIES]),
        ("city", t.customers, clean_text, None),
    ]
    parts = []
    for column, df, cleaner, listed in audited:
        counts = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        clean = cleaner(F.col("raw"))
        known = (F.lit(None).cast("boolean") if listed is None
                 else F.coalesce(clean.isin(listed), F.lit(False)))
        parts.append(counts.select(F.lit(column).alias("column_name"), "raw",
                                   clean.alias("clean"), known.alias("known"), "rows"))
    return reduce(DataFrame.unionByName, parts)


REFERENCE_VALUE_AUDIT_SQL = """
SELECT 'order_status' AS column_name, order_status AS raw, lower(trim(order_status)) AS clean,
       coalesce(lower(trim(order_status)) IN ('pending','processing','shipped','delivered',
                                             'cancelled'), false) AS known,
       CAST(count(*) AS BIGINT) AS rows
FROM order_headers GROUP BY order_status
UNION ALL
SELECT 'payment_method', payment_method, replace(lower(trim(payment_method)), ' ', '_'),
       coalesce(replace(lower(trim(payment_method)), ' ', '_') IN ('credit_card','paypal',
                'bank_transfer','gift_card'), false), count(*)
FROM payments GROUP BY payment_method
UNION ALL
SELECT 'category', category, lower(trim(category)),
       coalesce(lower(trim(category)) IN ('electronics','home','clothing','sports','toys',
                'books','beauty','grocery'), false), count(*)
FROM products GROUP BY category
UNION ALL
SELECT 'city', city, lower(trim(city)), CAST(NULL AS BOOLEAN), count(*)
FROM customers GROUP BY city
"""


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids with no order line at all, with their cleaned status (the
    smallest one when the id carries several)."""
    t = shop(spark, tables_dir)
    per_order = t.order_headers.groupBy("order_id").agg(
        F.min(clean_text("order_status")).alias("order_status"))
    return per_order.join(t.order_lines.select("order_id"), "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, min(lower(trim(order_status))) AS order_status FROM order_headers
WHERE order_id NOT IN (SELECT order_id FROM order_lines)
GROUP BY order_id
"""


def dense_item_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct lines numbered 1..N by order then item, and 1.. within
    each order."""
    return number_lines(shop(spark, tables_dir).distinct_lines())


DENSE_ITEM_NUMBERING_SQL = SETTLED_TABLES_SQL + """
SELECT item_id, order_id, row_number() OVER (ORDER BY order_id, item_id) AS seq,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY item_id) AS INTEGER) AS position
FROM dist_lines
"""
