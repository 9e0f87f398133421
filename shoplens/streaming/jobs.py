"""Live shop reports on Structured Streaming.

Repeated rows are dropped with streaming deduplication, whose state (one
entry per key) lives in the checkpointed state store, spread over the
shuffle partitions; aggregates then see each payment, line or order row
once, however late a repeat arrives. No watermark is set: rows of any age
still count, at the price of keeping every key in state.

Each job takes a ``StreamSource`` and a state folder, processes what is
available, and returns the current result. Running it again with the same
state folder resumes from the committed progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import clean_text, day_of, line_value, total, zero_money
from shoplens.operators.sessions import gap_sessions
from shoplens.plans.customers import CUSTOMER_ORDER_SESSIONS_SQL, SESSION_GAP
from shoplens.schemas import ORDER_HEADERS, ORDER_LINES, PAYMENTS, STATUS_CHANGES, TOTAL
from shoplens.streaming.common import (StreamSource, change_log_writer, latest_rows,
                                       read_stream, run_until_caught_up, state_folder)

DAY_REVENUE = T.StructType([T.StructField("pay_day", T.DateType()),
                            T.StructField("revenue", TOTAL),
                            T.StructField("payments", T.LongType())])


def stream_revenue_by_day_from(spark: SparkSession, source: StreamSource,
                               state_dir: str | None = None) -> DataFrame:
    """Daily revenue from a payments stream, each payment_id counted once."""
    state = state_folder(spark, "revenue-by-day", state_dir)
    payments = read_stream(spark, source, PAYMENTS).dropDuplicates(["payment_id"])
    daily = payments.groupBy(day_of("payment_date").alias("pay_day")).agg(
        total(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("payments"))
    run_until_caught_up(daily.writeStream.outputMode("update")
                        .foreachBatch(change_log_writer(f"{state}/daily")), f"{state}/checkpoint")
    current = latest_rows(spark, f"{state}/daily", DAY_REVENUE, ["pay_day"])
    return current.select("pay_day", F.coalesce("revenue", zero_money()).alias("revenue"),
                          "payments")


def stream_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue from the payments read as a stream of files."""
    return stream_revenue_by_day_from(spark, StreamSource.table(tables_dir, "payments"))


STREAM_REVENUE_BY_DAY_SQL = """
SELECT CAST(payment_date AS DATE) AS pay_day,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT payment_id) AS BIGINT) AS payments
FROM (SELECT DISTINCT * FROM payments) p GROUP BY 1
"""


def stream_payment_dedup_from(spark: SparkSession, source: StreamSource,
                              state_dir: str | None = None) -> DataFrame:
    """Forwards each payment once to a Parquet sink; the file sink's commit
    log and the dedup state make the output exactly-once across restarts."""
    state = state_folder(spark, "payment-dedup", state_dir)
    payments = read_stream(spark, source, PAYMENTS).dropDuplicates(["payment_id"])
    run_until_caught_up(payments.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{state}/sink"), f"{state}/checkpoint")
    return spark.read.schema(PAYMENTS).parquet(f"{state}/sink")


def stream_payment_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment forwarded once from the payments read as a stream."""
    return stream_payment_dedup_from(spark, StreamSource.table(tables_dir, "payments"))


STREAM_PAYMENT_DEDUP_SQL = "SELECT DISTINCT * FROM payments"

STATUS_COUNT = T.StructType([T.StructField("status", T.StringType()),
                             T.StructField("n", T.LongType())])


def stream_order_status_counts_from(spark: SparkSession, source: StreamSource,
                                    state_dir: str | None = None) -> DataFrame:
    """Orders and distinct rows per cleaned status from an order stream.

    Two deduplications, on whole rows and on (status, order), each with its
    own state keyed by what it removes, feed two small per-status counts.
    """
    state = state_folder(spark, "status-counts", state_dir)
    rows = read_stream(spark, source, ORDER_HEADERS).dropDuplicates()
    with_status = rows.withColumn("status", clean_text("order_status"))
    row_counts = with_status.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    order_counts = (with_status.select("status", "order_id").dropDuplicates()
                    .groupBy("status").agg(F.count(F.lit(1)).alias("n")))
    for name, counts in (("rows", row_counts), ("orders", order_counts)):
        run_until_caught_up(counts.writeStream.outputMode("update")
                            .foreachBatch(change_log_writer(f"{state}/{name}")),
                            f"{state}/checkpoint-{name}")
    orders = latest_rows(spark, f"{state}/orders", STATUS_COUNT, ["status"]).alias("o")
    rows_now = latest_rows(spark, f"{state}/rows", STATUS_COUNT, ["status"]).alias("r")
    return orders.join(rows_now, F.col("o.status").eqNullSafe(F.col("r.status")), "inner") \
        .select(F.col("o.status").alias("status"), F.col("o.n").alias("orders"),
                F.col("r.n").alias("rows"))


def stream_order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per cleaned status from the order headers read as a stream."""
    return stream_order_status_counts_from(spark, StreamSource.table(tables_dir, "order_headers"))


STREAM_ORDER_STATUS_COUNTS_SQL = """
SELECT lower(trim(order_status)) AS status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM order_headers) h GROUP BY 1
"""

ORDER_TOTAL = T.StructType([T.StructField("order_id", T.LongType()),
                            T.StructField("amount", TOTAL),
                            T.StructField("line_count", T.LongType())])


def stream_order_totals_from(spark: SparkSession, source: StreamSource,
                             state_dir: str | None = None) -> DataFrame:
    """Each order's total kept current from a stream of order lines; a line
    counts once however late its repeat arrives."""
    state = state_folder(spark, "order-totals", state_dir)
    lines = read_stream(spark, source, ORDER_LINES).dropDuplicates(["item_id"])
    totals = lines.groupBy("order_id").agg(total(F.sum(line_value())).alias("amount"),
                                           F.count(F.lit(1)).alias("line_count"))
    run_until_caught_up(totals.writeStream.outputMode("update")
                        .foreachBatch(change_log_writer(f"{state}/totals")), f"{state}/checkpoint")
    return latest_rows(spark, f"{state}/totals", ORDER_TOTAL, ["order_id"])


def stream_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals kept current from the order lines read as a stream."""
    return stream_order_totals_from(spark, StreamSource.table(tables_dir, "order_lines"))


STREAM_ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS amount,
       CAST(count(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT * FROM order_lines) l GROUP BY order_id
"""

MATCH_SCHEMA = T.StructType([T.StructField("payment_id", T.LongType()),
                             T.StructField("order_id", T.LongType()),
                             T.StructField("lag_hours", T.DoubleType())])
VERSIONS = T.StructType([T.StructField("order_id", T.LongType()),
                         T.StructField("versions", T.LongType())])


def stream_order_payment_match_from(spark: SparkSession, orders: StreamSource,
                                    payments: StreamSource,
                                    state_dir: str | None = None) -> DataFrame:
    """Payments matched to their order when paid within seven days of it.

    A stream-stream inner join on order_id with the time range as join
    condition; both sides keep their rows in state, so an order or payment
    arriving late still finds its partner. Orders whose header rows
    disagree are left out of the result, using a per-order count of
    distinct header rows kept by a second stream.
    """
    state = state_folder(spark, "payment-match", state_dir)
    headers = read_stream(spark, orders, ORDER_HEADERS).dropDuplicates()
    pays = read_stream(spark, payments, PAYMENTS).dropDuplicates(["payment_id"])
    o = headers.where(F.col("order_date").isNotNull()).select(
        F.col("order_id").alias("o_order_id"), "order_date")
    p = pays.select("payment_id", "order_id", "payment_date")
    matched = p.join(o, (F.col("order_id") == F.col("o_order_id"))
                     & (F.col("payment_date") >= F.col("order_date"))
                     & (F.col("payment_date") <= F.col("order_date") + F.expr("INTERVAL 7 DAYS")),
                     "inner")
    hours = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("payment_date")) / F.lit(3.6e9)
    out = matched.select("payment_id", "order_id", hours.alias("lag_hours"))
    run_until_caught_up(out.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{state}/matches"), f"{state}/checkpoint-matches")
    versions = headers.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    run_until_caught_up(versions.writeStream.outputMode("update")
                        .foreachBatch(change_log_writer(f"{state}/versions")),
                        f"{state}/checkpoint-versions")
    conflicting = latest_rows(spark, f"{state}/versions", VERSIONS, ["order_id"]) \
        .where(F.col("versions") > 1)
    found = spark.read.schema(MATCH_SCHEMA).parquet(f"{state}/matches")
    return found.join(conflicting, "order_id", "left_anti").select("payment_id", "order_id",
                                                                   "lag_hours")


def stream_order_payment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments matched to orders paid within seven days, from two streams."""
    return stream_order_payment_match_from(
        spark, StreamSource.table(tables_dir, "order_headers"),
        StreamSource.table(tables_dir, "payments"))


STREAM_ORDER_PAYMENT_MATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers),
o AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY 1 HAVING count(*) = 1)),
p AS (SELECT DISTINCT * FROM payments)
SELECT p.payment_id, p.order_id,
       (epoch_us(p.payment_date) - epoch_us(o.order_date)) / 3600000000.0 AS lag_hours
FROM p JOIN o ON p.order_id = o.order_id
WHERE o.order_date IS NOT NULL AND p.payment_date >= o.order_date
  AND p.payment_date <= o.order_date + INTERVAL 7 DAY
"""

FIRST_TIME = T.StructType([T.StructField("order_id", T.LongType()),
                           T.StructField("first_date", T.TimestampNTZType())])


def stream_orders_per_hour_from(spark: SparkSession, source: StreamSource,
                                state_dir: str | None = None) -> DataFrame:
    """Orders per clock hour of their earliest order time.

    The stream keeps each order's earliest time (a late row can move an
    order to an earlier hour); the hourly counts are taken over the current
    per-order times, so a late row is counted in its own hour.
    """
    state = state_folder(spark, "orders-per-hour", state_dir)
    headers = read_stream(spark, source, ORDER_HEADERS).where(F.col("order_date").isNotNull())
    first = headers.groupBy("order_id").agg(F.min("order_date").alias("first_date"))
    run_until_caught_up(first.writeStream.outputMode("update")
                        .foreachBatch(change_log_writer(f"{state}/first")), f"{state}/checkpoint")
    current = latest_rows(spark, f"{state}/first", FIRST_TIME, ["order_id"])
    return current.groupBy(F.window("first_date", "1 hour").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("orders"))


def stream_orders_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per clock hour from the order headers read as a stream."""
    return stream_orders_per_hour_from(spark, StreamSource.table(tables_dir, "order_headers"))


STREAM_ORDERS_PER_HOUR_SQL = """
SELECT date_trunc('hour', first_date) AS window_start, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT order_id, min(order_date) AS first_date FROM order_headers
      WHERE order_date IS NOT NULL GROUP BY order_id) f
GROUP BY 1
"""


FIRST_ORDER = T.StructType([T.StructField("order_id", T.LongType()),
                            T.StructField("customer_id", T.LongType()),
                            T.StructField("order_date", T.TimestampNTZType())])


def stream_customer_order_sessions_from(spark: SparkSession, source: StreamSource,
                                        state_dir: str | None = None) -> DataFrame:
    """Customer order sessions (gaps of more than 30 minutes split them)
    kept current from an order stream.

    The stream keeps each order's earliest time and that row's customer, so
    a late or re-sent row can move an order but never counts it twice. The
    sessions are then cut over the current per-order rows with the same
    range-partitioned operator as the batch report, so a customer with a
    great many orders is spread over many tasks and the result equals the
    batch report's whatever the batching.
    """
    state = state_folder(spark, "order-sessions", state_dir)
    headers = read_stream(spark, source, ORDER_HEADERS).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = headers.groupBy("order_id").agg(
        F.min(F.struct("order_date", "customer_id")).alias("f")).select(
        "order_id", F.col("f.customer_id").alias("customer_id"),
        F.col("f.order_date").alias("order_date"))
    run_until_caught_up(first.writeStream.outputMode("update")
                        .foreachBatch(change_log_writer(f"{state}/first")), f"{state}/checkpoint")
    current = latest_rows(spark, f"{state}/first", FIRST_ORDER, ["order_id"])
    sessions = gap_sessions(current, "customer_id", "order_date", "order_id", SESSION_GAP)
    return sessions.select("customer_id", "session_start", "session_end",
                           F.col("events").alias("orders"))


def stream_customer_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer order sessions from the order headers read as a stream."""
    return stream_customer_order_sessions_from(
        spark, StreamSource.table(tables_dir, "order_headers"))


# The batch report's statement: a stream must give the same sessions.
STREAM_CUSTOMER_ORDER_SESSIONS_SQL = CUSTOMER_ORDER_SESSIONS_SQL


CURRENT_STATUS = T.StructType([T.StructField("order_id", T.LongType()),
                               T.StructField("order_status", T.StringType()),
                               T.StructField("since", T.TimestampNTZType()),
                               T.StructField("changes", T.LongType())])


def stream_current_order_status_from(spark: SparkSession, source: StreamSource,
                                     state_dir: str | None = None) -> DataFrame:
    """Each order's latest status by time of change, then change id, from a stream
    of status changes; a late row with an older time replaces nothing."""
    state = state_folder(spark, "current-status", state_dir)
    changes = read_stream(spark, source, STATUS_CHANGES) \
        .where("order_status is not null and changed_at is not null").dropDuplicates(["change_id"])
    latest = changes.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "change_id", clean_text("order_status").alias("status"))).alias("last"),
        F.count(F.lit(1)).alias("changes"))
    current = latest.select("order_id", F.col("last.status").alias("order_status"),
                            F.col("last.changed_at").alias("since"), "changes")
    run_until_caught_up(current.writeStream.outputMode("update")
                        .foreachBatch(change_log_writer(f"{state}/current")), f"{state}/checkpoint")
    return latest_rows(spark, f"{state}/current", CURRENT_STATUS, ["order_id"])


def stream_current_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's current status from the status changes read as a stream."""
    return stream_current_order_status_from(spark, StreamSource.table(tables_dir, "status_changes"))


STREAM_CURRENT_ORDER_STATUS_SQL = """
SELECT order_id, arg_max(lower(trim(order_status)), (changed_at, change_id)) AS order_status,
       max(changed_at) AS since, count(DISTINCT change_id) AS changes
FROM status_changes WHERE order_status IS NOT NULL AND changed_at IS NOT NULL GROUP BY 1
"""
