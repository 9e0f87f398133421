"""The usual sequences in which customers buy from product categories.

A customer follows a sequence if they have orders that hold its categories in turn, each
dated later than the one before. Taking the earliest order that fits at each step finds
out. Sequences grow by a category at a time: only those whose parts are common enough
can be.

The dated purchases are sorted by customer and time once, and each round reads them in
batches. Customers that lie inside a batch are counted there. One that is cut by its edge
hands on, for each sequence, how far the batch takes a customer who comes in with so many
steps done; these maps are then chained. So no task holds the history of a customer, even
of one who places a large share of all orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text
from shoplens.operators.numbering import range_tagged
from shoplens.plans.common import shop
from shoplens.plans.fulfilment import order_customers, placed_orders

MIN_SUPPORT = 0.4

Sequence = tuple[int, ...]


def category_purchases(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(customer, at, categories): what each customer bought at each time of an order.
    Orders without a date or with several customers are left out."""
    named = products.select("product_id", clean_text("category").alias("category")).dropna().distinct()
    orders = placed_orders(headers).join(order_customers(headers), "order_id")
    held = lines.select("order_id", "product_id").distinct().join(named, "product_id") \
        .select("order_id", "category").distinct()
    return orders.join(held, "order_id").groupBy(F.col("customer_id").alias("customer"), F.col("placed_at").alias("at")) \
        .agg(F.collect_set("category").alias("categories"))


def _next_rows(categories: pa.Array, count: int) -> np.ndarray:
    """For each category and row, the first row from there on that holds it, or the
    number of rows."""
    n = len(categories)
    out = np.full((count, n + 2), n)
    rows = np.repeat(np.arange(n), categories.value_lengths().to_numpy())
    out[categories.flatten().to_numpy(), rows] = rows
    return np.minimum.accumulate(out[:, ::-1], axis=1)[:, ::-1]


def _steps(sequences: list[Sequence], after: np.ndarray, start: int, end: int) -> list[int]:
    """For each sequence and number of steps done, the steps done after the rows."""
    out = []
    for sequence in sequences:
        for done in range(len(sequence) + 1):
            row = start
            while done < len(sequence) and (row := after[sequence[done], row]) < end:
                row, done = row + 1, done + 1
            out.append(done)
    return out


def _count(sequences: list[Sequence], categories: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            customer = batch.column("customer").to_numpy()
            after = _next_rows(batch.column("categories"), categories)
            cuts = np.flatnonzero(np.diff(customer)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(customer))
            inside, end = {(): starts[1:-1]}, ends[1:-1]

            def reached(sequence: Sequence) -> np.ndarray:
                if sequence not in inside:
                    row = after[sequence[-1], reached(sequence[:-1])]
                    inside[sequence] = np.where(row < end, row + 1, len(customer) + 1)
                return inside[sequence]

            found = [int((reached(s) <= len(customer)).sum()) for s in sequences]
            edges = sorted({0, len(starts) - 1})
            yield pa.RecordBatch.from_arrays([
                pa.array([None, *customer[starts[edges]].tolist()], pa.int64()),
                pa.array([None, *batch.column("at").take(pa.array(starts[edges])).to_pylist()], pa.timestamp("us")),
                pa.array([found, *[_steps(sequences, after, starts[k], ends[k]) for k in edges]], pa.list_(pa.int64()))],
                ["customer", "at", "n"])

    return count


def _chain(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Follows a customer through the batches that hold a part of their orders."""
    def chain(parts: pd.DataFrame) -> pd.DataFrame:
        done = None
        for steps in parts.sort_values("at")["n"]:
            table = np.asarray(steps).reshape(-1, size + 1)
            done = table[np.arange(len(table)), 0 if done is None else done]
        return pd.DataFrame({"n": [(done == size).astype(int).tolist()]})

    return chain


def count_followers(purchases: DataFrame, sequences: list[Sequence], categories: int) -> list[int]:
    """How many customers follow each of the sequences, which have equal lengths.
    ``purchases`` are sorted by customer and time over all partitions."""
    found = purchases.select("customer", "at", "categories").mapInArrow(
        _count(sequences, categories), "customer long, at timestamp_ntz, n array<long>").checkpoint()
    cut = found.where("customer is not null").groupBy("customer").applyInPandas(_chain(len(sequences[0])), "n array<long>")
    totals = found.where("customer is null").select("n").unionByName(cut) \
        .select(F.posexplode("n").alias("sequence", "n")).groupBy("sequence").agg(F.sum("n").alias("n"))
    counts = {r.sequence: r.n for r in totals.collect()}
    return [counts.get(k, 0) for k in range(len(sequences))]


def common_sequences(purchases: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(sequence, steps, customers, support) of all sequences of two or more categories
    that at least ``min_support`` of the customers follow."""
    customers = purchases.select("customer").distinct().count()
    buyers = purchases.select("customer", F.explode("categories").alias("category")).distinct().groupBy("category").count()
    names = [r.category for r in buyers.where(F.col("count") / customers >= min_support).orderBy("category").collect()]
    rows, common = [], [(k,) for k in range(len(names))]
    if names:
        place = lambda c: (F.array_position(F.lit(names), c) - 1).cast("int")
        numbers = F.transform(F.array_intersect("categories", F.lit(names)), place)
        purchases = range_tagged(purchases.withColumn("categories", numbers), [F.col("customer"), F.col("at")])
    while common:
        known = set(common)
        longer = [(*s, k) for s in common for k in range(len(names)) if (*s[1:], k) in known]
        counts = count_followers(purchases, longer, len(names)) if longer else []
        kept = [(s, n) for s, n in zip(longer, counts) if n / customers >= min_support]
        rows += [(" > ".join(names[k] for k in s), len(s), n, n / customers) for s, n in kept]
        common = [s for s, _ in kept]
    return purchases.sparkSession.createDataFrame(rows, "sequence string, steps int, customers long, support double")


def category_purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of categories that at least 40 % of the customers follow."""
    t = shop(spark, tables_dir)
    return common_sequences(category_purchases(t.order_headers, t.order_lines, t.products))
