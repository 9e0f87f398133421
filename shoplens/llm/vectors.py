"""Near-duplicate vectors: an epsilon grid order join on cosine.

Vectors of length 1 whose cosine is at least c are at most sqrt(2 - 2c) apart.
They are projected on the directions in which they vary most, put into grid cells
of that width, and sorted by cell, leading direction first. The sorted sequence is
cut into blocks. Two blocks are joined only if their boxes are within reach, and
halved again and again while joining, so that distant parts are never compared.

Equal vectors are one row with a count before that. A joined pair of blocks hands
on one row per linked vector: its number of links, and the smallest vector it
reaches there. So a dense cluster doesn't become rows for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.components import link_components
from shoplens.session import ensure_checkpoint_dir

MIN_COSINE = 0.98
#: Directions that the grid covers.
GRID = 6
BLOCK_ROWS = 1024
#: Parts of this many vectors are compared without halving them again.
LEAF_ROWS = 128


def packed(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector): components as bytes, null where the vector links
    with nothing because it or its label is null, it is zero, or a component is
    null or not finite."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector, label in zip(batch.column("embedding"), batch.column("label"), strict=True):
                own = vector.values if vector.is_valid and label.is_valid else None
                own = None if own is None or own.null_count or not len(own) else own.to_numpy() + 0.0
                out.append(own.astype("<f8").tobytes() if own is not None and own.any() and np.isfinite(own).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary())],
                                             ["vec_id", "label", "vector"])

    return vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding") \
        .mapInArrow(pack, "vec_id long, label string, vector binary")


def _unit(rows: list[bytes], size: int) -> np.ndarray:
    """The vectors at length 1, filled up with zeros to ``size`` components."""
    out = np.zeros((len(rows), size))
    for k, row in enumerate(rows):
        own = np.frombuffer(row, "<f8")
        own = own / np.abs(own).max()
        out[k, :len(own)] = own / np.linalg.norm(own)
    return out


def leading_directions(vectors: DataFrame) -> np.ndarray:
    """Orthogonal directions, a column each, in which unit vectors vary most.
    Each task sums products of components; only those sums are shuffled."""
    size = (vectors.agg(F.max(F.length("vector"))).first()[0] or 8) // 8

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            unit = np.pad(_unit(batch.column("vector").to_pylist(), size), ((0, 0), (0, 1)), constant_values=1.0)
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    total = np.zeros((size + 1) ** 2)
    for r in vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        total[r[0]] = r[1]
    total = total.reshape(size + 1, size + 1)
    mean = total[:-1, -1] / max(1, total[-1, -1])
    return np.linalg.eigh(total[:-1, :-1] / max(1, total[-1, -1]) - np.outer(mean, mean))[1][:, ::-1][:, :GRID]


def ordered_blocks(distinct: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """Rows of up to ``BLOCK_ROWS`` neighbours in grid order, with the box
    around them. ``distinct`` has (label, vector, vec_id, copies)."""
    grid = directions.shape[1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _unit(batch.column("vector").to_pylist(), len(directions)) @ directions
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(np.floor(at / reach).astype(np.int64)), pa.list_(pa.int64())),
                 pa.array(list(at), pa.list_(pa.float64()))], [*batch.schema.names, "cell", "place"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("kind").to_pylist()
            starts = [k for k in range(len(labels)) if k == 0 or labels[k] != labels[k - 1]]
            for a, b in zip(starts, [*starts[1:], len(labels)], strict=True):
                for i in range(a, b, BLOCK_ROWS):
                    part = batch.slice(i, min(BLOCK_ROWS, b - i))
                    at = np.array(part.column("place").to_pylist())
                    yield pa.RecordBatch.from_pydict({
                        "kind": [labels[a]], "low": [at.min(0)], "high": [at.max(0)],
                        "ids": [part.column("vec_id").to_pylist()], "copies": [part.column("copies").to_pylist()],
                        "places": [at.tobytes()], "vectors": [b"".join(part.column("vector").to_pylist())]})

    placed = distinct.mapInArrow(place, distinct.schema.simpleString()[7:-1].replace(":", " ")
                                 + ", cell array<bigint>, place array<double>") \
        .withColumn("kind", F.concat_ws(":", F.length("vector"), "label"))
    order = ["kind", *[F.get("cell", F.lit(k)) for k in range(grid)], "vec_id"]
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "kind string, low array<double>, high array<double>, ids array<bigint>, copies array<bigint>, "
        "places binary, vectors binary")
    return blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint(eager=True)


def near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """(left, right): pairs of blocks, each with itself too, whose boxes are
    within ``reach``. They meet by cell of the leading direction."""
    boxes = blocks.select("block", "kind", "low", "high")
    cells = F.sequence(F.floor(F.get("low", F.lit(0)) / reach), F.floor(F.get("high", F.lit(0)) / reach))
    wide = F.sequence(F.floor(F.get("low", F.lit(0)) / reach) - 1, F.floor(F.get("high", F.lit(0)) / reach) + 1)
    a = boxes.select("kind", F.explode(cells).alias("cell"), F.struct("block", "low", "high").alias("a"))
    b = boxes.select("kind", F.explode(wide).alias("cell"), F.struct("block", "low", "high").alias("b"))
    gaps = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return a.join(b, ["kind", "cell"]).where((F.col("a.block") <= F.col("b.block")) & (apart <= reach * reach)) \
        .select(F.col("a.block").alias("left"), F.col("b.block").alias("right")).distinct()


def _close(a: np.ndarray, b: np.ndarray, at: np.ndarray, bt: np.ndarray, least: float, reach: float,
           i: int = 0, j: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with a cosine of at least ``least``; distant halves are skipped."""
    gap = np.maximum(0, np.maximum(at.min(0) - bt.max(0), bt.min(0) - at.max(0)))
    if gap @ gap > reach * reach:
        return
    if max(len(a), len(b)) <= LEAF_ROWS:
        x, y = np.nonzero((a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)) >= least)
        yield x + i, y + j
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from _close(a[:half], b, at[:half], bt, least, reach, i, j)
        yield from _close(a[half:], b, at[half:], bt, least, reach, i + half, j)
    else:
        half = len(b) // 2
        yield from _close(a, b[:half], at, bt[:half], least, reach, i, j)
        yield from _close(a, b[half:], at, bt[half:], least, reach, i, j + half)


def _smallest_reached(n: int, x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of n vectors the smallest id it reaches over the links x - y."""
    out, before = ids.copy(), None
    while before is None or (out != before).any():
        before = out.copy()
        np.minimum.at(out, x, before[y])
        np.minimum.at(out, y, out[x])
    return out


def block_links(pairs: DataFrame, least: float, reach: float) -> DataFrame:
    """(src, dst, links) for each linked vector of each pair of blocks: the
    smallest vector it reaches within the pair, and how many it links to."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                sides = []
                for side in (r["a"], r["b"]):
                    n = len(side["ids"])
                    sides.append((np.frombuffer(side["vectors"], "<f8").reshape(n, -1),
                                  np.frombuffer(side["places"], "<f8").reshape(n, -1)))
                (a, at), (b, bt) = sides
                found = [*_close(a, b, at, bt, least, reach)] or [(np.zeros(0, int),) * 2]
                x, y = (np.concatenate(p) for p in zip(*found, strict=True))
                own, other = r["a"], r["b"]
                if r["left"] == r["right"]:
                    x, y = x[x != y], y[x != y]
                    ids, copies = np.array(own["ids"]), np.array(own["copies"])
                    links = np.bincount(x, copies[y], len(ids))
                else:
                    y = y + len(a)
                    ids, copies = np.array(own["ids"] + other["ids"]), np.array(own["copies"] + other["copies"])
                    links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked], pa.int64()), pa.array(_smallest_reached(len(ids), x, y, ids)[linked], pa.int64()),
                     pa.array(links[linked].astype(np.int64), pa.int64())], ["src", "dst", "links"])

    return pairs.mapInArrow(join, "src long, dst long, links long")


def near_duplicate_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``
    (vec_id, embedding, label). Vectors link if their labels are equal and their
    cosine is at least ``least``; a component is named by its smallest id, whose
    row is ``kept``. Vectors of different length never link. Rows that share an id count
    as one node: their components are one, also across labels, and their links add up."""
    ensure_checkpoint_dir(vectors.sparkSession)
    reach = float(np.sqrt(2 - 2 * least)) * (1 + 1e-9) + 1e-9
    rows = packed(vectors).checkpoint(eager=True)
    distinct = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).where("vec_id is not null")
    distinct = distinct.checkpoint(eager=True)
    blocks = ordered_blocks(distinct, leading_directions(distinct), reach)
    content = F.struct("ids", "copies", "places", "vectors")
    pairs = near_blocks(blocks, reach).join(blocks.select(F.col("block").alias("left"), content.alias("a")), "left") \
        .join(blocks.select(F.col("block").alias("right"), content.alias("b")), "right")
    found = block_links(pairs.repartition("left", "right"), least, reach).checkpoint(eager=True)
    degrees = found.groupBy(F.col("src").alias("vec_id")).agg(F.sum("links").alias("links"))
    groups = link_components(found).select(F.col("id").alias("vec_id"), "component")
    known = distinct.join(degrees, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "vector", F.coalesce("component", "vec_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
