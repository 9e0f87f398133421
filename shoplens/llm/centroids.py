"""K-means over whole-number vectors that leaves most vectors alone.

For each vector the state holds its cluster, an upper bound on the distance to its own
centroid, and a lower bound on the distance to every other. When centroids move, the
bounds are loosened; only vectors whose bounds then overlap are compared with all
centroids, exactly, in whole numbers.

How far another centroid can have come nearer depends on where the cluster lies. All its
vectors are in a sphere around its centroid. Seen from the middle between a centroid's
old and new place, a vector at angle a to the direction of the move has come nearer by
at most the move times cos(a), by the triangle inequality. The smallest angle of the
sphere, in the plane through its centre and the move, gives the bound: less than the
full move, and nothing for spheres that lie behind.

The vectors are dealt out and checkpointed once; each round reads them where they lie
and moves only the states. The driver handles one row per centroid. Vectors without an
id take part; rows that repeat a vector count each time. No vectors, no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.settings import with_setting
from shoplens.session import ensure_checkpoint_dir

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
#: Larger components are left out, as squared distances would exceed 64 bits.
LARGEST = 1 << 27
#: Bounds must differ by more than this share, far above the error of doubles.
SLACK = 1e-6

_STATE = "row long, cluster int, upper double, lower double, total array<long>"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(row, vec_id, point): components times ``scale``, rounded down. Vectors of other
    lengths, or with a component that is null, not finite or too large, are left out."""
    fits = lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False))
    point = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("int"))
    kept = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", fits)) \
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), point.alias("point"))
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Only a plan that isn't adaptive lets later joins know how the rows are dealt out.
    with with_setting(spark, "spark.sql.adaptive.enabled", "false"):
        return kept.repartition(tasks, "row").sortWithinPartitions("row").checkpoint()


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    return np.array([r.point for r in points.orderBy(F.sha2(text, 256), "point").limit(clusters).collect()], np.int64)


def _matrix(points: pa.Array) -> np.ndarray:
    """The points that aren't null, as rows."""
    count = len(points) - points.null_count
    return points.flatten().to_numpy().astype(np.int64).reshape(count, -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(1)


def _scan(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the vectors that come with their point with all centroids. Rows without
    a ``row`` say by how much the sum and the count of a cluster's vectors changed."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            open_ = batch.column("point").is_valid().to_numpy(zero_copy_only=False)
            before = batch.column("cluster").fill_null(-1).to_numpy()
            cluster = before.copy()
            upper, lower = (batch.column(c).fill_null(0).to_numpy().copy() for c in ("upper", "lower"))
            changes = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
            if open_.any():
                points = _matrix(batch.column("point"))
                squares = squared_distances(points, centroids)
                own, at = squares.argmin(1), np.arange(len(points))
                cluster[open_], upper[open_] = own, np.sqrt(squares[at, own])
                squares[at, own] = np.iinfo(np.int64).max
                lower[open_] = np.sqrt(squares.min(1))
                counted = np.hstack([points, np.ones((len(points), 1), np.int64)])
                moved = own != before[open_]
                np.add.at(changes, own[moved], counted[moved])
                left = moved & (before[open_] >= 0)
                np.subtract.at(changes, before[open_][left], counted[left])
            touched = np.flatnonzero(changes.any(1)).astype(np.int32)
            none = [None] * len(touched)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("row"), pa.array(none, pa.int64())]),
                pa.array(np.concatenate([cluster, touched])),
                pa.concat_arrays([pa.array(upper), pa.array(none, pa.float64())]),
                pa.concat_arrays([pa.array(lower), pa.array(none, pa.float64())]),
                pa.array([None] * len(cluster) + changes[touched].tolist(), pa.list_(pa.int64()))],
                ["row", "cluster", "upper", "lower", "total"])

    return scan


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, a bound on how much nearer any other centroid has come to any
    vector within the cluster's radius of its old centroid."""
    old, new = old.astype(float), new.astype(float)
    move, middle = new - old, (new + old) / 2
    length = np.sqrt((move**2).sum(1))
    sight = old[:, None] - middle[None]  # from the middle of move j to centroid i
    far = np.sqrt((sight**2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((sight * move).sum(2) / (far * length), -1, 1))
        angle -= np.arcsin(np.minimum(1, radii[:, None] / far))
    share = np.where(far > radii[:, None], np.cos(np.clip(angle, 0, np.pi / 2)) + SLACK, 1)
    nearer = np.where(length > 0, length * np.minimum(share, 1), 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1)


def _of_cluster(values: np.ndarray) -> Column:
    return F.element_at(F.array(*map(F.lit, values.tolist())), F.col("cluster") + 1)


def _moved(points: DataFrame, state: DataFrame, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> DataFrame:
    """The states after the centroids moved, with the points of those left open."""
    drift = np.sqrt(((new - old).astype(float)**2).sum(1))
    apart = np.sqrt(squared_distances(new, new).astype(float))
    np.fill_diagonal(apart, np.inf)
    upper = F.col("upper") + _of_cluster(drift)
    lower = F.greatest(F.col("lower") - _of_cluster(loosening(old, new, radii)), _of_cluster(apart.min(1)) - upper)
    open_ = F.col("upper") * (1 + SLACK) >= F.col("lower")
    return points.join(state.withColumns({"upper": upper, "lower": lower}), "row") \
        .select("row", "cluster", "upper", "lower", F.when(open_, F.col("point")).alias("point"))


def fit(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids after ``rounds`` of assigning all vectors to the nearest one (ties: the
    first) and moving each to the mean of its vectors, rounded down. Empty ones stay."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    blank = F.lit(None)
    rows = points.select("row", blank.cast("int").alias("cluster"), blank.cast("double").alias("upper"),
                         blank.cast("double").alias("lower"), "point")
    for _ in range(rounds):
        scanned = rows.mapInArrow(_scan(centroids), _STATE).checkpoint()
        changes = scanned.where("row is null").select("cluster", F.posexplode("total").alias("at", "n")) \
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"))
        for r in changes.collect():
            totals[r.cluster, r["at"]] += r.n
        state = scanned.where("row is not null").select("row", "cluster", "upper", "lower")
        radii = np.zeros(len(centroids))
        for r in state.groupBy("cluster").agg(F.max("upper").alias("radius")).collect():
            radii[r.cluster] = r.radius
        count = totals[:, -1:]
        moved = np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)
        if (moved == centroids).all():
            break
        rows = _moved(points, state, centroids, moved, radii)
        centroids = moved
    return centroids


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid and the squared distance to it."""

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = squared_distances(_matrix(batch.column("point")), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(squares.argmin(1).astype(np.int32)), pa.array(squares.min(1))],
                ["vec_id", "cluster", "distance"])

    return points.select("vec_id", "point").mapInArrow(nearest, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Each vector's cluster and squared distance, the sum of distances in its cluster
    and in all, and the SHA-256 of the cluster's centroid."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    points = whole_vectors(vectors)
    centroids = first_centroids(points, clusters)
    if len(centroids):
        centroids = fit(points, centroids, rounds)
    assigned = assign(points, centroids).checkpoint()
    sums = {r.cluster: r.n for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(k, n, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for k, n in sums.items()]
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", *found.columns[1:])


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
