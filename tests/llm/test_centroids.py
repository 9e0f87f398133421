"""K-means with bounds against plain k-means over the same rows."""

import hashlib
import math

import numpy as np
import pytest

from shoplens.llm import centroids as c


def plain(vectors, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]

    def hashed(row):
        return hashlib.sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]

    centres = [v for _, v in sorted(kept, key=hashed)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for k in range(len(centres)):
            if members := [v for (_, v), o in zip(kept, own) if o == k]:
                centres[k] = [sum(col) // len(members) for col in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    sums = {k: sum(d for _, o, d in found if o == k) for k in range(len(centres))}
    shas = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in centres]
    return [(i, k, d, sums[k], sum(sums.values()), shas[k]) for i, k, d in found]


def made_up(random, rows):
    """Vectors around a few centres, some repeated, and odd ones."""
    middles = random.normal(size=(5, 64))
    out = [(k, (middles[k % 5] * 0.7 + random.normal(size=64) * 0.1).tolist()) for k in range(rows)]
    out += [(1000 + k, out[3][1]) for k in range(rows // 3)] + [out[4]] * 3
    bad = out[5][1][:63]
    return out + [(None, out[6][1]), (1, None), (2, []), (3, bad), (4, [*bad, None]), (5, [*bad, float("nan")]),
                  (6, [*bad, float("inf")]), (7, [0.0] * 64)]


def test_equals_plain_k_means(spark):
    vectors = made_up(np.random.default_rng(5), 150)
    frame = spark.createDataFrame([(i, v, 1, 0) for i, v in vectors],
                                  "vec_id long, embedding array<double>, cluster int, row int").repartition(3)
    got = sorted(map(tuple, c.cluster_vectors(frame).collect()), key=str)
    assert got == sorted(plain(vectors), key=str)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors(spark, count):
    vectors = [(k, [float(k)] * 64) for k in range(count)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, c.cluster_vectors(frame).collect())) == sorted(plain(vectors))


def test_loosening_bounds_every_vector_and_saves_work():
    random = np.random.default_rng(2)
    old = random.integers(-1000, 1000, (6, 3))
    new = old + random.integers(-300, 300, (6, 3))
    radii = random.uniform(50, 700, 6)
    bound = c.loosening(old, new, radii)
    full = np.sqrt(((new - old) ** 2).sum(1))
    for i in range(6):
        directions = random.normal(size=(20_000, 3))
        inside = old[i] + directions / np.linalg.norm(directions, axis=1)[:, None] * radii[i]
        nearer = [np.linalg.norm(inside - old[j], axis=1) - np.linalg.norm(inside - new[j], axis=1)
                  for j in range(6) if j != i]
        assert np.max(nearer) <= bound[i] <= np.delete(full, i).max() + 1e-9
    assert bound.sum() < 0.95 * sum(np.delete(full, i).max() for i in range(6))
