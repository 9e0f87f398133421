import numpy as np
import pytest

from shoplens.llm import vectors as module
from shoplens.llm.vectors import embedding_near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, least=0.98):
    ok = {i: np.array(v, float) for i, v, label in rows if v and label is not None and None not in v
          and np.isfinite(np.array(v, float)).all() and any(v)}
    label = {r[0]: r[2] for r in rows}
    near = {i: set() for i in label}
    for i, a in ok.items():
        for j, b in ok.items():
            if i != j and label[i] == label[j] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                near[i].add(j)
    root = {i: i for i in label}
    for _ in label:
        new = {i: min([root[i], *[root[j] for j in near[i]]]) for i in label}
        if new == root:
            break
        root = new
    return {i: (len(near[i]), root[i], root[i] == i) for i in label}


@pytest.mark.parametrize("block", [16, 1024])
def test_links_are_those_of_all_pairs(spark, save, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "LEAF_ROWS", 8)
    rng = np.random.default_rng(block)
    rows = []
    for _ in range(25):
        centre = rng.normal(size=8)
        rows += [np.float32(centre * rng.uniform(0.1, 9) + rng.normal(size=8) * 0.12).tolist() for _ in range(8)]
    rows = [(i * 3, v, int(rng.integers(0, 2))) for i, v in enumerate(rows)]
    rows += [(1000 + k, rows[5][1], rows[5][2]) for k in range(30)]
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [1.0, None] * 4, 0), (2003, [float("nan")] * 8, 0),
             (2004, rows[5][1], None), (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0)]
    got = embedding_near_duplicates(spark, save(embeddings=(rows, SCHEMA))).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain(rows)


def test_no_vectors(spark, save):
    assert embedding_near_duplicates(spark, save(embeddings=([], SCHEMA))).count() == 0
