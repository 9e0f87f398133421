import hashlib
import random

import pytest

from shoplens.llm import exchange
from shoplens.llm.passages import COVER, PERIOD, document_passages, drop_repeated_passages


def plain(docs, n=20):
    seen, out = set(), {}
    for i, text in sorted(docs):
        ws = (text or "").encode().split()
        gone = set()
        for k in range(len(ws) - n + 1):
            window = tuple(ws[k:k + n])
            if window in seen:
                gone.update(range(k, k + n))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(ws) if k not in gone)
        out[i] = (len(ws), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def made_up(seed):
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(500)]
    shared = [rng.choices(pool, k=k) for k in (19, 20, 21, 33, 80)]
    docs = []
    for i in range(60):
        parts = [rng.choices(pool, k=rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), rng.choices(pool, k=rng.randint(0, 9))]
        docs.append((i * 7 % 61, rng.choice([" ", "\n", " \t"]).join(sum(parts, []))))
    return docs + [(100, None), (101, ""), (102, "a " * 500), (103, "É\x0bb"), (99, docs[0][1])]


def test_cover_takes_any_two_positions_onto_it():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("block", [300, exchange.BLOCK_BYTES])
def test_removed_words_are_those_of_all_windows(spark, save, monkeypatch, block):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", block)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 4 * block)
    docs = made_up(block)
    rows = document_passages(spark, save(documents=(docs, "doc_id long, text string"))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == plain(docs)


def test_text_that_is_left(spark):
    passage = " ".join(f"x{i}" for i in range(25))
    rows = [(2, f"b  {passage} c", 1), (1, f"a {passage}", 2), (None, passage, 3)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert {r.doc_id: r.text for r in got} == {1: f"a {passage}", 2: "b c", None: ""}
