import hashlib
import random
from collections import Counter

import pytest

from shoplens.llm import exchange
from shoplens.llm.substrings import document_substrings


def plain(docs, n=400):
    seen = Counter(b[k:k + n] for _, t in docs if (b := (t or "").encode()) for k in range(len(b) - n + 1))
    out = {}
    for i, text in docs:
        b, gone = (text or "").encode(), set()
        for k in range(len(b) - n + 1):
            if seen[b[k:k + n]] > 1:
                gone.update(range(k, k + n))
        runs = sum(k in gone and k - 1 not in gone for k in range(len(b)))
        out[i] = (len(b), len(gone), runs, hashlib.sha256(bytes(x for k, x in enumerate(b) if k not in gone)).hexdigest())
    return out


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abcdefgh éü\n", k=n))
    shared = [text(n) for n in (330, 370, 385, 420, 600, 1500)]
    docs = []
    for i in range(50):
        parts = [text(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared)
            cut = rng.randint(0, len(piece) // 3)
            parts += [piece[cut:], text(rng.randint(0, 200))]
        docs.append((i, "".join(parts)))
    return docs + [(100, None), (101, ""), (102, "ab" * 900), (103, "x" * 399), (104, "x" * 401), (105, docs[3][1])]


@pytest.mark.parametrize("block", [3000, exchange.BLOCK_BYTES])
def test_removed_bytes_are_those_of_all_strings(spark, save, monkeypatch, block):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", block)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 4 * block)
    docs = made_up(block)
    rows = document_substrings(spark, save(documents=(docs, "doc_id long, text string"))).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    want = plain(docs)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {}


def test_no_documents(spark, save):
    assert document_substrings(spark, save(documents=([], "doc_id long, text string"))).count() == 0
