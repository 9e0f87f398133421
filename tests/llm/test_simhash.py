import random

import numpy as np
import pytest
import xxhash

from shoplens.llm.simhash import close_fingerprints, document_near_duplicates, fingerprint


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "Two words", "Ä b\x0bC", "a b c " * 300,
                                  " ".join(str(i) for i in range(70_000))])
def test_fingerprint_is_the_majority_of_the_shingle_hashes(text):
    assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_links_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:30]:
        for _ in range(8):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    values = sorted(values | {0, 1, 3, 7, (1 << 64) - 1})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    got = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    want = {frozenset((a, b)) for i, a in enumerate(signed) for b in signed[:i] 
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {frozenset((r.src, r.dst)) for r in got} == want


def test_documents_against_all_pairs(spark, save):
    rng = random.Random(9)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(6)]
    texts = base + base[:2] + [b + " End" for b in base] + [None, "", "  ", "solo"]
    folder = save(documents=([(i * 3, t, "x") for i, t in enumerate(texts)],
                             "doc_id long, text string, component_id string"))
    marks = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
    rows = document_near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_no_documents(spark, save):
    assert document_near_duplicates(spark, save(documents=([], "doc_id long, text string"))).count() == 0
