"""Importance resampling against a plain loop over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import resampling
from shoplens.llm.crc import span_crcs


def test_crcs_of_short_and_long_spans():
    random = np.random.default_rng(3)
    for most in (5, 70, 400, 9000):
        sizes, gaps = random.integers(1, most, 25), random.integers(0, 3, 25)
        ends = np.cumsum(sizes + gaps)
        data = random.integers(0, 256, ends[-1] + 2).astype(np.uint8)
        want = [zlib.crc32(data[b - n:b].tobytes()) for n, b in zip(sizes, ends)]
        assert span_crcs(data, ends - sizes, ends).tolist() == want


def plain_features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_result(docs, target, longest, buckets, percent, min_words, seed):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in plain_features(t, longest))

    raw, wanted = counts(t for _, t in docs), counts(target)
    raws, wants = sum(raw.values()), sum(wanted.values())
    rows = []
    for i, text in docs:
        features = plain_features(text, longest)
        weight = 0
        for f in features:
            b = zlib.crc32(f.encode()) % buckets
            weight += math.floor(1000 * math.log(
                (wanted[b] + 1) * (raws + buckets) / ((raw[b] + 1) * (wants + buckets))))
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(plain_features(text, 1)), len(features), weight, score))
    able = sorted((-r[4], r[0] is None, r[0] or 0, r[2]) for r in rows if r[1] >= min_words)
    taken = {(r[2] if not r[1] else None): k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return sorted(((*r, taken.get(r[0]) if r[1] >= min_words else None) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_loop(spark, longest):
    # Made-up texts: odd characters, empty and missing texts, one very long word.
    texts = ["The cat, THE hat; été ÀB c_d", "", None, "x" * 300 + " y1 z", "...", "日本語 の文章です" * 30,
             "a b c d e f", "one\x00two\ttwo  two", "y " * 4000]
    docs = [(k, texts[k % len(texts)]) for k in range(60)] + [(None, "a b c d")]
    target = ["the cat sat", None, "a b c"]
    frame = spark.createDataFrame([(i, t, 1.0, "x") for i, t in docs], "doc_id long, text string, score double, rank string") \
        .repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    gains = resampling.bucket_gains(resampling.bucket_counts(wanted, longest, 97),
                                    resampling.bucket_counts(frame, longest, 97))
    got = resampling.draw(resampling.weights(frame, gains, longest), 40, 3, 5).collect()
    assert sorted(map(tuple, got), key=str) == plain_result(docs, target, longest, 97, 40, 3, 5)


def test_cuts_long_texts_at_words(monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 50)
    import pyarrow as pa

    text = " ".join(f"word{k}" for k in range(100))
    found = sorted(int(b) for _, buckets, _ in resampling._features(pa.array([text, "a b"]), 2, 1000) for b in buckets)
    plain = [zlib.crc32(f.encode()) % 1000 for t in (text, "a b") for f in plain_features(t, 2)]
    assert found == sorted(plain)


def test_repeated_rows_and_empty_tables(spark, save):
    folder = save(documents=([], "doc_id long, text string"), benchmark=([], "item_id long, text string"))
    assert resampling.draw_like_benchmark(spark, folder).collect() == []
    rows = spark.createDataFrame([(1, "a b c", 0)] * 4, "doc_id long, text string, weight int")
    flat = resampling.bucket_gains(np.zeros(9, np.int64), np.zeros(9, np.int64))
    ranks = [r.rank for r in resampling.draw(resampling.weights(rows, flat), 50, 1).collect()]
    assert sorted(ranks, key=str) == [1, 2, None, None]
