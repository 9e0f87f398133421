import math

import numpy as np
import pyarrow as pa

from shoplens.llm.quality import resample, select_good_documents
from shoplens.llm.words import pieces, runs, words


def test_words_match_plain_splitting():
    texts = ["a b\tcc", "", None, " x ", "cc b a", "é ü\x0bq", "abc" * 500_000 + " end", "end"]
    found = words(pa.array(texts))
    plain = [w for t in texts for w in (t or "").encode().split()]
    assert [bytes(found.data[a:b]) for a, b in zip(found.starts, found.ends)] == plain
    hashes = found.hashes()
    assert len(set(hashes.tolist())) == len(set(plain))
    assert [int(n) for n in np.diff(found.bounds)] == [len((t or "").encode().split()) for t in texts]
    again = words(pa.array(["cc b a"])).hashes()
    assert runs(again, 3)[0] == runs(hashes, 3)[4]


def test_pieces_hold_every_text_once():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 100, "", "c" * 3]})
    cut = [p.column("text").to_pylist() for p in pieces(iter([batch]), size=12)]
    assert sum(cut, []) == batch.column("text").to_pylist() and len(cut) == 3


def test_draws_follow_the_weights(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "ln(if(id % 2 = 0, 3.0D, 1.0D)) as log_weight")
    drawn = [r.doc_id for r in resample(rows, 0.1).collect()]
    assert len(drawn) == 2_000
    heavy = sum(i % 2 == 0 for i in drawn) / 2_000
    assert math.isclose(heavy, 0.74, abs_tol=0.04)


def test_good_documents_are_kept_and_junk_is_not(spark, sf_medium):
    kept = {r.doc_id for r in select_good_documents(spark, sf_medium).collect()}
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").collect()
    good = [r.doc_id in kept for r in labels if r.quality == 1]
    junk = [r.doc_id in kept for r in labels if r.quality == 0]
    assert sum(good) / len(good) > 0.9 and sum(junk) / len(junk) < 0.35


def test_odd_rows_and_no_labels(spark, save):
    folder = save(documents=([(1, None, 1.0), (2, "", 1.0), (None, "a b", None), (3, "x " * 200_000, 2.0)],
                             "doc_id long, text string, key double"),
                  labels=([], "doc_id long, quality int"))
    assert {r.doc_id for r in select_good_documents(spark, folder).collect()} == {1, 2, 3, None}
