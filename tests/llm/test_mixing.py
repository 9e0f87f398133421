import pytest
from pyspark.sql import functions as F

from shoplens.llm.mixing import LANGUAGE_TARGETS, domain_shares, fit_rates, language_mix, letter_model


def test_rates_reach_targets_and_never_fall_below_zero(spark):
    cells = spark.createDataFrame([([1.0, 0.0, 0.0], 700), ([0.0, 1.0, 0.0], 200), ([0.5, 0.5, 0.0], 60),
                                   ([0.0, 0.2, 0.8], 40)], "shares array<double>, n_words long")
    rows = fit_rates(cells, [0.1, 0.3, 0.6]).collect()
    got = [sum(r.n_words * r.rate * r.shares[j] for r in rows) / 1000 for j in range(3)]
    assert got == pytest.approx([0.1, 0.3, 0.6], abs=1e-3) and min(r.rate for r in rows) >= 0


def test_shares_agree_with_held_out_languages(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    seen = docs.where("doc_id % 2 = 0")
    shares = domain_shares(docs, letter_model(docs, seen, "lang", [*LANGUAGE_TARGETS]))
    best = F.element_at(F.array(*map(F.lit, LANGUAGE_TARGETS)),
                        F.array_position("shares", F.array_max("shares")).cast("int"))
    right = shares.join(docs.where("doc_id % 2 = 1"), "doc_id").agg(F.avg((best == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.95


def test_documents_reach_the_language_targets(spark, sf_medium):
    rows = language_mix(spark, sf_medium).collect()
    total = sum(r.n_words for r in rows)
    for j, share in enumerate(LANGUAGE_TARGETS.values()):
        assert sum(r.n_words * r.rate * r.shares[j] for r in rows) / total == pytest.approx(share, abs=1e-3)
    words = sum(len((r.text or "").split()) for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect())
    assert total == words


def test_odd_rows(spark, save):
    folder = save(documents=([(1, None, None, 1.0), (None, "", "en", None), (2, "the way " * 50_000, "en", 2.0),
                              (2, "the way", "en", 2.0)], "doc_id long, text string, lang string, rate double"),
                  labels=([(2,), (None,)], "doc_id long"))
    rows = language_mix(spark, folder).collect()
    assert len(rows) == 4 and all(r.rate >= 0 and sum(r.shares) == pytest.approx(1) for r in rows)


def test_no_documents(spark, save):
    folder = save(documents=([], "doc_id long, text string, lang string"), labels=([], "doc_id long"))
    assert language_mix(spark, folder).count() == 0
