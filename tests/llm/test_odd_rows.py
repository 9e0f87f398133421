"""Every operator on missing, empty, repeated and very long texts, on columns that are
named like its own, and on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from shoplens.llm import (decontaminate, mixing, passages, quality, scoring, simhash, substrings, toxicity,
                          vectors)
from shoplens.llm.archives import archive_pages
from shoplens.llm.centroids import embedding_clusters

# Made-up documents. The last column stands for all columns that operators add for themselves.
LONG = " ".join(f"w{k % 5000} x{k * k % 7919}" for k in range(40_000))
ITEM = "the seven wise owls sat down by the old stone well at noon"
TEXTS = [(1, "plain words of a plain text"), (1, "plain words of a plain text"), (2, None), (3, ""), (4, "   \n\t "),
         (5, LONG), (6, LONG), (7, ITEM), (7, ITEM), (None, ITEM), (None, None), (1, "another text with the id of one")]
OWN = ("text_hash long, component_id long, score double, weight double, label int, line int, n long, row long, "
       "fingerprint string, words int, item_id long, _id long, rate double")
DOCUMENTS = [(i, t, "en", "web", len(t or ""), *[None] * 13) for i, t in TEXTS]
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {OWN}"
TABLES = {"labels": ([(1, 1, 0), (5, 1, 0), (7, 0, 1), (None, 1, 1), (99, None, None)], "doc_id long, quality int, toxic int"),
          "benchmark": ([(1, ITEM), (2, None), (3, "")], "item_id long, text string")}

PER_DOCUMENT = [simhash.document_near_duplicates, toxicity.document_toxicity, passages.document_passages,
                scoring.document_scores, substrings.document_substrings, mixing.language_mix]
OTHERS = [decontaminate.benchmark_leaks, quality.select_good_documents, corpus_pipeline.run]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, save, job):
    rows = job(spark, save(documents=(DOCUMENTS, SCHEMA), **TABLES)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in TEXTS)


@pytest.mark.parametrize("job", PER_DOCUMENT + OTHERS, ids=lambda job: job.__name__)
def test_no_documents(spark, save, job):
    assert job(spark, save(documents=([], SCHEMA), **TABLES)).collect() == []


def test_repeated_documents_each_hold_their_item(spark, save):
    rows = decontaminate.benchmark_leaks(spark, save(documents=(DOCUMENTS, SCHEMA), **TABLES)).collect()
    assert sorted((str(r.doc_id), r.item_id, r.coverage) for r in rows) == [("7", 1, 1.0), ("7", 1, 1.0), ("None", 1, 1.0)]


def test_pipeline_keeps_one_of_each_text(spark, save):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    left = {r.doc_id for r in corpus_pipeline.run(spark, save(documents=(DOCUMENTS, SCHEMA), **TABLES)).collect()}
    assert {1, 5} <= left and not left & {6, 7}
    assert spark.conf.get(setting) == before


def test_odd_vectors(spark, save):
    vector = [1.0] + [0.0] * 63
    rows = [(1, vector, 1, 0), (1, vector, 1, 0), (2, vector, 1, 0), (3, vector, 2, 0), (4, None, 1, 0), (5, [], 1, 0),
            (None, vector, 1, 0), (6, vector, None, 0)]
    schema = "vec_id long, embedding array<float>, label int, component long"
    folder = save(embeddings=(rows, schema))
    got = sorted((str(r.vec_id), r.n_links, r.component_id) for r in vectors.embedding_near_duplicates(spark, folder).collect())
    assert got == [("1", 3, 1), ("1", 3, 1), ("2", 3, 1), ("3", 0, 3), ("4", 0, 4), ("5", 0, 5), ("6", 0, 6), ("None", 3, 1)]


def test_no_vectors_and_pages(spark, save):
    folder = save(embeddings=([], "vec_id long, embedding array<float>, label int"),
                  pages=([], "page_id long, url string, html string"))
    assert [job(spark, folder).count() for job in (vectors.embedding_near_duplicates, embedding_clusters, archive_pages)] == [0] * 3
