import corpus_pipeline
from shoplens.llm.toxicity import learned_words


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    # Made up for this test: two long texts that differ in one word, all in one line.
    words = [f"word{i}" for i in range(5000)]
    close = [(10**6 + i, " ".join([*words, end]), "en", "made up", 0) for i, end in enumerate(["one", "two"])]
    docs = docs.unionByName(spark.createDataFrame(close, "doc_id long, text string, lang string, source string, n_chars long"))
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf_medium}/labels.parquet").where("toxic = 1").collect()}
    assert learned_words(docs, spark.read.parquet(f"{sf_medium}/labels.parquet")).weights
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, sf_medium).checkpoint()
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.collect()}
        assert kept < before and len(kept) > 0.75 * len(before), name
        if name == "toxicity":
            assert len(toxic & kept) < 0.5 * len(toxic) and len(before - kept - toxic) < 0.1 * len(before)
        if name == "near duplicates":
            assert 10**6 in before & kept and 10**6 + 1 in before - kept
        before = kept


def test_odd_rows_pass_through(spark, save):
    rows = [(1, None, None, None, None), (None, "a b c", "en", "s", 5), (2, "", "en", None, 0),
            (2, "", "en", None, 0), (3, "words " * 50_000, "en", "s", 9)]
    folder = save(documents=(rows, "doc_id long, text string, lang string, source string, n_chars long"),
                  labels=([], "doc_id long, quality int, toxic int"), benchmark=([], "item_id long, text string"))
    got = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(got, key=str) == [1, 3, None]


def test_one_row_of_each_group_stays_whatever_the_ids(spark, save):
    same, other, lone = ("".join(f"{w}{i} " for i in range(50)) for w in "abc")
    rows = [(None, same, "en"), (None, same, "de"), (None, same, "de"), (7, other, "en"), (7, other, "en"),
            (7, other, None), (9, other, "en"), (None, other, "en"), (5, lone, "en"), (5, lone, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == [(5, lone), (7, other), (None, same)]


def test_lines_of_documents_without_id_are_compared(spark):
    rows = [(None, "shared\nown", 10), (3, "shared\nfirst", 12), (None, "shared", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == [(3, "shared\nfirst", 12), (None, "own", 3)]
