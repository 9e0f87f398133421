from pyspark.sql import functions as F

from shoplens.llm.toxicity import (ToxicWords, document_toxicity, learn_toxic_words, toxicity,
                                   weight_per_word)

DOCS = "doc_id long, text string, lang string"


def per_word(text, weights, exceptions=()):
    return weight_per_word(text, ToxicWords(weights, exceptions).automaton())


def test_folding_whole_words_and_exceptions():
    # Made-up spellings of a listed word.
    for spelled in ("idiot", "IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "idi​ot"):
        assert per_word(f"you {spelled}", {"idiot": 3.0}) == 1.5, spelled
    assert per_word("idiotic notions", {"idiot": 3.0}) == 0
    assert per_word("the trash  can is trash", {"trash": 5.0}, ("trash can",)) == 1.0
    assert per_word(None, {"idiot": 3.0}) == per_word(" ", {"idiot": 3.0}) == 0


def test_learned_words_part_the_labels(spark):
    plain = [(f"alpha beta gamma you thing copy {i} here", 0) for i in range(60)]
    # Made-up toxic texts, one of them in many near copies with a word of their own.
    toxic = [(f"alpha you {w} thing {i} here", 1) for i in range(20) for w in ("jerkface", "scumbag")]
    copies = [(f"beta you jerkface umbrella copy {i}", 1) for i in range(12)]
    words = learn_toxic_words(spark.createDataFrame(plain + toxic + copies, "text string, label int"))
    assert {"jerkface", "scumbag"} <= set(words.weights) and "umbrella" not in words.weights
    got = spark.createDataFrame([("gamma you scumbag",), ("gamma alpha",), (None,), ("",)], "text string") \
        .select(toxicity("text", words).alias("s")).collect()
    assert got[0].s >= 0.7 and [r.s for r in got[1:]] == [0, 0, 0]


def test_odd_rows_and_no_labels(spark, save):
    folder = save(documents=([(1, None, None), (2, "", "en"), (None, "a b", "en"), (3, "x " * 200_000, "en"),
                              (3, "x " * 200_000, "en")], DOCS),
                  labels=([(1, None), (None, 1)], "doc_id long, toxic int"))
    rows = document_toxicity(spark, folder).collect()
    assert len(rows) == 5 and all(r.score == 0 and r.predicted == 0 for r in rows)


def test_held_out_accuracy(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").select("doc_id", "toxic")
    right = (F.col("predicted") == F.col("toxic")).cast("int")
    got = document_toxicity(spark, sf_medium).where("held_out").join(labels, "doc_id").agg(F.avg(right)).first()
    assert got[0] > 0.9
