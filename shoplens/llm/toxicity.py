"""Toxic texts found by a weighted word list.

Texts are folded first: lower case, look-alike letters of other alphabets to
Latin ones, digits and signs that stand in for letters back to those letters.
An Aho-Corasick automaton then finds all listed words in one pass over the
text. Words inside an exception phrase don't count. The weights found, divided
by the number of words of the text, give its score.

The list, the exceptions and the cut are learned from labelled texts. A word is
listed for the toxic texts that no heavier word explains yet, which keeps words
out that merely stand in many copies of one toxic text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.labelled import labelled_sample

#: Scores from this value on count as toxic.
TOXIC_FROM = 0.7
#: Labelled texts that the word list is learned from, at most.
MOST_LABELLED = 20_000
#: Candidates for the word list, at most.
MOST_CANDIDATES = 2_000

# Letters of other alphabets that look like Latin ones, then the Latin ones.
CYRILLIC_GREEK = "аеорсухікмтвнѕјԁԛԝαοενρτικυχ"
LATIN = "aeopcyxikmtbhsjdqwaoevptikux"
# Digits and signs written for letters, then the letters.
SIGNS = "01345789@$€"
LETTERS = "oieastbgase"
INVISIBLE = "­​‌‍⁠﻿"
FOLDED = str.maketrans(CYRILLIC_GREEK + SIGNS, LATIN + LETTERS, INVISIBLE)
WIDE = {0xFF01 + i: chr(0x21 + i).lower() for i in range(94)}

WORD = re.compile(r"[^\W_]+")


def fold(text: str | None) -> tuple[str, int]:
    """The folded text with single spaces, and its number of words."""
    parts = (text or "").lower().translate(WIDE | FOLDED if _has_wide(text) else FOLDED).split()
    return " ".join(parts), len(parts)


def _has_wide(text: str | None) -> bool:
    return bool(text) and not text.isascii() and re.search("[！-～]", text) is not None


@dataclass(frozen=True)
class ToxicWords:
    """Weights of folded words, phrases in which they are harmless, and the
    weight per word of text at which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    cut: float = 0.01

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(word, (len(word), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def weight_per_word(text: str | None, found: ahocorasick.Automaton) -> float:
    """Weight of the listed words of a text, divided by its number of words."""
    folded, n = fold(text)
    if not n or not len(found):
        return 0.0
    hits, harmless = [], []
    for last, (size, weight) in found.iter(folded):
        a, b = last + 1 - size, last + 1
        if (a == 0 or not folded[a - 1].isalnum()) and (b == len(folded) or not folded[b].isalnum()):
            (harmless if weight is None else hits).append((a, b, weight))
    inside = {i for a, b, _ in harmless for i in range(a, b)}
    return sum(weight for a, _, weight in hits if a not in inside) / n


def toxicity(text: str | Column, words: ToxicWords) -> Column:
    """The score of a text column, 0 to 1; a text at the cut gets
    ``TOXIC_FROM``. Null and empty texts get 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = words.automaton()
        for texts in batches:
            yield pd.Series([1 - (1 - TOXIC_FROM) ** (weight_per_word(x, found) / words.cut)
                             for x in texts], dtype="float64")

    return score(text)


def learn_toxic_words(labelled: DataFrame, min_texts: int = 5,
                      min_weight: float = 3.0) -> ToxicWords:
    """Learns the word list from (text, label), label 1 for toxic texts.

    ``labelled`` must be a bounded sample: its words are counted on the
    cluster, but which candidate stands in which toxic text goes to the driver.
    Without toxic texts the list is empty and every score 0.
    """
    texts = labelled.select("text", "label").dropDuplicates(["text"])
    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = texts.mapInArrow(_count_words, "word string, toxic long, clean long") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    listed = counted.withColumn("weight", weight) \
        .where((F.col("toxic") >= min_texts) & (F.col("weight") >= min_weight)) \
        .orderBy(F.desc("toxic"), "word").limit(MOST_CANDIDATES).collect()
    weights = {r.word: r.weight for r in listed}
    if not weights:
        return ToxicWords({})
    marked = texts.mapInArrow(_contexts(weights), "label int, words array<string>, "
                              "phrases array<string>").collect()
    weights = _explain((r.words for r in marked if r.label == 1), weights, min_texts)
    words = ToxicWords(weights, _harmless(marked, weights, min_texts))
    scored = texts.select("label", toxicity("text", ToxicWords(weights, words.exceptions, 1.0))
                          .alias("s")).collect()
    per_word = [(math.log(1 - min(r.s, 1 - 1e-15)) / math.log(1 - TOXIC_FROM), r.label) for r in scored]
    return ToxicWords(weights, words.exceptions, _best_cut(per_word))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(),
                               strict=True):
            counts[label == 1].update(set(WORD.findall(fold(text)[0])))
    names = [*(counts[0] | counts[1])]
    yield pa.RecordBatch.from_pydict({
        "word": pa.array(names, pa.string()), "toxic": pa.array([counts[1][w] for w in names], pa.int64()),
        "clean": pa.array([counts[0][w] for w in names], pa.int64())})


def _contexts(weights: dict[str, float]):
    """Per text the listed words in it, and those words with a neighbour."""

    def per_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, phrases = [], []
            for text in batch.column("text").to_pylist():
                folded = fold(text)[0].split(" ")
                at = [i for i, w in enumerate(folded) if w in weights]
                found.append([*{w for w in WORD.findall(" ".join(folded)) if w in weights}])
                phrases.append([*{" ".join(folded[a:a + 2]) for i in at for a in (i - 1, i)
                                  if 0 <= a < len(folded) - 1}])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.string())),
                 pa.array(phrases, pa.list_(pa.string()))], ["label", "words", "phrases"])

    return per_text


def _explain(texts: Iterable[list[str]], weights: dict[str, float], least: int) -> dict[str, float]:
    """Words picked one by one, each for the most toxic texts without a picked
    word, as long as it explains ``least`` of them."""
    where = defaultdict(set)
    for i, found in enumerate(texts):
        for word in found:
            where[word].add(i)
    picked, left = {}, dict(where)
    while left:
        word = max(left, key=lambda w: (len(left[w]), w))
        new = left.pop(word)
        if len(new) < least:
            break
        picked[word] = weights[word]
        left = {w: rest for w, ids in left.items() if (rest := ids - new)}
    # Words as telling and as frequent as the picked ones explain nothing new, yet belong to the list.
    usual = min((len(where[w]) for w in picked), default=0)
    return picked | {w: weights[w] for w, ids in where.items() if len(ids) >= max(least, usual)}


def _harmless(marked: list, weights: dict[str, float], least: int) -> tuple[str, ...]:
    """Phrases around a listed word that clean texts have and toxic ones don't."""
    clean, toxic = Counter(), Counter()
    for r in marked:
        (toxic if r.label == 1 else clean).update(
            p for p in r.phrases if any(w in weights for w in p.split(" ")))
    return tuple(sorted(p for p, n in clean.items() if n >= least and not toxic[p]))


def _best_cut(scored: list[tuple[float, int]]) -> float:
    """Between the two neighbouring values that part the labels with fewest errors."""
    wrong = best = sum(label != 1 for value, label in scored if value > 0)
    values = sorted((v, label) for v, label in scored if v > 0)
    if not values:
        return 1.0
    cut = values[0][0] / 2
    for i, (value, label) in enumerate(values):
        wrong += 1 if label == 1 else -1
        after = values[i + 1][0] if i + 1 < len(values) else 2 * value
        if wrong < best and after > value:
            best, cut = wrong, (value + after) / 2
    return cut


def learned_words(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """The word list from the labelled documents outside the held-out third."""
    return learn_toxic_words(labelled_sample(docs, labels, "toxic", MOST_LABELLED, ~held_out()))


def held_out() -> Column:
    """True for the third of the documents that no word list is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document: ``predicted`` is 1 from ``TOXIC_FROM`` on, and
    ``held_out`` marks documents whose labels were not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = learned_words(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                       toxicity("text", words).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
