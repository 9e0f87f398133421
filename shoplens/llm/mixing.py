"""Rates at which to repeat or thin out documents so that a corpus reaches a
target mix.

A document need not belong to one domain. A classifier fitted on labelled
documents gives each one a share in every domain, from how often it uses some
telling letters. A rate of 0 or more per document is then fitted by least
squares, so that the words expected from each domain match its target: starting
from rate 1, each step moves the rates against the gradient and cuts them at 0.

Shares are rounded to ``GRAIN``. Documents with equal shares get equal rates, so
words are summed per combination of shares before the fitting starts, and a step
is one aggregation over those sums. All of it is plain DataFrame work.

A null text has no words and gets the rate of an empty one. Rows that repeat a document
each have a rate of their own.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

#: Letters whose frequency tells domains apart.
LETTERS = "éèêçäöüßñíówkz"
#: Labelled documents that the classifier is fitted on, at most.
MOST_LABELLED = 20_000
#: A long text counts as this many characters of evidence, which keeps shares soft.
EVIDENCE = 100
#: Shares are multiples of one over this.
GRAIN = 20
#: The fitting ends when no domain is further from its target, as a share of all words.
CLOSE = 1e-4
MOST_STEPS = 100

#: Languages and the shares of all words they should have.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


def _counts(text: Column) -> list[Column]:
    """How many bytes of the text are in each of ``LETTERS``, and in none."""
    size = F.octet_length(text)
    letters = [size - F.octet_length(F.replace(text, F.lit(x), F.lit(""))) for x in LETTERS]
    return [*letters, size - reduce(add, letters)]


def _with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    lowered = docs.select(*keep, F.lower(F.coalesce("text", F.lit(""))).alias("_text"))
    return lowered.select(*keep, F.regexp_count("_text", F.lit("[^ \\t-\\r]+")).cast("long").alias("n_words"),
                          *[c.cast("double").alias(f"_c{i}") for i, c in enumerate(_counts(F.col("_text")))])


def letter_model(docs: DataFrame, labelled_ids: DataFrame, domain: str,
                 domains: list[str]) -> dict[str, tuple[float, list[float]]]:
    """Per domain the log of its share of the labelled documents, and of the
    frequency of each letter in them. At most ``MOST_LABELLED`` ids are used."""
    picked = labelled_ids.select("doc_id").where("doc_id is not null").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    rows = docs.select("doc_id", "text", F.col(domain).alias("_domain")).where(F.col("_domain").isin(domains)) \
        .join(F.broadcast(picked), "doc_id")
    n = len(LETTERS) + 1
    sums = {r[0]: [x or 0.0 for x in r[1:]] for r in _with_counts(rows, "_domain").groupBy("_domain").agg(
        F.count(F.lit(1)).cast("double"), *[F.sum(f"_c{i}") for i in range(n)]).collect()}
    total = sum(s[0] for s in sums.values()) + len(domains)
    model = {}
    for d in domains:
        docs_in, *letters = sums.get(d, [0.0] * (n + 1))
        used = sum(letters) + n
        model[d] = (math.log((docs_in + 1) / total), [math.log((x + 1) / used) for x in letters])
    return model


def domain_shares(docs: DataFrame, model: dict[str, tuple[float, list[float]]]) -> DataFrame:
    """(doc_id, n_words, shares): the share of the document in each domain, in
    the model's order, in multiples of 1 / ``GRAIN`` that add up to 1. A text
    without characters gets the domains' shares of the labelled documents."""
    n = len(LETTERS) + 1
    counted = _with_counts(docs, "doc_id")
    size = reduce(add, [F.col(f"_c{i}") for i in range(n)])
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest(size, F.lit(1.0)))
    logs = [F.lit(prior) + weight * reduce(add, [F.col(f"_c{i}") * w for i, w in enumerate(letters)])
            for prior, letters in model.values()]
    scored = counted.select("doc_id", "n_words", F.array(*logs).alias("_logs")) \
        .withColumn("_odds", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))))
    summed = scored.withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x))
    # The sums so far are rounded, not the shares, so that the shares add up to 1.
    steps = summed.withColumn("_upto", F.transform(
        F.sequence(F.lit(0), F.lit(len(model))),
        lambda k: F.round(GRAIN * F.aggregate(F.slice("_odds", F.lit(1), k), F.lit(0.0), lambda a, x: a + x)
                          / F.col("_sum"))))
    return steps.select("doc_id", "n_words", F.transform(
        F.sequence(F.lit(1), F.lit(len(model))),
        lambda k: (F.get("_upto", k) - F.get("_upto", k - 1)) / GRAIN).alias("shares"))


def fit_rates(cells: DataFrame, targets: list[float]) -> DataFrame:
    """Adds ``rate`` to ``cells`` (shares, n_words), so that the words expected
    from each domain are its target share of all words, as nearly as rates of 0
    or more allow. Errors are weighed by how domains overlap, so a small domain
    takes no more steps than a large one."""
    n = len(targets)
    share = [F.get("shares", F.lit(j)) for j in range(n)]
    words = F.col("n_words").cast("double")
    first = cells.agg(F.sum(words), *[F.sum(words * share[i] * share[j]) for i in range(n) for j in range(n)]).first()
    if not first[0]:
        return cells.withColumn("rate", F.lit(1.0))
    overlap = np.array(first[1:]).reshape(n, n) / first[0]
    weigh = np.linalg.pinv(overlap + 1e-9 * np.eye(n))
    goal = np.array(targets) / sum(targets)
    rates, before = cells.withColumn("rate", F.lit(1.0)), None
    for step in range(1, MOST_STEPS + 1):
        now = np.array(rates.agg(*[F.sum(words * F.col("rate") * s) for s in share]).first()) / first[0]
        if abs(now - goal).max() < CLOSE or (before is not None and abs(now - before).max() < CLOSE / 100):
            break
        slope = weigh @ (now - goal)
        move = reduce(add, [s * float(g) for s, g in zip(share, slope, strict=True)])
        rates, before = rates.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - move)), now
        if step % 10 == 0:
            rates = rates.checkpoint(eager=True)
    return rates


def mixing_rates(docs: DataFrame, labelled_ids: DataFrame, domain: str,
                 targets: dict[str, float]) -> DataFrame:
    """(doc_id, n_words, shares, rate), a row for each document: how many times
    to use it on average so that each domain gets its target share of the words
    the corpus has now. ``domain`` is read for labelled documents only."""
    ensure_checkpoint_dir(docs.sparkSession)
    model = letter_model(docs, labelled_ids, domain, list(targets))
    shares = domain_shares(docs, model).checkpoint(eager=True)
    cells = shares.groupBy("shares").agg(F.sum("n_words").alias("n_words")).checkpoint(eager=True)
    rates = fit_rates(cells, list(targets.values())).select("shares", "rate")
    return shares.join(rates, "shares").select("doc_id", "n_words", "shares", "rate")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that bring the documents to ``LANGUAGE_TARGETS``."""
    return mixing_rates(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/labels.parquet"), "lang", LANGUAGE_TARGETS)
