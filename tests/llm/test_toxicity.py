"""Toxicity scores: held-out accuracy and odd rows."""

import os
import random

from pyspark.sql import functions as F

from lakeworks.llm.toxicity import WindowSavings, run_toxicity, toxicity_scores, train_dictionaries

# Made up for the test: nonsense words stand in for insults.
INSULTS = ["grobnik", "vazzle", "snorfel", "plinktard"]
SYLLABLES = ["ba", "ko", "ri", "then", "mu", "sal", "of", "ing", "per", "do"]


def made_up_texts(n, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 120))]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words).capitalize(), toxic, "x"))
    return rows


def test_learns_from_labels_only(spark):
    rows = made_up_texts(800)
    odd = [(900, None), (901, ""), (902, "Vazzle! GROBNIK, snorfel."), (903, "ba " * 40_000), (None, "\x00 ")]
    docs = spark.createDataFrame([r[:2] + (r[3], 0.5) for r in rows] + [r + ("x", 0.5) for r in odd],
                                 "doc_id long, text string, features string, score double")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3] + [(5000, 1), (901, None)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())
    held_out = [(got[r[0]].predicted, r[2]) for r in rows if r[0] % 3 == 0]
    assert sum(p == y for p, y in held_out) >= 0.97 * len(held_out)
    assert got[902].predicted == 1 and got[900].score == got[901].score and got[903].predicted == 0


def test_toxic_dictionary_saves_on_insults_only(spark):
    labelled = spark.createDataFrame(made_up_texts(400), "doc_id long, text string, toxic int, x string")
    savings = WindowSavings(train_dictionaries(labelled))
    insults, ordinary = savings.histograms([" ".join(INSULTS).encode(), b"kori bathen ing"])
    assert insults[3:].sum() == len(INSULTS) and ordinary[3:].sum() == 0


def test_without_labels_of_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, labels.limit(0)).collect()] == [0, 0, 0]
    assert [r.score for r in toxicity_scores(docs, labels).collect()] == [1, 1, 1]
    assert toxicity_scores(docs.limit(0), labels).collect() == []


def test_held_out_documents(spark, sf001):
    table = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(table, "labels.parquet")).select("doc_id", "toxic")
    judged = run_toxicity(spark, table).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in judged.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.6 and rates[0] < 0.05
