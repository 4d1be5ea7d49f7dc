"""Language scores: exact base counts, a proper distribution, held-out gain."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm.context_mixing import (SLOTS, MixingModel, count_contexts, run_language_scores, score_texts,
                                          score_tokens)


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def check_base(rows, got):
    counts = Counter(w for _, t, held in rows if not held for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for (i, text, held), r in zip(sorted(rows, key=str), sorted(got, key=lambda r: str((r.doc_id, r.text, r.held_out)))):
        own = tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == \
            (held, len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_predictions_add_up_to_one():
    model = MixingModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), np.full((40, 6), 0.2))
    count_contexts([b"\x80then ", b"\x80than ", b"\x80\n"], np.array([5, 3, 1]), model.zeros, model.ones)
    after = [b"\x80th" + bytes([c]) for c in range(256)]
    total = (10 ** score_tokens(model, after)).sum()
    start = (10 ** score_tokens(model, [b"\x80th"]))[0]
    assert math.isclose(total, start, rel_tol=1e-6)
    assert score_tokens(model, [b"\x80then "])[0] > score_tokens(model, [b"\x80xqzv "])[0]


def test_odd_rows(spark):
    rows = [(1, None, False), (2, "", True), (3, "A a b", False), (3, "A a b", False), (None, "É é " * 20_000, True),
            (5, "x" * 30_000, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").withColumn("score", F.lit("s"))
    check_base(rows, score_texts(docs, F.col("held")).collect())
    assert score_texts(docs.limit(0), F.col("held")).collect() == []
    assert score_texts(docs, F.lit(True), class_col="text").count() == len(rows)


def test_order_of_words_counts(spark):
    def text(start, step):
        return " ".join(f"w{(start + i * step) % 50}" for i in range(50))

    rows = [(i, text(i, 1), False) for i in range(40)] + [(40, text(45, 1), True), (41, text(45, 7), True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("held")).collect()}
    assert got[40] > got[41] + 20
    assert abs(got[0] - got[40]) < 5


@pytest.fixture(scope="module")
def scored(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    return docs.join(run_language_scores(spark, sf001), "doc_id").collect()


def test_whole_table(scored):
    check_base([(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in scored], scored)


def test_model_beats_word_counts_on_held_out_texts(scored):
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
