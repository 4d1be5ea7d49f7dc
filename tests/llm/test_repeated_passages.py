"""Removal of repeated passages against a brute-force count of all windows."""

import os
import random
import re
from collections import Counter

import pytest

from lakeworks.llm.repeated_passages import remove_repeated_passages, run_repeated_passages


def brute(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k:k + window])] > 1:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("window", [3, 6, 35])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(window - 1, 3 * window))) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "é" * 5000), (4, "x " * 200)]
    for i in range(5, 60):
        parts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(0, 90)))]
        parts += rng.choices(shared, k=rng.randint(0, 2)) + [" ".join(rng.choices("mnopqrst", k=20))]
        rows.append((i, rng.choice([" ", "\n", " \x0b"]).join(parts)))
    rows += [(60, rows[-1][1]), (61, rows[-2][1])]
    docs = spark.createDataFrame([(i, t, i, "n") for i, t in rows],
                                 "doc_id long, text string, n_words int, digests string")
    got = remove_repeated_passages(docs, window=window).collect()
    want = brute(rows, window)
    assert len(got) == len(rows)
    for r in got:
        n, gone, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) == (n, gone, kept)
        assert r.digests == "n"
        if not gone:
            assert r.text == dict(rows)[r.doc_id]


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a b")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()) == \
        [(2, 0), (40, 40), (40, 40)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_clashing_column_stays(spark):
    docs = spark.createDataFrame([("a b", "mine")], "text string, _bundle string")
    assert remove_repeated_passages(docs).first().asDict() == {"text": "a b", "_bundle": "mine", "n_words": 2,
                                                               "n_removed": 0}


def test_whole_table(spark, sf001):
    import hashlib
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    want = {(i, n, g, hashlib.sha256(" ".join(k).encode()).hexdigest())
            for i, (n, g, k) in brute(rows, 35).items()}
    assert {tuple(r) for r in run_repeated_passages(spark, sf001).collect()} == want
