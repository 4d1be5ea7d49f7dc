"""Near-duplicate classes against all pairs, and the estimate of similarity."""

import os
import random

import numpy as np

from lakeworks.llm.near_duplicates import duplicate_classes, prob_min_hash, run_near_duplicates


def shingle_set(text):
    w = (text or "").encode().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    """Smallest id of each row's group, comparing all pairs of texts that share
    a shingle."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    where = {}
    for k, (_, s) in enumerate(sets):
        seen = {}
        for x in s:
            for other in where.setdefault(x, []):
                seen[other] = seen.get(other, 0) + 1
            where[x].append(k)
        for other, n in seen.items():
            if n >= 0.8 * (len(s) + len(sets[other][1]) - n):
                root[find(k)] = find(other)
    low = {}
    for k, (i, _) in enumerate(sets):
        low[find(k)] = min(low.get(find(k), i), i)
    return {i: low[find(k)] for k, (i, _) in enumerate(sets)}


def test_signature_estimates_probability_jaccard():
    rng = np.random.default_rng(1)
    element = rng.integers(1, 1 << 63, 60).astype(np.uint64)
    weights = [rng.integers(0, 5, 60).astype(float) for _ in range(2)]
    owner = np.concatenate([np.full((w > 0).sum(), k) for k, w in enumerate(weights)])
    signature = prob_min_hash(owner, np.concatenate([element[w > 0] for w in weights]),
                              np.concatenate([w[w > 0] for w in weights]), 2, 20_000)
    x, y = weights
    both = (x > 0) & (y > 0)
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.015


def test_groups_of_edited_copies(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for size, length in ((1, 60), (2, 60), (3, 90), (40, 80), (300, 150), (5, 6), (1, 3)):
        base = rng.choices(words, k=length)
        for copy in range(size):
            text = list(base)
            for _ in range(rng.randint(0, 5) if copy else 0):
                text[rng.randrange(length)] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == brute(rows)


def test_equal_sets_with_different_counts(spark):
    rows = []
    for k in range(12):
        refrain, rest = " ".join(f"r{k}x{i}" for i in range(10)), " ".join(f"w{k}x{i}" for i in range(200))
        rows += [(2 * k, f"{refrain} {refrain} {rest}"), (2 * k + 1, f"{refrain} " * 100 + rest)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == {i: i - i % 2 for i, _ in rows}


def test_odd_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (4, " \n"), (5, "a b"), (6, "a b"), (6, "a b"), (None, "a b"), (None, "c"),
            (9, "é " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.class_id or 0) for r in duplicate_classes(docs).collect()))
    assert got == [(0, 0), (0, 5), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (6, 5), (9, 9)]
    assert duplicate_classes(docs.limit(0)).collect() == []


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    assert {r.doc_id: r.class_id for r in run_near_duplicates(spark, sf001).collect()} == \
        {i: c if (t or "").strip() else i for (i, t), c in zip(rows, map(brute(rows).get, [i for i, _ in rows]))}
