"""Runs of repeated words against a brute-force search."""

import random

import numpy as np
import pytest

from lakeworks.llm.periodic_runs import block_recurrences, find_runs, periodic_runs, run_digests


def brute(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                runs.append((start, length, q))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def random_words(rng):
    letters, words = rng.choice([1, 2, 2, 3, 5]), []
    for _ in range(rng.randint(0, 5)):
        words += [rng.randint(1, letters) for _ in range(rng.randint(1, 14))] * rng.randint(1, 7)
        words = words[:len(words) - rng.randint(0, 3)]
    return words


def test_matches_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = random_words(rng)
        assert find_runs(np.array(words, np.int64)) == brute(words)


@pytest.mark.parametrize("size", [2, 8, 64])
def test_recurrences_are_exact(size):
    ids = np.random.default_rng(size).integers(1, 3, 500).astype(np.uint64)
    starts = np.arange(0, 500 // size * size, size)
    nearest, farthest = size // 2 + 1, size + size // 2
    got = sorted(zip(*(a.tolist() for a in block_recurrences(ids, starts, size, nearest, farthest))))
    assert got == [(s, d) for s in starts.tolist() for d in range(nearest, farthest + 1)
                   if s + d + size <= 500 and (ids[s:s + size] == ids[s + d:s + d + size]).all()]


def test_long_texts_of_one_word_and_of_nested_repeats():
    assert find_runs(np.ones(200_000, np.int64)) == [(0, 200_000, 1)]
    nested = np.tile(np.append(np.ones(300, np.int64), 2), 9)
    assert find_runs(nested) == sorted([(301 * i, 300, 1) for i in range(9)] + [(0, 2709, 301)],
                                       key=lambda r: (r[0], r[2]))


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "a a a a a a", "é " * 3000, "x" * 100_000]
    texts += [" ".join(map(str, random_words(rng))) for _ in range(300)]
    rows = [(i, t, "mine", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string, runs int")
    got = periodic_runs(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        words = (texts[r.doc_id] or "").split()
        runs = brute(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words) and r.starts == "mine"
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "x"), (3, "p q " * 5)],
                                 "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in run_digests(docs).collect()}
    assert rows == {1: (2, 0, 6, 1, 6000), 2: (0, None, None, None, None), 3: (1, 0, 10, 2, 5000)}
