"""Line rules and vector search against plain computations."""

import os
import re
from collections import Counter

import numpy as np

from lakeworks.llm.line_rules import apply_line_rules, run_line_rules
from lakeworks.llm.vector_search import run_vector_search, search_block, top_matches


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_rules_on_whole_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = run_line_rules(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == \
            plain_counts(texts[r.doc_id])
        assert not (r.kept and r.base_failed)
        if r.doc_id in quality and not r.base_failed:
            assert r.kept == bool(quality[r.doc_id])


def test_rules_on_odd_rows(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    menu = "home | news | sport | weather"
    rows = [(1, None), (2, ""), (3, " \n \n"), (4, f"{prose}\n{menu}\nShort line\nShort line\n"), (5, "é" * 100_000),
            (6, "\n".join(f"a{i} | b{i} | c{i} | d{i}" for i in range(30)))]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in apply_line_rules(docs).collect()}
    assert [got[i].kept for i, _ in rows] == [False, False, False, True, False, False]
    assert got[1].text is None and got[4].text == f"{prose}\nShort line\n"
    for i, t in rows:
        assert tuple(got[i])[2:8] == plain_counts(t)
    assert apply_line_rules(docs.limit(0)).collect() == []


def test_menus_and_notices_are_removed(spark):
    # Made-up pages.
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(15)) + "." for i in range(20))
    menu = "\n".join(f"Entry {i}" for i in range(60))
    wide = "\n".join(f"Offers{i} Travel{i} Weather{i} Business{i} Sport{i} Music{i}" for i in range(20))
    notices = ["Click here to subscribe", "This site uses cookies to work better.", "Please enable JavaScript to go on.",
               "Read more", "one~~ two== three^^ four@@ five", "what?? no.. way?! stop,, here"]
    rows = [(1, menu), (2, wide), (3, "\n".join([prose, *notices])), (4, f"{prose}\nHome\n\nNews\nSport\nAbout us\nContact"),
            (5, f"{prose}\nI would like to read more.\nA short heading")]
    got = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i, _ in rows] == [False, False, True, True, True]
    assert got[3].text == prose and got[4].text.strip() == prose and got[5].text == rows[4][1]


def best(rows, queries, k=5):
    whole = {i: np.floor(np.array(v, float) * 256) for i, v in rows}
    out = set()
    for q in queries:
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    return out


def test_search_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    got = {tuple(r) for r in run_vector_search(spark, sf001).collect()}
    assert got == best(rows, [i for i, _ in rows if i % 50 == 0])


def test_search_ties_and_odd_vectors(spark):
    rows = [(i, [0.5, 0.25, 0.125]) for i in range(10)] + [(10, [1.0]), (11, [2.0]), (12, [])]
    bad = [(20, None), (21, [1.0, None, 1.0]), (22, [float("nan")] * 3), (23, [float("inf"), 0.0, 0.0]), (None, [1.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows + bad], "vec_id long, embedding array<double>, score int")
    assert {tuple(r) for r in top_matches(vectors, vectors).collect()} == best(rows, [i for i, _ in rows])
    assert top_matches(vectors.limit(0), vectors).collect() == []


def test_bounds_lose_nothing():
    rng = np.random.default_rng(4)
    for scale in (1, 1000):
        vectors = np.floor(rng.normal(0, 30, (3000, 20)) * scale + rng.normal(0, 60, (3000, 1)))
        rows, ids, scores = search_block(vectors[:40], np.arange(40), vectors, np.arange(3000), 5)
        for q in range(40):
            want = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
            assert [(-s, i) for s, i in zip(scores[rows == q].tolist(), ids[rows == q].tolist())] == want


def test_large_scores_are_exact(spark):
    rows = [(0, [10.0 ** 6 + 0.25, 3.0]), (1, [10.0 ** 6 + 0.5, 0.01]), (2, [10.0 ** 6 + 0.5, 0.02]), (3, [10.0 ** 15, 1.0]),
            (4, [-10.0 ** 15, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in rows}
    got = {(r.query_id, r.vec_id): r.score for r in top_matches(vectors, vectors).collect()}
    for (q, i), score in got.items():
        exact = sum(a * b for a, b in zip(whole[q], whole[i]))
        assert score == min(max(exact, -1 << 63), (1 << 63) - 1)
    assert len(got) == 20 and got[3, 4] == -1 << 63
