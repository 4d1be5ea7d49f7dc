"""Resampling towards a target against a plain version of its rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

from lakeworks.llm.target_resampling import resample, run_target_resampling


def plain(docs, target, percent=25, seed=7, min_words=20, buckets=10_000):
    def words(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def features(text):
        w = words(text)
        return [crc32(f.encode()) % buckets for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    out = {}
    for i, text in docs:
        f = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in f]
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(f) if f else 0
        out[i] = [i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    ranked = sorted((i for i, text in docs if len(words(text)) >= min_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(ranked[:len(ranked) * percent // 100], 1):
        out[i][4] = rank
    return sorted(map(tuple, out.values()))


def test_matches_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "x9", "é", "ÉTÉ", "don't", "a-b", "!", "中文", "z"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(12)] + ["", " \r", "solo"]
    docs = [(0, None), (1, ""), (2, "\n\n"), (3, "w " * 50_000), (4, "\n".join(["same line here"] * 900))]
    docs += [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(5, 90)]
    target = [None, "alpha beta alpha", "été x9\nz"]
    df = spark.createDataFrame([(i, t, 1, "n") for i, t in docs], "doc_id long, text string, rank int, bucket string")
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(docs, target)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 10), (1, "a b " * 10), (None, None)], "doc_id long, text string")
    none = docs.limit(0).select("text")
    assert resample(docs.limit(0), none).collect() == []
    ranks = [r["rank"] for r in resample(docs, none, percent=100).collect()]
    assert sorted(ranks, key=str) == [1, 2, None]


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet"))
            .select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    assert sorted(map(tuple, run_target_resampling(spark, sf001).collect())) == plain(docs, target)
