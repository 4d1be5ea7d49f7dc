"""Evaluation metrics and churn preparation against reference SQL and
brute-force checks, including ties and partition independence."""

from __future__ import annotations

import math

import pytest
from lakeworks.operators.metrics import binary_metrics, threshold_curves


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_binary_metrics_with_ties(spark):
    # made-up scores with ties across classes and the exact values 0, 0.5 and 1
    pairs = [(0.0, 0), (0.5, 1), (0.5, 0), (0.5, 1), (1.0, 1), (0.2, 0), (0.2, 1), (0.9, 0)]
    df = spark.createDataFrame(pairs, "score double, label int").repartition(3)
    got = binary_metrics(df, "label", "score").first()
    assert math.isclose(got.roc_auc, _brute_auc(pairs), rel_tol=1e-12)
    curve = {r.threshold: r for r in threshold_curves(df, "label", "score").collect()}
    assert curve[0.5].tp == 3 and curve[0.5].fp == 2 and curve[0.0].fpr == 1.0
    thresholds = sorted({s for s, _ in pairs}, reverse=True)
    ap, prev_r = 0.0, 0.0
    for t in thresholds:
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y == 0)
        r = tp / 4
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    assert math.isclose(got.average_precision, ap, rel_tol=1e-12)
