"""Many boosted-tree settings fitted side by side, one Spark task each.

Comparing settings or cross-validation folds needs many independent fits of
up to thousands of small trees, where starting Spark jobs per tree would cost
far more than the fitting.  So the labelled rows are fitted on a bounded
sample (``max_fit_rows``, all rows when there are fewer), broadcast once, and
each task fits one setting on it.  Scoring then covers every row."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.boosting import BoostedModel
from lakeworks.session import ship_package


@dataclass
class Trial:
    """One fit: rows of ``held_group`` are left out, and with ``patience``
    their loss decides when to stop."""
    held_group: int
    rounds: int
    depth: int
    weighted: bool = True
    patience: int | None = None
    step: float = 0.03
    min_rows: int = 20
    bins: int = 64
    subsample: float = 0.7
    seed: int = 1


def _grow(codes, edges, grad, hess, used, depth, min_rows, columns):
    """One regression tree on binned columns, grown level by level.  Returns
    its nodes and the leaf value of every row."""
    n_bins = max(len(e) for e in edges) + 1
    nodes, at, level = {}, np.zeros(len(grad), dtype=np.int64), [0]
    for left_levels in range(depth, -1, -1):
        first, k = level[0], len(level)
        rows = np.flatnonzero(at >= first)
        slot = at[rows] - first
        g, h, n = (np.bincount(slot, v[rows], k) for v in (grad, hess, used))
        value = g / (h + 1.0)
        for i, node in enumerate(level):
            nodes[node] = {"value": float(value[i]), "left": -1, "right": -1, "feature": -1,
                           "spec": [], "categorical": False, "cover": float(n[i])}
        if not left_levels:
            break
        best = np.full(k, 1e-9)
        column, cut = np.full(k, -1), np.zeros(k, dtype=np.int64)
        for c in columns:
            key = slot * n_bins + codes[rows, c]
            gl, hl, nl = (np.bincount(key, v[rows], k * n_bins).reshape(k, n_bins).cumsum(axis=1)
                          for v in (grad, hess, used))
            gain = gl ** 2 / (hl + 1) + (g[:, None] - gl) ** 2 / (h[:, None] - hl + 1) \
                - (g ** 2 / (h + 1))[:, None]
            gain[(nl < min_rows) | (n[:, None] - nl < min_rows)] = 0
            where = gain.argmax(axis=1)
            top = gain[np.arange(k), where]
            better = top > best
            best[better], column[better], cut[better] = top[better], c, where[better]
        split = np.flatnonzero(column >= 0)
        if not len(split):
            break
        child = np.full(k, -1)
        child[split] = first + k + 2 * np.arange(len(split))
        for i in split:
            nodes[level[i]].update(left=int(child[i]), right=int(child[i]) + 1, feature=int(column[i]),
                                   spec=[float(edges[column[i]][cut[i]])])
        moving = child[slot] >= 0
        rows, slot = rows[moving], slot[moving]
        at[rows] = child[slot] + (codes[rows, column[slot]] > cut[slot])
        level = list(range(first + k, first + k + 2 * len(split)))
    leaf = np.array([nodes[i]["value"] for i in range(len(nodes))])
    return nodes, leaf[at]


def fit_trial(x: np.ndarray, y: np.ndarray, w: np.ndarray, group: np.ndarray, trial: Trial) -> dict:
    """Boost on the rows outside the held group: Newton steps on the log
    loss, a row sample and about sqrt(features) columns per tree."""
    rng = np.random.default_rng(trial.seed)
    held = group == trial.held_group
    w = w if trial.weighted else np.ones(len(y))
    shares = np.linspace(0, 1, trial.bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[~held, c], shares)) for c in range(x.shape[1])]
    codes = np.column_stack([np.searchsorted(e, x[:, c]) for c, e in enumerate(edges)])
    positive, negative = (w * y)[~held].sum(), (w * (1 - y))[~held].sum()
    base = float(np.log(positive / negative)) if positive > 0 and negative > 0 else 0.0
    margin, trees, best, best_round = np.full(len(y), base), [], np.inf, 0
    n_columns = int(np.ceil(np.sqrt(x.shape[1])))
    for r in range(1, trial.rounds + 1):
        p = 1 / (1 + np.exp(-margin))
        used = ((rng.random(len(y)) < trial.subsample) & ~held).astype(float)
        columns = rng.choice(x.shape[1], n_columns, replace=False)
        nodes, leaf = _grow(codes, edges, used * w * (y - p), used * w * p * (1 - p), used,
                            trial.depth, trial.min_rows, columns)
        trees.append({"weight": trial.step, "nodes": nodes})
        margin += trial.step * leaf
        if trial.patience and held.any():
            loss = (w * np.logaddexp(0, np.where(y == 1, -margin, margin)))[held].sum()
            if loss < best:
                best, best_round = loss, r
            if r - best_round >= trial.patience:
                break
    return {"base": base, "trees": trees[:best_round or None]}


def fit_trials(df: DataFrame, features: str, label: str, weight: str, group: str,
               trials: list[Trial], max_fit_rows: int = 50_000) -> list[BoostedModel]:
    """Fit every trial; models come back in the order of ``trials``.

    At most ``max_fit_rows`` rows, picked by a hash of their content, are
    fitted on: that bounds the broadcast and each task's memory."""
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"),
                     F.col(weight).cast("double").alias("w"), F.col(group).cast("int").alias("g"))
    sample = rows.orderBy(F.xxhash64("x", "y"), "x", "y", "g").limit(max_fit_rows).toPandas()
    shared = spark.sparkContext.broadcast(
        (np.vstack(sample["x"]), *(sample[c].to_numpy() for c in ("y", "w", "g"))))
    settings = [asdict(t) for t in trials]

    def fit(batches):
        for batch in batches:
            for i in batch["id"]:
                yield pd.DataFrame({"id": [i], "model": [
                    json.dumps(fit_trial(*shared.value, Trial(**settings[i])))]})

    # one partition, and so one task, per trial
    fitted = spark.range(0, len(trials), 1, len(trials)).mapInPandas(fit, "id long, model string")
    models = []
    for row in sorted(fitted.collect()):
        model = json.loads(row["model"])
        trees = [{"weight": t["weight"], "nodes": {int(k): v for k, v in t["nodes"].items()}}
                 for t in model["trees"]]
        models.append(BoostedModel(path="", base=model["base"], step=trials[row["id"]].step,
                                   rounds=len(trees), trees=trees))
    return models
