"""Applying a small single-machine model to a large table in Arrow batches,
and a Gaussian naive Bayes classifier whose sufficient statistics Spark
aggregates, so fitting never needs the rows on one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import ship_package


class GaussianNB:
    """Per-class priors, means and variances; predicts the class of highest
    log posterior."""

    def __init__(self, classes, priors, means, variances, smoothing: float = 1e-9):
        self.classes = np.asarray(classes)
        self.log_prior = np.log(np.asarray(priors, dtype=float))
        self.means = np.asarray(means, dtype=float)
        var = np.asarray(variances, dtype=float)
        self.var = var + smoothing * max(float(var.max()), 1e-12)

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        ll = -0.5 * (np.log(2 * np.pi * self.var).sum(axis=1)[None, :]
                     + (((X[:, None, :] - self.means[None, :, :]) ** 2) / self.var[None, :, :]).sum(axis=2))
        return self.classes[np.argmax(ll + self.log_prior[None, :], axis=1)]

    def to_dict(self) -> dict:
        return {"classes": self.classes.tolist(), "log_prior": self.log_prior.tolist(),
                "means": self.means.tolist(), "var": self.var.tolist()}

    @classmethod
    def from_dict(cls, d: dict) -> "GaussianNB":
        return cls(d["classes"], np.exp(d["log_prior"]), d["means"], d["var"], smoothing=0.0)


def fit_gaussian_nb(df: DataFrame, vector_col: str, label: str) -> GaussianNB:
    """Class counts, means and variances of an array column, aggregated by
    Spark per (class, position); only the k x d statistics reach the driver."""
    df = df.where(F.col(label).isNotNull() & F.col(vector_col).isNotNull())
    long = df.select(F.col(label).alias("_c"), F.posexplode(vector_col).alias("_i", "_v"))
    stats = long.groupBy("_c", "_i").agg(F.avg("_v").alias("m"), F.var_pop("_v").alias("v"))
    counts = {r["_c"]: r["n"] for r in df.groupBy(F.col(label).alias("_c"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = stats.collect()
    classes = sorted(counts)
    d = max(r["_i"] for r in rows) + 1
    means = np.zeros((len(classes), d))
    var = np.zeros((len(classes), d))
    pos = {c: i for i, c in enumerate(classes)}
    for r in rows:
        means[pos[r["_c"]], r["_i"]] = r["m"]
        var[pos[r["_c"]], r["_i"]] = r["v"] or 0.0
    total = sum(counts.values())
    return GaussianNB(classes, [counts[c] / total for c in classes], means, var)


_LOADED: dict = {}


def score_local_model(df: DataFrame, load_model: Callable[[], object], features: str | Column,
                      key: str, return_type: T.DataType = T.IntegerType()) -> Column:
    """A column of ``model.predict`` over Arrow batches of ``features`` (an
    array column).  ``load_model`` runs at most once per Python worker: the
    model is cached in the worker process under ``key`` and reused by every
    later batch and task."""
    ship_package(df.sparkSession)

    @F.pandas_udf(return_type)
    def _predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _LOADED.get(key)
        if model is None:
            model = _LOADED[key] = load_model()
        for s in batches:
            ok = s.map(lambda v: v is not None and len(v) > 0).to_numpy(dtype=bool)
            out = pd.Series([None] * len(s), dtype="object")
            if ok.any():
                X = np.vstack([np.asarray(v, dtype=float) for v in s[ok]])
                out[ok] = model.predict(X)
            yield out

    return _predict(F.col(features) if isinstance(features, str) else features)
