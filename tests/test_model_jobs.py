"""Bot selection and scoring, driver risk runs and stages, the
single-machine classifier, and the regression tree."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.local_model import GaussianNB
from lakeworks.operators.metrics import multiclass_metrics
from lakeworks.operators.models import fit_regressor, latest_in_stage
from lakeworks.plans import bots, drivers, local_scoring


def test_bot_selection_and_scoring(spark, sf001):
    sel = bots.run_bot_model_selection(spark, sf001).collect()
    assert sorted(r.model_family for r in sel) == ["boosted", "forest", "tree"]
    chosen = [r for r in sel if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_f1 == max(r.validation_f1 for r in sel)
    scores = bots.run_score_sessions(spark, sf001)
    sessions = bots.read_sessions(spark, sf001)
    assert scores.count() == sessions.count()
    joined = sessions.select("session_id", "is_bot").dropDuplicates(["session_id"]) \
        .join(scores, "session_id")
    f1 = multiclass_metrics(joined, "is_bot", "prediction").first().weighted_f1
    assert f1 >= 0.95
    again = bots.run_score_sessions(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scores.collect()))


def test_driver_runs_and_production_stage(spark, sf001, scratch):
    store = f"{scratch}/store"
    d = drivers.read_drivers(spark, sf001)
    rows, v1 = drivers.train_driver_risk(spark, d, store, "run-a")
    got = {r.metric: r.value for r in rows.collect()}
    assert set(got) == {"f1", "weighted_precision", "weighted_recall", "accuracy"}
    try:
        latest_in_stage(spark, store, drivers.MODEL_NAME)
        raise AssertionError("no version is in Production yet")
    except LookupError:
        pass
    _, v2 = drivers.train_driver_risk(spark, d, store, "run-b")
    drivers.promote(spark, store, v1)
    drivers.promote(spark, store, v2)
    assert latest_in_stage(spark, store, drivers.MODEL_NAME).endswith(f"v{v2}")
    fresh = f"{scratch}/no-store-yet"
    os.makedirs(fresh)
    os.symlink(f"{sf001}/driver_profiles.parquet", f"{fresh}/driver_profiles.parquet")
    with pytest.raises(LookupError):
        drivers.run_driver_risk_scoring(spark, fresh)
    scored = drivers.run_driver_risk_release(spark, sf001)
    assert scored.count() == d.count()
    acc = scored.join(d, "driver_id").agg(
        F.avg((F.col("prediction") == F.col("has_car_accident")).cast("double"))).first()[0]
    majority = d.agg(F.avg(1 - F.col("has_car_accident"))).first()[0]
    assert acc >= majority


def test_local_model_matches_single_machine(spark, sf001):
    data = local_scoring.embedding_split(spark, sf001)
    model = local_scoring.fit_embedding_model(data)
    got = local_scoring.run_score_local_model(spark, sf001).collect()
    rows = data.collect()
    assert len(got) == len(rows)
    X = np.array([r.x for r in rows])
    expect = dict(zip([r.vec_id for r in rows], model.predict(X)))
    assert all(expect[r.vec_id] == r.prediction for r in got)
    again = local_scoring.run_score_local_model(spark, sf001)
    assert sorted(map(tuple, again.repartition(3).collect())) == sorted(map(tuple, got))


def test_local_model_beats_majority_on_separable_rows(spark):
    # made-up 8-dimensional points in three shifted clusters, unevenly sized
    from lakeworks.operators.local_model import fit_gaussian_nb, score_local_model
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        c = 0 if i < 300 else 1 if i < 480 else 2
        rows.append((i, (rng.normal(size=8) + 3 * c).tolist(), c))
    df = spark.createDataFrame(rows, "vec_id long, x array<double>, label int")
    fit = df.where(F.col("vec_id") % 4 != 0)
    held = df.where(F.col("vec_id") % 4 == 0)
    model = fit_gaussian_nb(fit, "x", "label")
    scored = held.select("label", score_local_model(held, lambda: model, "x", "case").alias("p"))
    acc = scored.agg(F.avg((F.col("p") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.5


def test_naive_bayes_on_separable_points():
    m = GaussianNB([0, 1], [0.5, 0.5], [[0.0, 0.0], [5.0, 5.0]], [[1.0, 1.0], [1.0, 1.0]])
    assert list(m.predict(np.array([[0.1, -0.2], [4.8, 5.3]]))) == [0, 1]


def test_regression_tree_fits_a_step(spark):
    # made-up house rows: price per area falls with distance to transit
    rows = [(float(a), float(d), s, 60.0 if d < 500 else 20.0)
            for a in range(5) for d in (100, 300, 900, 1500) for s in (1, 4)]
    df = spark.createDataFrame(rows, "house_age double, distance double, stores int, price double")
    model = fit_regressor(df, "price", ["house_age", "distance", "stores"], maxDepth=3)
    preds = model.transform(df).select("price", "prediction").collect()
    assert all(abs(r.price - r.prediction) < 1e-9 for r in preds)
