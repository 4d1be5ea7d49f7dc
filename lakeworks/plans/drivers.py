"""Driver accident risk: tune boosted trees on a train/validation split,
evaluate on held-out drivers, record the run and save the pipeline as a new
model version; score drivers with the newest version in the Production
stage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.metrics import multiclass_metrics
from lakeworks.operators.models import (classifier_pipeline, grid, record_run, save_model_version,
                                        score_with_stage, set_stage, tune_holdout, weighted_f1)
from lakeworks.operators.splits import random_split
from lakeworks.session import job_dir, work_root
from lakeworks.sources.tables import read_table

LABEL = "has_car_accident"
NUMERIC = ["age", "driving_experience", "speeding_penalties", "parking_penalties",
           "total_car_accident"]
CATEGORICAL = ["sex", "car_class"]
MODEL_NAME = "driver_risk"
# Search grid of the boosted trees.
GRID = {"maxDepth": [3, 5], "maxIter": [20, 30], "maxBins": [16, 32]}
SEED = 5


def read_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_profiles")


def model_store(spark: SparkSession, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/lakeworks/model_store-{digest}"


def train_driver_risk(spark: SparkSession, drivers: DataFrame, store: str,
                      run_id: str | None = None) -> tuple[DataFrame, int]:
    """Hold out 20% of drivers for test, pick the grid point best on an
    80/20 split of the rest, refit it, evaluate on the test drivers, append
    the run's parameters and metrics, and save the pipeline as a new version
    (stage None).  Returns the metric rows and the version number."""
    work_root(spark)  # the split is checkpointed into the shared work folder
    run_id = run_id or uuid.uuid4().hex[:16]
    split = random_split(drivers, [0.8, 0.2], SEED, names=("fit", "test"), name="_part")
    fit = split.where(F.col("_part") == "fit").drop("_part").checkpoint()
    test = split.where(F.col("_part") == "test").drop("_part").checkpoint()
    pipe = classifier_pipeline(LABEL, NUMERIC, CATEGORICAL, "boosted", seed=SEED)
    maps = grid(pipe.getStages()[-1], GRID)
    tuned = tune_holdout(pipe, maps, fit, weighted_f1(LABEL), 0.8, SEED)
    best_i = max(range(len(maps)), key=lambda i: tuned.validationMetrics[i])
    m = multiclass_metrics(tuned.bestModel.transform(test), LABEL, "prediction").first()
    metrics = {"f1": m["weighted_f1"], "weighted_precision": m["weighted_precision"],
               "weighted_recall": m["weighted_recall"], "accuracy": m["accuracy"]}
    params = {p.name: v for p, v in maps[best_i].items()}
    record_run(spark, store, run_id, params, metrics)
    version = save_model_version(spark, tuned.bestModel, store, MODEL_NAME, run_id)
    rows = spark.createDataFrame([(run_id, k, float(v)) for k, v in metrics.items()],
                                 "run_id string, metric string, value double")
    return rows, version


def run_driver_risk_training(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = train_driver_risk(spark, read_drivers(spark, data_dir), model_store(spark, data_dir))
    return rows


def promote(spark: SparkSession, store: str, version: int, stage: str = "Production") -> None:
    """Move a model version to a stage (the deliberate, manual step)."""
    set_stage(spark, store, MODEL_NAME, version, stage)


def run_driver_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every driver with the newest Production version of the store
    kept for this data and write the predictions as Parquet.  Without a
    Production version the job fails with a ``LookupError``."""
    drivers = read_drivers(spark, data_dir)
    target = job_dir(spark, "driver_scores")
    score_with_stage(spark, drivers, model_store(spark, data_dir), MODEL_NAME, keep=["driver_id"]) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_driver_risk_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole release: train a new version, promote it to Production and
    run the scoring job with it."""
    store = model_store(spark, data_dir)
    _, version = train_driver_risk(spark, read_drivers(spark, data_dir), store)
    promote(spark, store, version)
    return run_driver_risk_scoring(spark, data_dir)
