"""Spark ML model operators: classifier and regressor pipelines, boosted
trees with class weights and validation-based stopping, grid search by
cross-validation or a single hold-out, side-by-side selection, and a
file-based model store with versions and stages."""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.features import assemble_features
from lakeworks.session import path_exists

FAMILIES = {"tree": DecisionTreeClassifier, "forest": RandomForestClassifier, "boosted": GBTClassifier}


def classifier_pipeline(label: str, numeric: Sequence[str], categorical: Sequence[str],
                        kind: str = "tree", **params) -> Pipeline:
    """Indexers, assembler and a decision tree, random forest or boosted
    trees classifier, as one unfitted pipeline."""
    est = FAMILIES[kind](labelCol=label, featuresCol="features", **params)
    return Pipeline(stages=assemble_features(numeric, categorical) + [est])


def fit_classifier(df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str],
                   kind: str = "tree", **params) -> PipelineModel:
    return classifier_pipeline(label, numeric, categorical, kind, **params).fit(df)


def fit_boosted(df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str],
                weight_col: str | None = None, validation_col: str | None = None,
                **params) -> PipelineModel:
    """Binary gradient-boosted trees (log loss).  With ``weight_col`` rows are
    weighted; with ``validation_col`` rows flagged true are only used to stop
    adding trees once their loss no longer improves."""
    extra = dict(params)
    if weight_col:
        extra["weightCol"] = weight_col
    if validation_col:
        extra["validationIndicatorCol"] = validation_col
    return classifier_pipeline(label, numeric, categorical, "boosted", **extra).fit(df)


def fit_regressor(df: DataFrame, label: str, features: Sequence[str], seed: int = 1,
                  **params) -> PipelineModel:
    """Regression tree on numeric features."""
    from pyspark.ml.feature import VectorAssembler
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"),
                            DecisionTreeRegressor(labelCol=label, featuresCol="features", seed=seed,
                                                  **params)]).fit(df)


def weighted_f1(label: str, prediction: str = "prediction", weight: str | None = None):
    kw = {"weightCol": weight} if weight else {}
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                             metricName="f1", **kw)


def grid(estimator, values: dict[str, Sequence]) -> list:
    """Parameter maps for every combination of ``values`` (names of the
    estimator's params)."""
    b = ParamGridBuilder()
    for name, vals in values.items():
        b = b.addGrid(estimator.getParam(name), list(vals))
    return b.build()


def tune_cv(pipeline: Pipeline, param_maps: list, df: DataFrame, evaluator, folds: int = 3,
            seed: int = 1, parallelism: int = 2, fold_col: str | None = None):
    """k-fold grid search; returns the CrossValidatorModel (best model refit
    on all of ``df``, and the mean metric per grid point)."""
    kw = {"foldCol": fold_col} if fold_col else {}
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=param_maps, evaluator=evaluator,
                        numFolds=folds, seed=seed, parallelism=parallelism, **kw)
    return cv.fit(df)


def tune_holdout(pipeline: Pipeline, param_maps: list, df: DataFrame, evaluator,
                 train_ratio: float = 0.8, seed: int = 1, parallelism: int = 2):
    """The same search on one train/validation split."""
    tvs = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=param_maps, evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed, parallelism=parallelism)
    return tvs.fit(df)


def params_json(param_map: dict) -> str:
    """A grid point as JSON text {param name: value}."""
    return json.dumps({p.name: v for p, v in sorted(param_map.items(), key=lambda kv: kv[0].name)},
                      sort_keys=True)


def select_best(scores: DataFrame, metric: str, order_col: str) -> DataFrame:
    """Flag ``chosen`` on the row with the highest ``metric`` (first by
    ``order_col`` on ties)."""
    best = scores.agg(F.max_by(order_col, F.struct(F.col(metric), -F.col(order_col))).alias("_b"))
    return scores.crossJoin(F.broadcast(best)).withColumn(
        "chosen", F.col(order_col) == F.col("_b")).drop("_b")


# ---- model store: versions, stages, run records -------------------------------------------

def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def save_model_version(spark: SparkSession, model: PipelineModel, store: str, name: str,
                       run_id: str) -> int:
    """Save a fitted pipeline as the next version of ``name`` and record the
    version with no stage.  Returns the version number."""
    versions = f"{store}/versions"
    latest = 0
    if path_exists(spark, versions):
        latest = spark.read.parquet(versions).where(F.col("name") == name) \
            .agg(F.max("version")).first()[0] or 0
    version = int(latest) + 1
    path = f"{store}/models/{name}/v{version}"
    model.write().overwrite().save(path)
    spark.createDataFrame([(name, version, run_id, path, _now())],
                          "name string, version int, run_id string, path string, created_at string") \
        .write.mode("append").parquet(versions)
    set_stage(spark, store, name, version, "None")
    return version


def set_stage(spark: SparkSession, store: str, name: str, version: int, stage: str) -> None:
    """Record a stage transition (append-only; the latest record wins)."""
    spark.createDataFrame([(name, int(version), stage, _now())],
                          "name string, version int, stage string, changed_at string") \
        .write.mode("append").parquet(f"{store}/stages")


def latest_in_stage(spark: SparkSession, store: str, name: str, stage: str = "Production") -> str:
    """Path of the newest version of ``name`` whose current stage is
    ``stage``; raises when there is none."""
    missing = LookupError(f"no version of model '{name}' is in stage '{stage}'")
    if not path_exists(spark, f"{store}/stages"):
        raise missing
    stages = spark.read.parquet(f"{store}/stages").where(F.col("name") == name)
    current = stages.groupBy("version").agg(F.max_by("stage", "changed_at").alias("stage"))
    versions = spark.read.parquet(f"{store}/versions").where(F.col("name") == name)
    hit = current.where(F.col("stage") == stage).join(versions, "version") \
        .agg(F.max_by("path", "version").alias("path")).first()
    if hit is None or hit["path"] is None:
        raise missing
    return hit["path"]


def record_run(spark: SparkSession, store: str, run_id: str, params: dict, metrics: dict) -> None:
    """Append a run's parameters and metrics to the run tables."""
    now = _now()
    spark.createDataFrame([(run_id, k, json.dumps(v), now) for k, v in params.items()],
                          "run_id string, param string, value string, logged_at string") \
        .write.mode("append").parquet(f"{store}/run_params")
    spark.createDataFrame([(run_id, k, float(v), now) for k, v in metrics.items()],
                          "run_id string, metric string, value double, logged_at string") \
        .write.mode("append").parquet(f"{store}/run_metrics")


def batch_score(df: DataFrame, model_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Load a saved pipeline and score a table; returns ``keep`` columns and
    the prediction (all columns when ``keep`` is empty)."""
    model = PipelineModel.load(model_path)
    scored = model.transform(df)
    return scored.select(*keep, "prediction") if keep else scored


def score_with_stage(spark: SparkSession, df: DataFrame, store: str, name: str,
                     keep: Sequence[str] = (), stage: str = "Production") -> DataFrame:
    """Score with the newest model version in ``stage`` (an error if none)."""
    return batch_score(df, latest_in_stage(spark, store, name, stage), keep)
