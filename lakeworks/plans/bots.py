"""Bot detection: tune a decision tree, a random forest and boosted trees by
cross-validated weighted F1, keep the family best on held-out rows, save its
whole pipeline (indexers included) and score every session with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.metrics import multiclass_metrics
from lakeworks.operators.models import (classifier_pipeline, grid, params_json,
                                        tune_cv, weighted_f1)
from lakeworks.operators.splits import random_split
from lakeworks.session import (code_fingerprint, input_fingerprint, job_dir, path_exists,
                               table_path, work_root)
from lakeworks.sources.tables import read_table

LABEL = "is_bot"
NUMERIC = ["duration", "item_info_events", "select_item_events", "make_order_events",
           "events_per_min"]
CATEGORICAL = ["user_type", "platform"]
# Search grids per model family.
GRIDS = {
    "tree": {"maxDepth": [3, 4], "maxBins": [6, 12], "minInfoGain": [0.05, 0.1]},
    "forest": {"maxDepth": [2, 3], "maxBins": [4, 5], "minInfoGain": [0.1, 0.15]},
    "boosted": {"maxDepth": [2, 4], "stepSize": [0.1, 0.2]},
}
SEED = 11


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def bot_model_path(spark: SparkSession, data_dir: str) -> str:
    """Pipeline folder keyed by the input files and the code that fits it."""
    key = f"{input_fingerprint(spark, [table_path(data_dir, 'web_sessions')])}-{code_fingerprint()}"
    return f"{work_root(spark)}/lakeworks/models/bot_pipeline-{key}"


def select_bot_model(spark: SparkSession, sessions: DataFrame, save_to: str,
                     folds: int = 3, parallelism: int = 4) -> DataFrame:
    """Hold out 20% of sessions, tune each family by k-fold weighted F1 on
    the rest, score each tuned family on the held-out rows, save the best
    family's fitted pipeline to ``save_to`` and report every family."""
    work_root(spark)  # the split is checkpointed into the shared work folder
    split = random_split(sessions, [0.8, 0.2], SEED, names=("fit", "holdout"), name="_part")
    fit = split.where(F.col("_part") == "fit").drop("_part").checkpoint()
    holdout = split.where(F.col("_part") == "holdout").drop("_part").checkpoint()
    rows, models = [], {}
    for family in ("tree", "forest", "boosted"):
        pipe = classifier_pipeline(LABEL, NUMERIC, CATEGORICAL, family, seed=SEED)
        est = pipe.getStages()[-1]
        maps = grid(est, GRIDS[family])
        cv = tune_cv(pipe, maps, fit, weighted_f1(LABEL), folds, SEED, parallelism)
        best_i = max(range(len(maps)), key=lambda i: cv.avgMetrics[i])
        scored = cv.bestModel.transform(holdout)
        val_f1 = multiclass_metrics(scored, LABEL, "prediction").first()["weighted_f1"]
        chosen_params = {p: v for p, v in maps[best_i].items()}
        rows.append((family, params_json(chosen_params), float(cv.avgMetrics[best_i]), float(val_f1)))
        models[family] = cv.bestModel
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    models[rows[best][0]].write().overwrite().save(save_to)
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "model_family string, params string, cv_f1 double, "
                                 "validation_f1 double, chosen boolean")


def run_bot_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_bot_model(spark, read_sessions(spark, data_dir), bot_model_path(spark, data_dir))


def score_sessions(spark: SparkSession, sessions: DataFrame, model_path: str, target: str) -> DataFrame:
    """Score every session with the saved pipeline and write (session_id,
    prediction) as Parquet, overwriting; returns the written table."""
    model = PipelineModel.load(model_path)
    model.transform(sessions).select("session_id", "prediction") \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the saved bot pipeline of this data (selecting it first if
    no pipeline has been saved yet)."""
    path = bot_model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        run_bot_model_selection(spark, data_dir)
    return score_sessions(spark, read_sessions(spark, data_dir), path, job_dir(spark, "bot_scores"))

