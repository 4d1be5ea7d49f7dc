"""A small classifier fitted on one machine, applied to every row of a large
table in Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.local_model import GaussianNB, fit_gaussian_nb, score_local_model
from lakeworks.operators.splits import random_split
from lakeworks.sources.tables import read_table

SEED = 3


def embedding_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as double arrays with a repeatable 75/25 fit/held-out label."""
    e = read_table(spark, data_dir, "embeddings")
    e = e.select("vec_id", F.col("embedding").cast("array<double>").alias("x"), "label")
    return random_split(e, [0.75, 0.25], SEED, names=("fit", "held"), key=["vec_id"], name="part")


def fit_embedding_model(data: DataFrame) -> GaussianNB:
    """Fit the classifier on the 'fit' rows from Spark-aggregated statistics."""
    return fit_gaussian_nb(data.where(F.col("part") == "fit"), "x", "label")


def run_score_local_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 75% of the embeddings, broadcast the fitted model and predict
    every row; the model is rebuilt at most once per Python worker."""
    data = embedding_split(spark, data_dir)
    model = fit_embedding_model(data)
    bc = spark.sparkContext.broadcast(model.to_dict())
    key = f"embedding-nb-{bc._jbroadcast.id()}"

    def load():
        return GaussianNB.from_dict(bc.value)

    return data.select("vec_id", score_local_model(data, load, "x", key).alias("prediction"))
