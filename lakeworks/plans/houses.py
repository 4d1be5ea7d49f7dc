"""House prices: a regression tree of the price per unit area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.models import fit_regressor
from lakeworks.operators.splits import random_split
from lakeworks.sources.tables import read_table

FEATURES = ["house_age", "distance_to_transit", "convenience_stores"]


def run_house_price_tree(spark: SparkSession, data_dir: str, depth: int = 5, seed: int = 11) -> DataFrame:
    """Predict each home's price per unit area from its age, the distance to
    transit and the stores nearby.

    The tree learns from four fifths of the homes with a known price and all
    features; a home listed twice counts once, and the house id decides its
    part.  Returns the other fifth with real and predicted prices."""
    homes = read_table(spark, data_dir, "houses").select("house_id", *FEATURES, "price_per_area") \
        .dropna().dropDuplicates(["house_id"])
    split = random_split(homes, [0.8, 0.2], seed, key=["house_id"])
    # a few extreme prices would otherwise get leaves of their own
    model = fit_regressor(split.where("split = 'train'"), "price_per_area", FEATURES, seed, maxDepth=depth,
                          minInstancesPerNode=10)
    return model.transform(split.where(F.col("split") == "test")) \
        .select("house_id", *FEATURES, "price_per_area", F.col("prediction").alias("predicted_price"))
