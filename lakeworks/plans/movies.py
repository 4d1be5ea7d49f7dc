"""Recommender jobs over explicit movie ratings: pairwise similarity,
neighbours of one movie and of every movie, recommendations per user, and
rating splits and errors for offline evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.recommend import neighbours, predict_ratings, recommend_items
from lakeworks.operators.similarity import (item_similarity, latest_ratings, similar_items_all,
                                            similar_to_item, stored_ratings)
from lakeworks.operators.splits import block_folds, per_user_holdout
from lakeworks.session import job_dir, passing_storage, work_root
from lakeworks.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

_KEPT = """kept AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
  FROM movie_ratings GROUP BY 1, 2)"""

_SIMILARITY = """sim AS (
  SELECT a.movie_id AS movie1, b.movie_id AS movie2,
         coalesce(sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))),
                  0) AS score,
         count(*) AS co_raters, avg(a.rating) AS mean_rating1, avg(b.rating) AS mean_rating2
  FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2)"""

ITEM_SIMILARITY_SQL = f"WITH {_KEPT},\n{_SIMILARITY}\nSELECT * FROM sim"

SIMILAR_MOVIES_SQL = f"""WITH {_KEPT},
{_SIMILARITY},
c AS (
  SELECT movie2 AS movie_id, score, co_raters, mean_rating2 AS mean_rating FROM sim WHERE movie1 = 7
  UNION ALL
  SELECT movie1, score, co_raters, mean_rating1 FROM sim WHERE movie2 = 7),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, co_raters DESC, movie_id) AS INTEGER) AS rank, *
  FROM c WHERE score > 0.97 AND co_raters > 50 AND mean_rating > 4)
SELECT r.rank, r.movie_id, t.title, r.score, r.co_raters, r.mean_rating
FROM r LEFT JOIN movie_titles t ON t.movie_id = r.movie_id WHERE r.rank <= 10"""

SIMILAR_MOVIES_ALL_SQL = f"""WITH {_KEPT},
{_SIMILARITY},
c AS (
  SELECT movie1 AS movie_id, movie2 AS similar_id, score, co_raters FROM sim
  WHERE score > 0.97 AND co_raters > 50
  UNION ALL
  SELECT movie2, movie1, score, co_raters FROM sim WHERE score > 0.97 AND co_raters > 50),
r AS (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id
                                           ORDER BY score DESC, co_raters DESC, similar_id) AS INTEGER)
           AS rank, similar_id, score, co_raters
  FROM c)
SELECT * FROM r WHERE rank <= 10"""

PER_USER_HOLDOUT_SQL = """WITH r AS (
  SELECT user_id, movie_id, rating, rated_at,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS INTEGER)
           AS position
  FROM movie_ratings)
SELECT *, CASE WHEN position BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split FROM r"""

BLOCK_FOLDS_SQL = """WITH r AS (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) - 1 AS p,
         count(*) OVER () AS n
  FROM movie_ratings),
s AS (SELECT *, n // 5 AS q, n % 5 AS rm FROM r)
SELECT user_id, movie_id, rating, rated_at,
       CAST(CASE WHEN p < rm * (q + 1) THEN p // (q + 1) + 1
                 ELSE rm + (p - rm * (q + 1)) // q + 1 END AS INTEGER) AS fold
FROM s"""


_NEIGHBOURS = """near AS (
  SELECT movie1 AS movie_id, movie2 AS neighbour, score FROM sim WHERE score > 0.97 AND co_raters > 50
  UNION ALL
  SELECT movie2, movie1, score FROM sim WHERE score > 0.97 AND co_raters > 50)"""

RECOMMEND_MOVIES_SQL = f"""WITH {_KEPT},
{_SIMILARITY},
{_NEIGHBOURS},
p AS (
  SELECT k.user_id, n.neighbour AS movie_id, round(sum(n.score * k.rating) / sum(n.score), 6) AS predicted_rating,
         count(*) AS support
  FROM kept k JOIN near n USING (movie_id) GROUP BY 1, 2),
r AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, support DESC, movie_id)
                       AS INTEGER) AS rank, movie_id, predicted_rating, support
  FROM p ANTI JOIN kept USING (user_id, movie_id))
SELECT * FROM r WHERE rank <= 10"""


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings").select(*RATING_COLUMNS)


def run_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated movie pair."""
    return item_similarity(read_ratings(spark, data_dir))


def run_similar_movies(spark: SparkSession, data_dir: str, movie_id: int = 7,
                       min_score: float = 0.97, min_pairs: int = 50, min_rating: float = 4.0,
                       k: int = 10) -> DataFrame:
    """The ten best neighbours of one movie, with titles."""
    best = similar_to_item(latest_ratings(read_ratings(spark, data_dir)), movie_id, min_score,
                           min_pairs, min_rating, k)
    titles = read_table(spark, data_dir, "movie_titles").select("movie_id", "title")
    return best.join(titles, "movie_id", "left").select(
        "rank", "movie_id", "title", "score", "co_raters", "mean_rating")


def run_similar_movies_all(spark: SparkSession, data_dir: str, min_score: float = 0.97,
                           min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Every movie's ten best neighbours above the thresholds."""
    pairs = item_similarity(read_ratings(spark, data_dir), min_raters=min_pairs + 1)
    return similar_items_all(pairs, min_score, min_pairs, k)


def run_per_user_holdout(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                         cap: int = 0, target: str | None = None) -> DataFrame:
    """Hold out each user's first ten ratings; the base and test sets are
    written as separate tables sorted by user and movie, and read back."""
    work_root(spark)  # the split is checkpointed into the shared work folder
    target = target or job_dir(spark, "per_user_holdout")
    split = per_user_holdout(read_ratings(spark, data_dir), "user_id",
                             ["rated_at", "movie_id", "rating"], start, stop, cap)
    split = split.checkpoint()
    for part in ("base", "test"):
        (split.where(F.col("split") == part)
              .repartitionByRange("user_id", "movie_id").sortWithinPartitions("user_id", "movie_id")
              .write.mode("overwrite").parquet(f"{target}/{part}"))
    base = spark.read.parquet(f"{target}/base")
    test = spark.read.parquet(f"{target}/test")
    return base.unionByName(test)


def fold_sets(spark: SparkSession, path: str, fold: int) -> tuple[DataFrame, DataFrame]:
    """(base, test) tables of one fold written by :func:`run_block_folds`."""
    return tuple(spark.read.parquet(f"{path}/set=fold{fold}_{part}") for part in ("base", "test"))


def in_every_fold(folds: DataFrame, k: int) -> DataFrame:
    """Each row once per fold, as ``part`` 'test' of its own fold and 'base' of
    the others."""
    number = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("in_fold")
    part = F.when(F.col("in_fold") == F.col("fold"), "test").otherwise("base")
    return folds.select("*", number).withColumn("part", part)


def run_block_folds(spark: SparkSession, data_dir: str, k: int = 5,
                    target: str | None = None) -> DataFrame:
    """Five contiguous folds in time order.  Each fold's base and test set is
    written as a table of its own, ``<target>/set=fold<i>_base`` and
    ``..._test``, in one pass; returns all rows with their fold."""
    target = target or job_dir(spark, "block_folds")
    folds = block_folds(read_ratings(spark, data_dir), ["rated_at", "user_id", "movie_id", "rating"],
                        k)
    in_every_fold(folds, k).withColumn("set", F.concat(F.lit("fold"), "in_fold", F.lit("_"), "part")) \
        .drop("in_fold", "part").write.mode("overwrite").partitionBy("set").parquet(target)
    tests = spark.read.parquet(target).where(F.col("set").endswith("_test"))
    return tests.select(*RATING_COLUMNS, F.col("fold").cast("int"))


def run_recommend_movies(spark: SparkSession, data_dir: str, min_score: float = 0.97,
                         min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Every user's ten unseen movies with the highest predicted rating."""
    ratings = stored_ratings(read_ratings(spark, data_dir))
    pairs = neighbours(item_similarity(ratings, ts=None, min_raters=min_pairs + 1), min_score, min_pairs)
    return recommend_items(ratings, pairs, k)


def _fold_error(rows: DataFrame, fold: int, min_score: float, min_pairs: int) -> list[tuple]:
    """The errors of one fold's ratings, predicted from the other folds; nothing
    for a fold without ratings."""
    base = stored_ratings(rows.where(F.col("fold") != fold))
    test = latest_ratings(rows.where(F.col("fold") == fold))
    pairs = neighbours(item_similarity(base, ts=None, min_raters=min_pairs + 1), min_score, min_pairs)
    predicted = predict_ratings(test.withColumnRenamed("rating", "real"), base, pairs)
    error, plain = F.col("real") - F.col("predicted_rating"), F.col("real") - F.col("mean")
    sums = predicted.crossJoin(F.broadcast(base.agg(F.avg("rating").alias("mean")))).agg(
        F.count("*").alias("predicted"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"))
    found = test.agg(F.count("*").alias("test_ratings")).where("test_ratings > 0").crossJoin(sums).collect()
    return [(fold, *row) for row in found]


def recommender_errors(folds: DataFrame, k: int = 5, min_score: float = 0.97, min_pairs: int = 50) -> DataFrame:
    """Errors of predicted ratings per fold, each predicted from the rows of
    the other folds alone.  Folds run one after the other, so that the disk holds
    the tables of one fold only."""
    spark = folds.sparkSession
    folder = job_dir(spark, "fold_ratings")
    folds.select("fold", *RATING_COLUMNS).write.parquet(folder)
    rows, errors = spark.read.parquet(folder), []
    for fold in range(1, k + 1):
        with passing_storage(spark):
            errors += _fold_error(rows, fold, min_score, min_pairs)
    return spark.createDataFrame(errors, "fold int, test_ratings long, predicted long, rmse double, mae double, "
                                         "baseline_rmse double")


def run_recommender_fold_errors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validate the recommender over contiguous folds in time order."""
    folds = block_folds(read_ratings(spark, data_dir), ["rated_at", "user_id", "movie_id", "rating"], k)
    return recommender_errors(folds, k)
