"""Recommender and rating-split jobs against reference SQL, with the
laws of the splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_equal
from lakeworks.operators.similarity import item_similarity
from lakeworks.plans import movies

TABLES = ["movie_ratings", "movie_titles"]

PARITY = [
    ("item_similarity", movies.run_item_similarity, movies.ITEM_SIMILARITY_SQL),
    ("similar_movies", movies.run_similar_movies, movies.SIMILAR_MOVIES_SQL),
    ("similar_movies_all", movies.run_similar_movies_all, movies.SIMILAR_MOVIES_ALL_SQL),
    ("per_user_holdout", movies.run_per_user_holdout, movies.PER_USER_HOLDOUT_SQL),
    ("block_folds", movies.run_block_folds, movies.BLOCK_FOLDS_SQL),
]


@pytest.mark.parametrize("name,job,query", PARITY, ids=[p[0] for p in PARITY])
def test_matches_reference_sql(spark, sf001, name, job, query):
    got = job(spark, sf001).collect()
    ref = duck(query, sf001, TABLES)
    rows_equal(got, ref)


def test_similarity_edge_cases(spark):
    # made-up ratings: a pair with one co-rater, a repeated (user, movie) and a re-rating
    rows = [(1, 10, 3, 100), (1, 11, 5, 100), (2, 10, 4, 100), (2, 10, 4, 100),
            (2, 12, 2, 100), (2, 12, 5, 200), (3, 11, 1, 100), (3, 12, 1, 100)]
    r = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    got = {(x.movie1, x.movie2): x for x in item_similarity(r).collect()}
    assert got[(10, 11)].score == 1.0 and got[(10, 11)].co_raters == 1
    assert got[(10, 12)].mean_rating2 == 5.0
    assert set(got) == {(10, 11), (10, 12), (11, 12)}


def test_holdout_splits_every_row_once(spark, sf001):
    out = movies.run_per_user_holdout(spark, sf001)
    raw = movies.read_ratings(spark, sf001)
    assert out.count() == raw.count()
    small = out.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col("split") == "test").alias("t"))
    assert small.where((F.col("n") <= 10) & (F.col("t") != F.col("n"))).count() == 0
    assert small.where((F.col("n") > 10) & (F.col("t") != 10)).count() == 0


def test_fold_sizes_differ_by_at_most_one(spark, sf001, scratch):
    target = f"{scratch}/folds"
    folds = movies.run_block_folds(spark, sf001, target=target)
    sizes = sorted((r.fold, r["count"]) for r in folds.groupBy("fold").count().collect())
    counts = [c for _, c in sizes]
    assert [f for f, _ in sizes] == [1, 2, 3, 4, 5]
    assert max(counts) - min(counts) <= 1 and counts == sorted(counts, reverse=True)
    for fold in range(1, 6):  # ten stored tables, which any later session can read
        base, test = movies.fold_sets(spark.newSession(), target, fold)
        assert base.where(f"fold = {fold}").count() == 0 and test.where(f"fold != {fold}").count() == 0
        assert (base.count(), test.count()) == (sum(counts) - counts[fold - 1], counts[fold - 1])
