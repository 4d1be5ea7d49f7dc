"""Rating predictions from item similarities and a user's own ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.aggregates import top_n_per_group
from lakeworks.operators.similarity import matches
from lakeworks.session import job_dir, ship_package

#: Rows of a cell's users and pairs of its candidates, on average at most.
USER_ROWS, CELL_PAIRS = 500_000, 1_000_000


def neighbours(similarity: DataFrame, min_score: float, min_pairs: int, left: str = "movie1",
               right: str = "movie2", item: str = "movie_id", other: str = "neighbour") -> DataFrame:
    """Both directions of every pair strictly above the two thresholds."""
    kept = similarity.where((F.col("score") > min_score) & (F.col("co_raters") > min_pairs))
    return kept.select(F.explode(F.array(
        F.struct(F.col(left).alias(item), F.col(right).alias(other), "score"),
        F.struct(F.col(right).alias(item), F.col(left).alias(other), "score"))).alias("pair")).select("pair.*")


def _in_cells(rows: DataFrame, pairs: DataFrame, user: str, item: str, pick, columns: str) -> DataFrame:
    """Predictions, computed where they are picked from, as they are far more
    than ratings and pairs.

    Users and candidate items are dealt over a grid of cells.  A cell gets its
    users' ratings and the pairs of its candidates; ``pick`` takes what is wanted
    (see ``_cell``).  ``rows`` has ``rating``, and ``wanted``: true for rows that
    go to the cell of their item only and are no ratings."""
    spark = rows.sparkSession
    ship_package(spark)
    near, rated = (job_dir(spark, name) for name in ("item_pairs", "rated_items"))
    pairs.write.parquet(near)
    pairs = spark.read.parquet(near)
    # an item without a neighbour is neither predicted nor predicted from
    paired = pairs.select(F.explode(F.array(item, "neighbour")).alias(item)).distinct()
    rows.join(paired, item, "left_semi").write.parquet(rated)
    rows = spark.read.parquet(rated)
    down = max(8, -(-rows.count() // USER_ROWS))  # a small table takes several cores too
    across = max(1, -(-pairs.count() // CELL_PAIRS))
    column = F.pmod(F.xxhash64(item), F.lit(across)).cast("int")
    every = F.sequence(F.lit(0), F.lit(across - 1))
    sent = rows.withColumn("_row", F.pmod(F.xxhash64(user), F.lit(down)).cast("int")).withColumn(
        "_column", F.explode(F.when(F.col("wanted"), F.array(column)).otherwise(every)))
    near = pairs.select(F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("_row"), F.pmod(
        F.xxhash64("neighbour"), F.lit(across)).cast("int").alias("_column"), item, "neighbour", "score")
    kinds = dict(rows.dtypes)
    return sent.groupBy("_row", "_column").cogroup(near.groupBy("_row", "_column")).applyInArrow(
        _cell(user, item, pick), f"`{user}` {kinds[user]}, `{item}` {kinds[item]}, {columns}")


def _cell(user: str, item: str, pick):
    """The work of one cell.  For some users at a time, ``pick`` gets the predicted
    ratings and the supports (users x candidates in order, not a number and 0
    without a rated neighbour), and the place and kind of the users' own rows:
    their user, their candidate (-1: none) and whether they are wanted.  It
    returns users and candidates of the cells to keep."""
    def run(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        candidates = pc.unique(pairs["neighbour"])
        candidates = candidates.take(pc.sort_indices(candidates))
        sources = pc.unique(pairs[item])
        place = lambda column, among: pc.fill_null(pc.index_in(column, value_set=among), -1).to_numpy()
        names = rows[user].combine_chunks().dictionary_encode(null_encoding="encode")
        order = np.argsort(names.indices.to_numpy(), kind="stable")
        who = names.indices.to_numpy()[order]
        source, own = place(rows[item], sources)[order], place(rows[item], candidates)[order]
        rating = pc.fill_null(rows["rating"].cast(pa.float64()), np.nan).to_numpy()[order]
        wanted = rows["wanted"].to_numpy()[order]
        by_source = np.argsort(place(pairs[item], sources), kind="stable")
        starts = np.searchsorted(place(pairs[item], sources)[by_source], np.arange(len(sources) + 1))
        target = place(pairs["neighbour"], candidates)[by_source]
        score = pairs["score"].to_numpy()[by_source]
        width, users, out = len(candidates), len(names.dictionary), []
        step = max(1, (1 << 22) // max(1, width))
        for low in range(0, users if width else 0, step):
            a, b = np.searchsorted(who, [low, low + step])
            rated = a + np.flatnonzero((source[a:b] >= 0) & ~wanted[a:b])
            shape = (min(step, users - low), width)
            size = shape[0] * width
            weight, total, support = np.zeros(size), np.zeros(size), np.zeros(size, dtype=np.int64)
            for i, j in matches(starts[source[rated]], np.diff(starts)[source[rated]]):
                i = rated[i]
                at = (who[i] - low) * width + target[j]
                weight += np.bincount(at, score[j], size)
                total += np.bincount(at, score[j] * rating[i], size)
                support += np.bincount(at, minlength=size)
            with np.errstate(divide="ignore", invalid="ignore"):
                predicted = (total / weight).reshape(shape)
            support = support.reshape(shape)
            i, j = pick(predicted, support, who[a:b] - low, own[a:b], wanted[a:b])
            out.append((i + low, j, predicted[i, j], support[i, j]))
        i, j, predicted, support = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, dtype=int)] * 4
        return pa.table({user: names.dictionary.take(pa.array(i)), item: candidates.take(pa.array(j)).cast(rows[item].type),
                         "predicted_rating": predicted.astype(float), "support": support})

    return run


def _best_unseen(k: int):
    def pick(predicted, support, who, own, wanted):
        # rounded half up, as the ranking asks for
        np.copyto(predicted, np.floor(predicted * 1e6 + 0.5) / 1e6)
        value = np.where(support > 0, predicted, -np.inf)
        value[who[own >= 0], own[own >= 0]] = -np.inf
        least = np.partition(value, -k, axis=1)[:, -k, None] if value.shape[1] > k else -np.inf
        i, j = np.nonzero((value >= least) & (value > -np.inf))
        order = np.lexsort((j, -support[i, j], -value[i, j], i))
        i, j = i[order], j[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        return i[best], j[best]

    return pick


def recommend_items(ratings: DataFrame, pairs: DataFrame, k: int = 10, user: str = "user_id",
                    item: str = "movie_id") -> DataFrame:
    """Every user's ``k`` unseen items with the highest predicted rating: the
    mean of the user's ratings of the item's neighbours, weighted by score.

    ``ratings`` holds one rating per user and item, ``pairs`` comes from
    ``neighbours``."""
    rows = ratings.select(user, item, "rating", F.lit(False).alias("wanted"))
    found = _in_cells(rows, pairs, user, item, _best_unseen(k), "predicted_rating double, support long")
    best = top_n_per_group(found, [user], [F.desc("predicted_rating"), F.desc("support"), F.asc(item)], k)
    return best.select(user, F.col("rank").cast("int"), item, "predicted_rating", "support")


def _wanted(predicted, support, who, own, wanted):
    i, j = who[wanted & (own >= 0)], own[wanted & (own >= 0)]
    return i[support[i, j] > 0], j[support[i, j] > 0]


def predict_ratings(wanted: DataFrame, ratings: DataFrame, pairs: DataFrame, user: str = "user_id",
                    item: str = "movie_id") -> DataFrame:
    """Add ``predicted_rating`` and ``support`` to the rows of ``wanted`` (one per
    user and item) whose item has a neighbour that the user rated."""
    rows = ratings.select(user, item, "rating", F.lit(False).alias("wanted")).unionByName(
        wanted.select(user, item, F.lit(None).cast(dict(ratings.dtypes)["rating"]).alias("rating"), F.lit(True).alias("wanted")))
    predicted = _in_cells(rows, pairs, user, item, _wanted, "predicted_rating double, support long")
    return wanted.join(predicted, [user, item])
