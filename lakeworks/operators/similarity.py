"""Item-to-item cosine similarity over co-raters.

Pairs of items are far more than ratings, so they are never shuffled one by one.
Items are numbered and cut into blocks; every rating is sent to the pairs of
blocks that its user's items lie in, in compressed bundles, and one group sums up
all item pairs of two blocks.  The ratings are stored before the join by user: only a join that reads
its shuffles directly lets adaptive execution split a user with a very large
history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.aggregates import top_n_per_group
from lakeworks.operators.ranking import row_positions
from lakeworks.session import job_dir, ship_package

#: Items of a block at most, and ratings that one group sums up on average at most.
BLOCK, GROUP = 2048, 4_000_000
#: Ratings that a task gathers before it sends them in bundles.
BUNDLED = 2_000_000
#: Sums over the co-raters of two items with ratings x and y; the last two count known ratings.
_SUMS = ["_sxy", "_sxx", "_syy", "_sx", "_sy", "_nx", "_ny"]


def latest_ratings(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                   value: str = "rating", ts: str = "rated_at") -> DataFrame:
    """One rating per (user, item): the latest by ``ts``, the largest value
    among ties; exact repeats collapse."""
    latest = ratings.groupBy(user, item).agg(F.max(F.struct(ts, value)).alias("_latest"))
    return latest.select(user, item, F.col(f"_latest.{value}").alias(value))


def stored_ratings(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                   value: str = "rating", ts: str = "rated_at") -> DataFrame:
    """``latest_ratings`` as a stored table, for jobs that read them several times."""
    folder = job_dir(ratings.sparkSession, "latest_ratings")
    latest_ratings(ratings, user, item, value, ts).write.parquet(folder)
    return ratings.sparkSession.read.parquet(folder)


def matches(first: np.ndarray, count: np.ndarray, most: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair every row i with the ``count[i]`` rows from ``first[i]`` on: indices of
    both, in pieces of about ``most`` pairs."""
    ends, at, done = np.cumsum(count), 0, 0
    while at < len(count):
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        n = count[at:to]
        right = np.arange(ends[to - 1] - done) + np.repeat(first[at:to] - (ends[at:to] - n - done), n)
        yield np.repeat(np.arange(at, to), n), right
        at, done = to, ends[to - 1]


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed bundle of a task's ratings for every group they are sent to:
    a rating goes to many groups, and takes a few bytes in each."""
    groups, held, rows = ["_low", "_high", "_part"], [], 0

    def packed():
        table = pa.Table.from_batches(held)
        keys = np.column_stack([table[name].to_numpy() for name in groups])
        order = np.lexsort(keys.T[::-1])
        keys, table = keys[order], table.drop(groups).take(pa.array(order))
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            sink = pa.BufferOutputStream()
            pq.write_table(table.slice(start, end - start), sink, compression="zstd")
            yield pa.RecordBatch.from_arrays([*(pa.array([k]) for k in keys[start]), pa.array(
                [sink.getvalue().to_pybytes()], pa.binary())], names=[*groups, "_ratings"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= BUNDLED:
            yield from packed()
            held, rows = [], 0
    if held:
        yield from packed()


def _block_sums(size: int, least: int):
    """Sums of all item pairs with ``least`` co-raters in a group's two blocks of
    ``size`` items, added up over some of its users at a time."""
    def sums(bundles: pa.Table) -> pa.Table:
        low, high = bundles["_low"][0].as_py(), bundles["_high"][0].as_py()
        n, totals = np.zeros(size * size, dtype=np.int64), np.zeros((len(_SUMS), size * size))
        part = bundles["_part"].to_numpy()
        for some in np.unique(part):
            table = pa.concat_tables(pq.read_table(pa.BufferReader(x.as_buffer()))
                                     for x in bundles["_ratings"].take(pa.array(np.flatnonzero(part == some))))
            user = table["_user"].combine_chunks().dictionary_encode().indices.to_numpy()
            order = np.argsort(user, kind="stable")
            user, at = user[order], table["_at"].to_numpy()[order]
            rating = pc.fill_null(table["_rating"], 0.0).to_numpy()[order]
            known = pc.is_valid(table["_rating"]).to_numpy()[order].astype(float)
            left, right = (np.flatnonzero(at // size == block) for block in (low, high))
            first = np.searchsorted(user[right], user[left])
            count = np.searchsorted(user[right], user[left], "right") - first
            for i, j in matches(first, count):
                i, j = left[i], right[j]
                if low == high:
                    ordered = at[i] < at[j]
                    i, j = i[ordered], j[ordered]
                pair = at[i] % size * size + at[j] % size
                x, y = rating[i], rating[j]
                n += np.bincount(pair, minlength=size * size)
                for total, value in zip(totals, (x * y, x * x, y * y, x, y, known[i], known[j])):
                    total += np.bincount(pair, value, size * size)
        pair = np.flatnonzero(n >= least)
        return pa.table({"_at1": low * size + pair // size, "_at2": high * size + pair % size, "co_raters": n[pair],
                         **{name: total[pair] for name, total in zip(_SUMS, totals)}})

    return sums


def co_rated_pairs(ratings: DataFrame, items: int, min_raters: int = 1) -> DataFrame:
    """Sums over the co-raters of every two items that at least ``min_raters``
    users rated both.  ``ratings`` is a stored table of ``_user``, ``_at`` (the
    item's number from 0 to ``items`` - 1) and ``_rating``."""
    ship_package(ratings.sparkSession)
    size = min(BLOCK, max(64, -(-items // 8)))  # a few items make several groups too
    ratings = ratings.withColumn("_block", F.floor(F.col("_at") / size))
    largest = ratings.groupBy("_block").count().agg(F.max("count")).first()[0] or 0
    # where two blocks have very many ratings, a group unpacks some users at a time
    parts = -(-2 * largest // GROUP) or 1
    blocks = ratings.select("_user", F.col("_block").alias("_other")).distinct()
    sent = ratings.join(blocks, "_user").select(
        F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
        F.pmod(F.xxhash64("_user"), F.lit(parts)).alias("_part"), "_user", "_at", "_rating")
    bundles = sent.mapInArrow(_bundles, "_low long, _high long, _part long, _ratings binary")
    return bundles.groupBy("_low", "_high").applyInArrow(
        _block_sums(size, min_raters),
        "_at1 long, _at2 long, co_raters long, " + ", ".join(f"{name} double" for name in _SUMS))


def _scores(sums: DataFrame, keys: list[str]) -> DataFrame:
    den = F.sqrt(F.col("_sxx").cast("double") * F.col("_syy").cast("double"))
    score = F.least(F.coalesce(F.try_divide(F.col("_sxy").cast("double"), den), F.lit(0.0)), F.lit(1.0))
    return sums.select(*keys, score.alias("score"), F.col("co_raters").cast("bigint"),
                       F.try_divide("_sx", "_nx").cast("double").alias("mean_rating1"),
                       F.try_divide("_sy", "_ny").cast("double").alias("mean_rating2"))


def item_similarity(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                    value: str = "rating", ts: str | None = "rated_at",
                    pair_names: tuple[str, str] = ("movie1", "movie2"),
                    min_raters: int = 1) -> DataFrame:
    """Per item pair (item1 < item2) with at least ``min_raters`` co-raters:
    cosine score over co-raters only (0 when a norm is 0), co-rater count and
    both means.

    Without ``ts`` the ratings must already hold one row per (user, item), best
    as a table: they are read twice."""
    spark = ratings.sparkSession
    numbers, numbered = (job_dir(spark, name) for name in ("items", "numbered_ratings"))
    kept = stored_ratings(ratings, user, item, value, ts) if ts else ratings.select(user, item, value)
    # no pair of an item with fewer raters can have that many
    often = kept.where(F.col(item).isNotNull()).groupBy(item).count().where(F.col("count") >= min_raters)
    # numbered in no order, so that every block gets its share of the popular items
    row_positions(often.withColumn("_mixed", F.xxhash64(item)), ["_mixed", item], name="_at").select(item, (F.col("_at") - 1).alias("_at")).write.parquet(numbers)
    items = spark.read.parquet(numbers)
    # in many files, so that a heavy user's ratings come from many tasks and can be split
    kept.where(F.col(user).isNotNull()).join(items, item).select(
        F.col(user).alias("_user"), "_at", F.col(value).cast("double").alias("_rating")) \
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(numbered)
    pairs = co_rated_pairs(spark.read.parquet(numbered), items.count(), min_raters)
    for at, name in zip(("_at1", "_at2"), pair_names):
        pairs = pairs.join(items.select(F.col("_at").alias(at), F.col(item).alias(name)), at)
    one, two = pair_names
    turned = F.col(one) > F.col(two)
    sides = {one: two, two: one, "_sxx": "_syy", "_syy": "_sxx", "_sx": "_sy", "_sy": "_sx", "_nx": "_ny", "_ny": "_nx"}
    return _scores(pairs.select("co_raters", "_sxy", *[
        F.when(turned, F.col(other)).otherwise(F.col(name)).alias(name) for name, other in sides.items()]), [one, two])


def similar_to_item(ratings: DataFrame, item_id: int, min_score: float, min_pairs: int,
                    min_rating: float | None = None, k: int = 10, user: str = "user_id",
                    item: str = "movie_id", value: str = "rating") -> DataFrame:
    """The ``k`` items most similar to one item, strictly above each
    threshold, ranked by score, then co-raters, then id.

    Only the item's raters are joined to their ratings, so the work is the
    item's neighbourhood rather than every pair."""
    target = ratings.where(F.col(item) == item_id).select(user, F.col(value).alias("x"))
    others = ratings.where(F.col(item) != item_id).select(user, F.col(item).alias("candidate"),
                                                         F.col(value).alias("y"))
    x, y = F.col("x"), F.col("y")
    sums = target.join(others, user).groupBy("candidate").agg(F.count("*").alias("co_raters"), *[
        f(v).alias(name) for name, f, v in zip(_SUMS, [F.sum] * 5 + [F.count] * 2, (x * y, x * x, y * y, x, y, x, y))])
    scores = _scores(sums, ["candidate"])
    keep = (F.col("score") > min_score) & (F.col("co_raters") > min_pairs)
    if min_rating is not None:
        keep = keep & (F.col("mean_rating2") > min_rating)
    best = scores.where(keep).orderBy(F.desc("score"), F.desc("co_raters"), F.asc("candidate")) \
        .limit(k)
    w = Window.orderBy(F.desc("score"), F.desc("co_raters"), F.asc("candidate"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       F.col("candidate").alias(item), "score", "co_raters",
                       F.col("mean_rating2").alias("mean_rating"))


def similar_items_all(similarity: DataFrame, min_score: float, min_pairs: int, k: int = 10,
                      left: str = "movie1", right: str = "movie2", item: str = "movie_id",
                      similar: str = "similar_id") -> DataFrame:
    """For every item, its ``k`` best candidates among pairs strictly above
    both thresholds (each pair is a candidate for both of its items)."""
    kept = similarity.where((F.col("score") > min_score) & (F.col("co_raters") > min_pairs))
    both = kept.select(F.col(left).alias(item), F.col(right).alias(similar), "score", "co_raters") \
        .unionByName(kept.select(F.col(right).alias(item), F.col(left).alias(similar), "score",
                                 "co_raters"))
    ranked = top_n_per_group(both, [item], [F.desc("score"), F.desc("co_raters"), F.asc(similar)], k)
    return ranked.select(item, F.col("rank").cast("int"), similar, "score", "co_raters")
