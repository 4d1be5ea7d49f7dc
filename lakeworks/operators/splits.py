"""Repeatable train/test splits.  Every assignment depends only on a seed
and the row's content (or its position in a declared order), never on
partitioning, so re-running a job or losing an executor gives the same
split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.ranking import row_positions

_SCALE = 1 << 52


def seeded_uniform(seed: int, cols: Sequence[str]) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE))


def random_split(df: DataFrame, weights: Sequence[float], seed: int,
                 names: Sequence[str] = ("train", "test"), key: Sequence[str] | None = None,
                 name: str = "split") -> DataFrame:
    """Label each row with one of ``names``, independently with probabilities
    proportional to ``weights``, from a seeded hash of ``key`` (all columns
    by default).  Without a ``key`` identical rows are numbered and split each
    on its own; rows with equal keys share a label."""
    total = float(sum(weights))
    if key is None:
        copies = Window.partitionBy(*df.columns).orderBy(F.lit(0))
        numbered = df.withColumn("_copy", F.row_number().over(copies))
        return random_split(numbered, weights, seed, names, numbered.columns, name).drop("_copy")
    u = seeded_uniform(seed, list(key))
    label = None
    edge = 0.0
    for w, n in zip(weights[:-1], names[:-1]):
        edge += w / total
        label = F.when(u < edge, F.lit(n)) if label is None else label.when(u < edge, F.lit(n))
    last = F.lit(names[-1])
    return df.withColumn(name, last if label is None else label.otherwise(last))


def stratified_split(df: DataFrame, label: str, test_share: float, seed: int,
                     key: Sequence[str] | None = None, name: str = "split") -> DataFrame:
    """Hold out exactly floor(test_share x n + 0.5) rows of each label value.

    Rows are ordered inside their label by a seeded hash of their content;
    positions come from distributed running totals (no single-task window
    even when one label holds most rows), and the first k per label are
    'test'."""
    cols = list(key or df.columns)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    sizes = df.groupBy(label).agg(F.floor(F.count(F.lit(1)) * test_share + 0.5).alias("_k"))
    ranked = row_positions(hashed, ["_h"], [label], name="_pos")
    out = ranked.join(sizes, label, "left")
    return out.withColumn(name, F.when(F.col("_pos") <= F.col("_k"), F.lit("test"))
                          .otherwise(F.lit("train"))).drop("_h", "_pos", "_k")


def per_user_holdout(df: DataFrame, user: str, order: Sequence[str], start: int, stop: int,
                     cap: int = 0) -> DataFrame:
    """Number each user's rows from 1 in ``order``; positions ``start`` to
    ``stop`` (inclusive) are 'test', the rest 'base'.  With ``cap`` > 0 at
    most ``cap`` test rows are kept overall (in user, then position order)."""
    ranked = row_positions(df, list(order), [user], name="position")
    test = (F.col("position") >= start) & (F.col("position") <= stop)
    out = ranked.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("base")))
    if cap and cap > 0:
        cand = out.where(F.col("split") == "test")
        numbered = row_positions(cand, [user, "position"], name="_g")
        keep = numbered.where(F.col("_g") <= cap).drop("_g")
        over = numbered.where(F.col("_g") > cap).drop("_g").withColumn("split", F.lit("base"))
        out = out.where(F.col("split") == "base").unionByName(keep).unionByName(over)
    return out.withColumn("position", F.col("position").cast("int"))


def block_folds(df: DataFrame, order: Sequence[str], k: int = 5, name: str = "fold") -> DataFrame:
    """Cut the rows, in ``order``, into ``k`` contiguous blocks whose sizes
    differ by at most one, larger blocks first; label each row 1..k."""
    ranked = row_positions(df, list(order), name="_pos")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    p = F.col("_pos") - 1
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(r + F.floor((p - big) / q) + 1)
    return ranked.crossJoin(F.broadcast(n)).withColumn(name, fold.cast("int")).drop("_pos", "_n")
