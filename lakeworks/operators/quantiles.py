"""Exact quantiles with linear interpolation, summary statistics and
box-plot numbers, computed without holding a group's values in one task.

Values are first counted per distinct value (a partial aggregate, so a
value repeated a billion times is one row), then ranked with distributed
running totals.  The order statistics at the interpolation positions are
picked with a filter and a small aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.ranking import running_totals


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    count_name: str | None = None) -> DataFrame:
    """Per group, the quantiles of ``value_col`` at ``probs``: the value at
    zero-based position p x (n - 1) of the ascending non-null values, linearly
    interpolated between neighbours.  Groups with no value get no row."""
    group_cols = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    counted = (df.where(F.col(value_col).isNotNull())
                 .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_w")))
    ranked = running_totals(counted, [value_col], ["_w"], group_cols)
    totals = counted.groupBy(*group_cols).agg(F.sum("_w").alias("_n"))
    if group_cols:
        with_n = ranked.join(totals, group_cols)
    else:
        with_n = ranked.crossJoin(F.broadcast(totals))
    start = F.col("cum__w") - F.col("_w")  # rank of the first copy, zero-based
    conds, aggs = [], []
    for name, p in zip(names, probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        has_lo = (start <= lo) & (lo < F.col("cum__w"))
        has_hi = (start <= hi) & (hi < F.col("cum__w"))
        conds += [has_lo, has_hi]
        aggs += [F.max(F.when(has_lo, F.col(value_col))).alias(f"_{name}_lo"),
                 F.max(F.when(has_hi, F.col(value_col))).alias(f"_{name}_hi"),
                 F.first(pos - lo, ignorenulls=True).alias(f"_{name}_frac")]
    picked = with_n.where(_any(conds))
    stats = picked.groupBy(*group_cols).agg(F.first("_n").alias("_n"), *aggs)
    cols = [*group_cols]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    for name in names:
        lo_v, hi_v = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        cols.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).alias(name))
    return stats.select(*cols)


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean, sample deviation, min, exact
    quartiles and max, as rows (column_name, n, mean, std, min_value, q25,
    median, q75, max_value) in the order of ``cols``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("kv")).select("kv.*")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    quarts = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"],
                             names=["q25", "median", "q75"])
    out = moments.join(quarts, "column_name", "left")
    return out.select("column_name", F.col("n").cast("bigint").alias("n"), "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                      "min_value", "q25", "median", "q75", "max_value")


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str,
              whisker: float = 1.5) -> DataFrame:
    """Per group: line count, exact quartiles, the furthest values inside
    q1 - whisker*iqr and q3 + whisker*iqr, and the count of values outside."""
    quarts = exact_quantiles(df, value_col, [0.25, 0.5, 0.75], group_cols,
                             names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fenced = quarts.select(*group_cols, "q1", "median", "q3",
                           (F.col("q1") - whisker * iqr).alias("_lo"),
                           (F.col("q3") + whisker * iqr).alias("_hi"))
    v = F.col(value_col)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    joined = df.where(v.isNotNull()).join(fenced, list(group_cols))
    return joined.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("lines"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(inside, v)).cast("double").alias("lower_whisker"),
        F.max(F.when(inside, v)).cast("double").alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))

