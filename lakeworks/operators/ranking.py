"""Running totals and row positions over a global (or per-group) order
without funnelling all rows through one task.

An unpartitioned ``Window.orderBy`` moves every row into a single partition.
Here Spark's range partitioner spreads the rows in order, rows that tie
included, and each row's partition number is stored with it once in the shared
work folder, so every later step (and any recomputation after a lost executor)
sees the same ranges.  Totals per range form a table of at most ranges x groups
rows; their prefix sums are the offsets, and a window inside each range finishes
the running total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import job_dir

_RANGE, _TIE = "_rt_range", "_rt_tie"


def running_totals(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                   group_cols: Sequence[str] = (), ascending: bool | Sequence[bool] = True,
                   prefix: str = "cum_", buckets: int | None = None) -> DataFrame:
    """Add ``<prefix><v>``: the inclusive running sum of each ``v`` in
    ``value_cols`` over rows ordered by ``order_cols`` (within ``group_cols``),
    nulls first where ascending and last where descending.

    Rows that tie on the whole key get an arbitrary relative order; callers
    that need tie-aware results aggregate ties into one row first."""
    spark = df.sparkSession
    ranges = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    asc = [ascending] * len(order_cols) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in zip(order_cols, asc)]
    spread = df.withColumn(_TIE, F.rand(17)).repartitionByRange(ranges, *group_cols, *order, _TIE) \
        .withColumn(_RANGE, F.spark_partition_id())
    path = job_dir(spark, "ranges")
    spread.write.parquet(path)
    ranged = spark.read.schema(spread.schema).parquet(path)
    totals = ranged.groupBy(_RANGE, *group_cols).agg(*[F.sum(v).alias(v) for v in value_cols])
    before = (Window.partitionBy(*group_cols).orderBy(_RANGE)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        F.col(_RANGE).alias("_off_range"), *[F.col(c).alias(f"_off_{c}") for c in group_cols],
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_sum_{v}") for v in value_cols])
    inside = (Window.partitionBy(_RANGE, *group_cols).orderBy(*order, _TIE)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col(_RANGE) == F.col("_off_range")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_off_{c}"))
    return ranged.join(offsets, same, "left").select(
        *df.columns, *[(F.sum(v).over(inside) + F.col(f"_sum_{v}")).alias(f"{prefix}{v}") for v in value_cols])


def row_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                  ascending: bool | Sequence[bool] = True, name: str = "position",
                  buckets: int | None = None) -> DataFrame:
    """Add a 1-based row number in the order of ``order_cols`` within
    ``group_cols``, distributed as in :func:`running_totals`."""
    one = "_rt_one"
    out = running_totals(df.withColumn(one, F.lit(1).cast("long")), order_cols, [one],
                         group_cols, ascending, prefix="_pos", buckets=buckets)
    return out.withColumnRenamed(f"_pos{one}", name).drop(one)
