"""Entity segmentation: population standardization, k-means segments
numbered by size, and cost/silhouette of divisive clusterings by k."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from lakeworks.session import work_root

#: Steps after which segments that do not settle are reported.
MAX_STEPS = 300
#: Clusterings fitted at the same time.
FITS_AT_ONCE = 4


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z",
                keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / population deviation for each column of ``cols``, both
    over all rows; a constant column becomes 0.  The moments are one
    aggregated row broadcast back."""
    moments = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(moments))
    zs = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
          .otherwise(F.lit(0.0)).cast("double").alias(f"{c}{suffix}") for c in cols]
    return out.select(*keep, *zs)


def _nearest(cols: Sequence[str], centers: list[list[float]]):
    dists = [sum((F.col(c) - F.lit(float(m))) ** 2 for c, m in zip(cols, center))
             for center in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_segments(df: DataFrame, id_col: str, cols: Sequence[str], k: int = 2, seed: int = 1,
                    name: str = "segment") -> DataFrame:
    """Assign each entity to one of ``k`` k-means segments on ``cols``.

    Spark ML fits the centres; Lloyd steps until nothing moves then make the assignment a
    fixed point (every entity is no farther from its own segment's mean than
    from any other).  Segments are renumbered by falling size, so segment 0
    is the largest.  Only the k centres ever reach the driver."""
    spark = df.sparkSession
    vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=100, tol=0.0,
                   predictionCol="_seg").fit(vec)
    current = model.transform(vec).select(id_col, *cols, F.col("_seg").cast("int").alias("_seg"))
    work_root(spark)
    current = current.checkpoint()
    for _ in range(MAX_STEPS):
        means = current.groupBy("_seg").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        if len(means) < k:
            break
        by_id = {r["_seg"]: [r[c] for c in cols] for r in means}
        centers = [by_id[j] for j in sorted(by_id)]
        order = sorted(by_id)
        nxt = current.withColumn("_new", F.create_map(
            *[x for i, j in enumerate(order) for x in (F.lit(i), F.lit(j))])[_nearest(cols, centers)])
        moved = nxt.where(F.col("_new") != F.col("_seg")).limit(1).count()
        if moved == 0:
            break
        current = nxt.select(id_col, *cols, F.col("_new").alias("_seg")).checkpoint()
    else:
        raise RuntimeError(f"entities still move between segments after {MAX_STEPS} steps")
    sizes = current.groupBy("_seg").agg(F.count(F.lit(1)).alias("_n"))
    # k rows only: numbering them in one window is cheap
    ranks = sizes.select("_seg", (F.row_number().over(Window.orderBy(F.desc("_n"), "_seg")) - 1)
                         .cast("int").alias(name))
    return current.join(F.broadcast(ranks), "_seg").select(id_col, name)


def divisive_cost_by_k(df: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 1) -> DataFrame:
    """For each k: the within-cluster cost and silhouette of a bisecting
    k-means clustering, to help choose the number of segments.

    A fit is a long row of short jobs, so several run at the same time, on rows
    packed into no more partitions than their size asks for."""
    spark = df.sparkSession
    vec = VectorAssembler(inputCols=list(cols), outputCol="features").transform(df).select("features")
    vec = vec.hint("rebalance").cache()

    def cost(k: int) -> tuple:
        model = BisectingKMeans(k=k, seed=seed).fit(vec)
        pred = model.transform(vec)
        sil = ClusteringEvaluator().evaluate(pred) if pred.select("prediction").distinct().count() > 1 \
            else None
        return int(k), float(model.summary.trainingCost), sil, int(len(model.clusterCenters()))

    try:
        vec.count()  # fills the cache once, before the fits share it
        with ThreadPool(FITS_AT_ONCE) as pool:
            rows = pool.map(inheritable_thread_target(spark)(cost), ks)
    finally:
        vec.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, silhouette double, clusters int")
