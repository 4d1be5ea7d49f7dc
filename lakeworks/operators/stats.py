"""Two-sample comparisons: descriptive statistics per group, the
Mann-Whitney rank-sum test and the pooled-variance t-test.  Spark computes
every statistic; only the tail probability of the final statistic is a
scalar function on one aggregated row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.distributions import normal_p_value, t_p_value
from lakeworks.operators.quantiles import exact_quantiles
from lakeworks.operators.ranking import running_totals


def compare_groups(df: DataFrame, group: str, value: str, numerator_group=1,
                   denominator_group=0) -> DataFrame:
    """Per group: n, mean, exact median, sample variance and deviation (null
    under two values), and var(numerator_group) / var(denominator_group) on
    every row (null when the denominator is 0 or null)."""
    rows = df.where(F.col(value).isNotNull())
    moments = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.var_samp(value).alias("variance"), F.stddev_samp(value).alias("std"))
    medians = exact_quantiles(rows, value, [0.5], [group], names=["median"])
    stats = moments.join(medians, group, "left")
    ratio = stats.agg(F.try_divide(
        F.max(F.when(F.col(group) == numerator_group, F.col("variance"))),
        F.max(F.when(F.col(group) == denominator_group, F.col("variance")))).alias("var_ratio"))
    return stats.crossJoin(F.broadcast(ratio)).select(
        group, F.col("n").cast("bigint"), F.col("mean").cast("double"),
        F.col("median").cast("double"),
        F.when(F.col("n") >= 2, F.col("variance")).cast("double").alias("variance"),
        F.when(F.col("n") >= 2, F.col("std")).cast("double").alias("std"),
        F.col("var_ratio").cast("double"))


def mann_whitney(df: DataFrame, group: str, value: str, first=0, second=1,
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided rank-sum test of ``value`` between groups ``first`` and
    ``second`` with tie and continuity corrections.

    Values are counted per distinct value and group (ties collapse into one
    row), ranked with distributed running totals, and each tie group gets its
    mean rank.  One row: n1, n2, u_stat (R1 - n1(n1+1)/2), z, p_value, reject."""
    rows = df.where(F.col(value).isNotNull() & F.col(group).isin(first, second))
    counted = rows.groupBy(value).agg(
        F.count_if(F.col(group) == first).alias("_a"),
        F.count_if(F.col(group) == second).alias("_b"),
        F.count(F.lit(1)).alias("_t"))
    ranked = running_totals(counted, [value], ["_t"])
    mid = F.col("cum__t") - F.col("_t") + (F.col("_t") + 1) / 2.0
    agg = ranked.agg(
        F.sum(F.col("_a") * mid).alias("r1"), F.sum("_a").alias("n1"), F.sum("_b").alias("n2"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1))))
    z = F.try_divide(F.greatest(u, n1 * n2 - u) - n1 * n2 / 2.0 - 0.5, sigma)
    out = agg.select(F.col("n1").cast("bigint"), F.col("n2").cast("bigint"),
                     u.cast("double").alias("u_stat"), z.cast("double").alias("z"))
    out = out.withColumn("p_value", normal_p_value(F.col("z")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def pooled_t_test(df: DataFrame, group: str, value: str, first=0, second=1,
                  alpha: float = 0.05, names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Two-sided pooled-variance t-test of ``value`` between two groups, from
    one conditional aggregate.  Columns: n_, mean_, var_ (suffixes from
    ``names``), var_ratio, t, df, p_value, reject."""
    a, b = names
    x = F.col(value)
    in_a, in_b = F.col(group) == first, F.col(group) == second
    agg = df.where(x.isNotNull()).agg(
        F.count_if(in_a).alias(f"n_{a}"), F.count_if(in_b).alias(f"n_{b}"),
        F.avg(F.when(in_a, x)).alias(f"mean_{a}"), F.avg(F.when(in_b, x)).alias(f"mean_{b}"),
        F.var_samp(F.when(in_a, x)).alias(f"var_{a}"), F.var_samp(F.when(in_b, x)).alias(f"var_{b}"))
    na, nb = F.col(f"n_{a}").cast("double"), F.col(f"n_{b}").cast("double")
    sp2 = ((na - 1) * F.col(f"var_{a}") + (nb - 1) * F.col(f"var_{b}")) / (na + nb - 2)
    t = F.try_divide(F.col(f"mean_{a}") - F.col(f"mean_{b}"), F.sqrt(sp2 * (1 / na + 1 / nb)))
    out = agg.select(
        F.col(f"n_{a}").cast("bigint"), F.col(f"n_{b}").cast("bigint"),
        F.col(f"mean_{a}").cast("double"), F.col(f"mean_{b}").cast("double"),
        F.col(f"var_{a}").cast("double"), F.col(f"var_{b}").cast("double"),
        F.try_divide(F.col(f"var_{a}"), F.col(f"var_{b}")).cast("double").alias("var_ratio"),
        t.cast("double").alias("t"),
        (F.col(f"n_{a}") + F.col(f"n_{b}") - 2).cast("bigint").alias("df"))
    out = out.withColumn("p_value", t_p_value(F.col("t"), F.col("df").cast("double")))
    return out.withColumn("reject", F.col("p_value") < alpha)
