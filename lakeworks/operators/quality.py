"""Data-quality metrics in the (entity, instance, name, value) report
shape: size, completeness, uniqueness and rule compliance.  Size,
completeness and compliance share one aggregation pass; each uniqueness key
adds one grouped pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_COLUMNS = ["entity", "instance", "name", "value"]


def _metric(entity: str, instance: str, name: str, value: Column) -> Column:
    return F.struct(F.lit(entity).alias("entity"), F.lit(instance).alias("instance"),
                    F.lit(name).alias("name"), value.cast("double").alias("value"))


def dq_size(df: DataFrame) -> DataFrame:
    return dq_report(df)


def dq_completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return dq_report(df, completeness=cols, size=False)


def dq_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return dq_report(df, unique=[keys], size=False)


def dq_compliance(df: DataFrame, name: str, predicate: str | Column) -> DataFrame:
    return dq_report(df, rules=[(name, predicate)], size=False)


def dq_report(df: DataFrame, completeness: Sequence[str] = (),
              unique: Sequence[Sequence[str] | str] = (),
              rules: Sequence[tuple[str, str | Column]] = (), size: bool = True) -> DataFrame:
    """Run several metrics together.

    * Size: row count (entity 'Dataset', instance '*').
    * Completeness of c: non-null share of c.
    * Uniqueness of a key: key values occurring exactly once divided by the
      rows with a non-null key (for a, a, b it is 1/3).
    * Compliance of a rule: share of all rows where the SQL predicate is
      true, null counting as false.

    Shares of an empty table are null."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(completeness):
        aggs.append(F.count(F.col(c)).alias(f"_c{i}"))
    for i, (_, pred) in enumerate(rules):
        p = F.expr(pred) if isinstance(pred, str) else pred
        aggs.append(F.count_if(F.coalesce(p, F.lit(False))).alias(f"_r{i}"))
    one = df.agg(*aggs)
    metrics = []
    if size:
        metrics.append(_metric("Dataset", "*", "Size", F.col("_rows")))
    for i, c in enumerate(completeness):
        metrics.append(_metric("Column", c, "Completeness", F.try_divide(F.col(f"_c{i}"), F.col("_rows"))))
    for i, key in enumerate(unique):
        cols = [key] if isinstance(key, str) else list(key)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        groups = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        u = groups.agg(F.try_divide(F.count_if(F.col("_n") == 1), F.sum("_n")).alias(f"_u{i}"))
        one = one.crossJoin(u)
        metrics.append(_metric("Column", ",".join(cols), "Uniqueness", F.col(f"_u{i}")))
    for i, (name, _) in enumerate(rules):
        metrics.append(_metric("Column", name, "Compliance", F.try_divide(F.col(f"_r{i}"), F.col("_rows"))))
    return one.select(F.inline(F.array(*metrics)))


def row_faults(df: DataFrame, required: Sequence[str], unique: str, rules: Sequence[tuple[str, str]],
               name: str = "faults") -> DataFrame:
    """Add ``name``: all faults of each row, joined by '; ' (empty without any).

    A null in a ``required`` column is '<column> missing'; a non-null ``unique``
    value that other rows share, exact repeats included, is '<column> not
    unique'; a rule whose predicate is true adds its own name.  Shared values
    are counted first, and only they are joined back."""
    shared = df.groupBy(unique).agg(F.count("*").alias("_n")).where(F.col(unique).isNotNull() & (F.col("_n") > 1))
    judged = df.join(shared, unique, "left")
    found = [F.when(F.col(c).isNull(), f"{c} missing") for c in required]
    found.append(F.when(F.col("_n").isNotNull(), f"{unique} not unique"))
    found += [F.when(F.expr(predicate), rule) for rule, predicate in rules]
    return judged.select(*df.columns, F.concat_ws("; ", *found).alias(name))


def dq_history(spark: SparkSession, report: DataFrame, path: str, run_id: str) -> DataFrame:
    """Store a report under ``run_id`` in a history table partitioned by run
    id.  Writing the same run id again replaces only that run's rows."""
    (report.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
    schema = T.StructType([*report.select(*REPORT_COLUMNS).schema.fields, T.StructField("run_id", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("run_id", *REPORT_COLUMNS)
