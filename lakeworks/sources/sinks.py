"""Table sinks: overwrite, date-partitioned loads with per-date replacement,
delimited text, named marts and their refresh."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import job_dir


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result table as Parquet (overwrite by default)."""
    df.write.mode(mode).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing exactly the
    partitions present in ``df`` and keeping every other partition.

    The rebalance hint lets adaptive execution split a large partition value
    over several writer tasks instead of sending a whole day to one task."""
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def publish_load(df: DataFrame, path: str) -> None:
    """Add ``df`` to the table at ``path`` as one load, all of whose rows become
    visible at once.

    The rows are written to a folder that readers skip, which one rename then
    makes part of the table.  Until then, or when the load fails, readers see
    the earlier loads only.  (Where a store copies files to rename a folder, the
    step is as atomic as that store makes it.)"""
    spark = df.sparkSession
    load = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staged = f"{path}/_staged-{load}"
    df.write.parquet(staged)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(folder(staged), folder(f"{path}/load={load}")):
        raise OSError(f"could not publish {staged}")


def read_latest_loads(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The table at ``path``, each ``key`` as its latest load holds it."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(path)
    latest = rows.groupBy(key).agg(F.max("load").alias("load"))
    return rows.join(latest, [key, "load"], "left_semi").select(*schema.names)


def load_partitioned_fact(df: DataFrame, target: str, ts_col: str,
                          partition_col: str = "dt") -> None:
    """Load rows into a fact table partitioned by the calendar date of
    ``ts_col``.  Each date present in the batch is replaced as a whole and
    dates absent from the batch are kept, so re-running a load is harmless."""
    replace_partitions(df.withColumn(partition_col, F.to_date(ts_col)),
                       target, [partition_col])


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    header: bool = False, mode: str = "overwrite") -> None:
    """Write minimally quoted delimited text."""
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def write_lines(df: DataFrame, cols: list[str | Column], path: str,
                sep: str = ";", mode: str = "overwrite") -> None:
    """Write one plain text line per row, the given columns joined by ``sep``."""
    df.select(F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c
                                 for c in cols]).alias("value")) \
      .write.mode(mode).text(path)


def external_table(spark: SparkSession, database: str, name: str, path: str,
                   fmt: str = "parquet", schema=None, options: dict | None = None,
                   database_location: str | None = None) -> DataFrame:
    """Create the database if needed and name a CSV or Parquet directory as a
    table.  CSV tables skip their header line."""
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    full = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=path, source=fmt, schema=schema, **opts)
    return spark.table(full)


def materialize_mart(spark: SparkSession, df: DataFrame, table: str, path: str,
                     partition_cols: Iterable[str] = ()) -> DataFrame:
    """Store a query result as a named table at ``path`` and return the
    stored table.

    A mart is small (one row per group) but may have many partitions (one
    per date), so its rows are spread over the default parallelism by
    partition value: each task then writes only its own dates' files."""
    cols = list(partition_cols)
    if cols:
        df = df.repartition(spark.sparkContext.defaultParallelism, *cols)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if cols:
        writer = writer.partitionBy(*cols)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    writer.saveAsTable(table)
    return spark.table(table)


def refresh_mart(spark: SparkSession, build: Callable[[DataFrame], DataFrame],
                 facts: DataFrame, table: str, date_col: str,
                 fact_date: Column, dates: Iterable | None = None) -> DataFrame:
    """Bring a stored mart, partitioned by ``date_col``, up to date with its
    fact table.

    With ``dates`` only the facts of those dates are re-aggregated and only the
    mart partitions of those dates are overwritten; without them the whole mart
    is rebuilt.  Rewriting the same dates again gives the same table."""
    if dates is None:
        fresh = build(facts)
        mode = "static"
    else:
        wanted = [F.lit(d).cast("date") for d in dates]
        folder = job_dir(spark, "refreshed_dates")  # needed twice below, aggregated once
        build(facts.where(fact_date.isin(*wanted))).write.parquet(folder)
        fresh = spark.read.parquet(folder)
        mode = "dynamic"
    stored_cols = spark.table(table).columns
    # insertInto takes the overwrite mode from the session, not from writer
    # options, so the mode is set for this one write and then restored.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        (fresh.select(*stored_cols).repartition(spark.sparkContext.defaultParallelism, date_col)
              .write.mode("overwrite").insertInto(table))
    finally:
        spark.conf.set(key, previous)
    if dates is not None:
        # A refreshed date that no longer yields any row must lose its old
        # rows too; the dates are the caller's short list, not data.
        present = {r[0] for r in fresh.select(date_col).distinct().collect()}
        for d in dates:
            if d not in present:
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({date_col} = DATE'{d}')")
    spark.catalog.refreshTable(table)
    return spark.table(table)
