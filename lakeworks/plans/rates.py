"""Exchange-rate loads: daily XML files into a date-partitioned warehouse
table where all dates of a load are replaced in one step, and the flattened
comma-separated staging files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import job_dir
from lakeworks.sources.rates import RATE_COLUMNS, parse_rate_documents, rate_csv_lines, rate_rows
from lakeworks.sources.sinks import publish_load, read_latest_loads
from lakeworks.sources.tables import read_table

RATE_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()), T.StructField("id", T.StringType()), T.StructField("num_code", T.StringType()),
    T.StructField("char_code", T.StringType()), T.StructField("nominal", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("value", T.DecimalType(18, 4))])


def load_rate_files(files: DataFrame, target: str) -> None:
    """Apply a batch of fetched rate files to the table at ``target``.

    Within the batch the last-fetched file of each date wins (fetched_at,
    then file_name).  Each date present is replaced as a whole and other dates
    are kept, so loading a file again changes nothing.  Readers see the table as
    before the load or as after it, never some dates of each.  A date whose file lists no currency is stored as a
    single marker row with a null id, which readers skip, so the date's old
    rows are still removed."""
    docs = parse_rate_documents(files, keep=["file_name", "fetched_at"])
    docs = docs.withColumn("_dt", F.try_to_date(F.col("date_text"), "dd.MM.yyyy")) \
               .where(F.col("_dt").isNotNull())
    # the last file of each date: a per-date aggregate over (fetched_at,
    # file_name), then a semi-join keeps that file's document
    newest = docs.groupBy("_dt").agg(F.max(F.struct("fetched_at", "file_name")).alias("_last"))
    newest = newest.select("_dt", F.col("_last.file_name").alias("file_name"))
    last = docs.join(newest, ["_dt", "file_name"], "left_semi")
    has_rows = F.coalesce(F.size("valutes"), F.lit(0)) > 0
    rows = rate_rows(last.where(has_rows), keep=[]).select(*RATE_COLUMNS)
    markers = last.where(~has_rows).select(
        F.col("_dt").alias("dt"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in RATE_SCHEMA if f.name != "dt"])
    publish_load(rows.unionByName(markers).select(*RATE_SCHEMA.names), target)


def read_rates(spark: SparkSession, target: str) -> DataFrame:
    """The stored rates (markers of empty dates skipped)."""
    t = read_latest_loads(spark, target, RATE_SCHEMA, "dt")
    return t.where(F.col("id").isNotNull()).select(*RATE_COLUMNS)


def run_load_exchange_rates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every fetched rate file and return the warehouse table."""
    target = target or job_dir(spark, "exchange_rates")
    load_rate_files(read_table(spark, data_dir, "rate_files"), target)
    return read_rates(spark, target)


def run_rates_to_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Flatten each fetched file into staging CSV lines, written as one CSV
    file per input file (a folder per file name); returns the lines."""
    target = target or job_dir(spark, "rates_csv")
    docs = parse_rate_documents(read_table(spark, data_dir, "rate_files"), keep=["file_name"])
    lines = rate_csv_lines(docs, keep=["file_name"])
    (lines.repartition("file_name").sortWithinPartitions("file_name", "position")
          .select("line", "file_name").write.mode("overwrite").partitionBy("file_name")
          .text(target))
    return lines
