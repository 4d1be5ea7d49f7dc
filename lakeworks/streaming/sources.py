"""Streaming sources: a topic (Kafka, or a folder of message files with the
same columns), a watched folder of text files, or a Parquet table read as a
stream of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import table_path
from lakeworks.sources.tables import TRIP_MESSAGE_SCHEMA


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files.

    A micro-batch takes files of ``max_bytes_per_trigger`` bytes in all (one
    file at least), or, without it, ``max_files_per_trigger`` files."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir)


def stream_messages(spark: SparkSession, topic: str, bootstrap_servers: str,
                    max_offsets_per_trigger: int = 1000, starting_offsets: str = "earliest",
                    options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic, at most ``max_offsets_per_trigger``
    records per trigger, as (msg_partition, msg_offset, msg_ts, value)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
                      F.col("value").cast("string").alias("value"))


def stream_message_files(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A topic landed as Parquet message files (same columns as the Kafka
    form), read as a stream."""
    return (spark.readStream.schema(TRIP_MESSAGE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of each new file in a watched folder, oldest files first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
