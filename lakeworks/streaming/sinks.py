"""Streaming sinks that stay correct across restarts and replays: whole-
result snapshots per trigger, per-batch archives, Kafka publishing and a
named in-memory preview."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeworks.session import newest_complete


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict,
           batch_fn: Callable[[DataFrame, int], None], name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def in_one_partition(df: DataFrame) -> DataFrame:
    """All rows of a small result in one partition, in their order.  Sorting
    and all else before it keep their own tasks; ``coalesce(1)`` would run them
    in a single task that holds the sort memory of every partition at once."""
    place = "_place"
    return df.withColumn(place, F.monotonically_increasing_id()).repartition(1) \
        .sortWithinPartitions(place).drop(place)


def publish_snapshots(df: DataFrame, path: str, checkpoint: str, mode: str = "complete",
                      trigger: dict | None = None, name: str | None = None,
                      single_file: bool = False, order_by: list | None = None) -> StreamingQuery:
    """Publish the whole current result each trigger as JSON lines under
    ``path/batch=<id>``.  A replayed batch id overwrites its own snapshot, so
    a restart from the checkpoint never leaves a partial or doubled one.

    A sorted result is written by all tasks in parallel; its part files, read
    in name order, keep the sort.  ``single_file`` writes one file instead,
    only for results that stay small (one row per fixed group).

    With ``order_by`` each micro-batch result is persisted once and then
    sorted, so sampling the sort keys does not run the stateful part of the
    batch a second time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if order_by:
            batch = batch.persist()
        try:
            ordered = batch.orderBy(*order_by) if order_by else batch
            out = ordered.select(F.to_json(F.struct(*batch.columns)).alias("value"))
            if single_file:
                out = in_one_partition(out)
            out.write.mode("overwrite").text(f"{path}/batch={batch_id:010d}")
        finally:
            if order_by:
                batch.unpersist()

    return _start(df, mode, checkpoint, trigger or {"processingTime": "10 seconds"}, write, name)


def read_latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The most recent finished snapshot written by :func:`publish_snapshots`;
    older ones are not opened."""
    latest = newest_complete(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.text(latest).select(F.from_json("value", schema).alias("r")).select("r.*")


def archive_batches(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Append each micro-batch as JSON files under ``path/batch_id=<id>``; a
    replayed batch replaces its own folder, so every row lands exactly once."""
    return _start(df, "append", checkpoint, trigger or {"processingTime": "10 seconds"},
                  archive_writer(path), name)


def archive_writer(path: str) -> Callable[[DataFrame, int], None]:
    """The per-batch writer of :func:`archive_batches`: JSON files under
    ``path/batch_id=<id>``, overwriting that batch's own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").json(f"{path}/batch_id={batch_id:010d}")

    return write


def read_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of an archive written by :func:`archive_batches`."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).json(path).drop("batch_id")


def publish_kafka(df: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str,
                  mode: str = "complete", trigger: dict | None = None) -> StreamingQuery:
    """Publish every result row as one JSON message to a Kafka topic."""
    return (df.select(F.to_json(F.struct(*df.columns)).alias("value")).writeStream
              .format("kafka").outputMode(mode)
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def preview_stream(df: DataFrame, name: str, sink: str = "memory", mode: str = "complete") -> StreamingQuery:
    """Show the current result of a named query (console) or keep it as an
    in-memory table ``name`` for interactive inspection."""
    return df.writeStream.outputMode(mode).format(sink).queryName(name).start()


def publish_table(df: DataFrame, value_col: str, target: str, kafka: dict | None = None) -> None:
    """Publish a batch of messages (one per row of ``value_col``): to a Kafka
    topic when ``kafka`` gives {'topic': ..., 'kafka.bootstrap.servers': ...},
    else as text lines in ``target``."""
    out = df.select(F.col(value_col).alias("value"))
    if kafka:
        out.write.format("kafka").options(**kafka).save()
    else:
        out.write.mode("overwrite").text(target)
