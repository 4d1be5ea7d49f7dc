"""Sessions: a key's events in time order, parted by gaps.

Events are range-partitioned by key and time, so a key with most of all events
is spread over many tasks.  What crosses a border between two ranges is one
row: the last event before it and the start of the session then open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import job_dir

_RANGE, _TIE, _START = "_session_range", "_session_tie", "_session_start"


def _carried(ranges: DataFrame, value: str) -> DataFrame:
    """For every range, the nearest non-null ``value`` of an earlier range."""
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.select(_RANGE, F.last(value, ignorenulls=True).over(before).alias(value))


def session_starts(events: DataFrame, key: str, time: str, gap_seconds: int, name: str = "started_at",
                   ranges: int | None = None) -> DataFrame:
    """Add ``name``: the time of the first event of each event's session.

    An event opens a session when it comes more than ``gap_seconds`` after the
    key's previous one.  Events without a key or time are left out; equal
    events belong to the same session."""
    spark = events.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = job_dir(spark, "sessions")
    events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn(_TIE, F.rand(5)) \
        .repartitionByRange(ranges, key, time, _TIE).withColumn(_RANGE, F.spark_partition_id()) \
        .write.parquet(folder)
    ranged = spark.read.parquet(folder)
    inside = Window.partitionBy(_RANGE, key).orderBy(time, _TIE)

    last = F.struct(F.col(key).alias("key"), F.col(time).alias("time"))
    ends = ranged.groupBy(_RANGE).agg(F.max(last).alias("_before"))  # one row a range
    previous = F.coalesce(F.lag(time).over(inside), F.when(F.col("_before.key") == F.col(key), F.col("_before.time")))
    opened = ranged.join(F.broadcast(_carried(ends, "_before")), _RANGE, "left").withColumn("_previous", previous) \
        .withColumn(_START, F.when(F.col("_previous").isNull() | (
            F.col(time) > F.timestamp_add("SECOND", F.lit(gap_seconds), "_previous")), F.col(time)))

    opening = F.when(F.col(_START).isNotNull(), last)
    # A range without an opening continues an earlier session of the same key.
    open_starts = opened.groupBy(_RANGE).agg(F.max(opening).alias("_open"))
    latest = F.last(_START, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return opened.join(F.broadcast(_carried(open_starts, "_open")), _RANGE, "left") \
        .select(*events.columns, F.coalesce(latest, F.col("_open.time")).alias(name))


def host_visits(hits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit of a host: its start, duration in seconds, hits,
    distinct endpoints and hits per minute (null for visits of no duration).
    ``hits`` has ``host``, ``event_time`` and ``endpoint``."""
    placed = session_starts(hits.select("host", "event_time", "endpoint"), "host", "event_time", gap_seconds)
    # counted by endpoint first, so that one endless visit is spread over tasks too
    by_endpoint = placed.groupBy("host", "started_at", "endpoint").agg(
        F.count("*").alias("hits"), F.max("event_time").alias("ended_at"))
    visits = by_endpoint.groupBy("host", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits"), F.count("endpoint").alias("endpoints"))
    duration = F.timestamp_diff("SECOND", "started_at", "ended_at")
    return visits.select("host", "started_at", duration.alias("duration"), "hits", "endpoints",
                         F.try_divide(F.col("hits") * 60.0, duration.cast("double")).alias("hits_per_min"))
