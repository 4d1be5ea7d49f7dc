"""Live marts: the weekly payment mart over trip messages and sliding hit
counts per endpoint over access-log lines.  The batch transforms are reused
unchanged on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.json import decode_json
from lakeworks.functions.logs import parse_access_log
from lakeworks.operators.marts import weekly_payment_mart
from lakeworks.sources.tables import TRIP_SCHEMA

PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def decode_trip_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trips, invalid messages) of (msg_partition, msg_offset, value)
    messages.  A message is valid when it is one JSON object whose pickup
    time is text 'yyyy-MM-dd HH:mm:ss'; bad single fields become null."""
    return decode_json(messages, "value", TRIP_SCHEMA, keep=["msg_partition", "msg_offset"],
                       required="tpep_pickup_datetime", required_pattern=PICKUP_PATTERN)


def stream_payment_mart(messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Running weekly payment mart over decoded messages, names joined after
    the aggregate, sorted by name and week (complete output mode)."""
    trips, _ = decode_trip_messages(messages)
    return weekly_payment_mart(trips, payments).orderBy("name", "week")


def sliding_counts(lines: DataFrame, line_col: str = "line", size: str = "30 seconds",
                   slide: str = "10 seconds", watermark: str | None = None) -> DataFrame:
    """Hits per endpoint in every sliding window holding the event time of a
    well-formed log line (each line counts in size/slide windows).

    Without ``watermark`` all windows stay open (late lines still count, for
    complete output); with it, windows older than the watermark are final and
    their state is dropped."""
    parsed = lines.select(parse_access_log(line_col).alias("p")).select("p.*") \
        .where(F.col("event_time").isNotNull())
    if watermark:
        parsed = parsed.withColumn("event_time", F.col("event_time").cast("timestamp")) \
            .withWatermark("event_time", watermark)
    agg = parsed.groupBy(F.window("event_time", size, slide).alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("hits"))
    return agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "endpoint", "hits")


def hits_order() -> list:
    """Hits descending, then window start and endpoint."""
    return [F.desc("hits"), F.asc("window_start"), F.asc("endpoint")]


def rank_by_hits(counts: DataFrame) -> DataFrame:
    """Sort the whole result by hits, descending (legal in complete mode)."""
    return counts.orderBy(*hits_order())
