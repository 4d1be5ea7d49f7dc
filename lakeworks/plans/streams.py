"""Trip-message and access-log jobs: decoding with quarantine, the replay
feed, the live payment mart, the replay-safe archive, log parsing and
sliding hit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.logs import parse_access_log
from lakeworks.operators.marts import payment_dimension
from lakeworks.operators.sessions import host_visits
from lakeworks.plans.taxi import read_trips
from lakeworks.session import job_dir
from lakeworks.sources.tables import (LOG_LINE_SCHEMA, TRIP_COLUMNS, TRIP_MESSAGE_SCHEMA,
                                      TRIP_SCHEMA, read_table)
from lakeworks.streaming.marts import (decode_trip_messages, hits_order, sliding_counts,
                                       stream_payment_mart)
from lakeworks.streaming.sinks import (archive_batches, publish_snapshots, read_archive,
                                       read_latest_snapshot)
from lakeworks.streaming.sources import stream_table

DECODED_SCHEMA = T.StructType([T.StructField("msg_partition", T.IntegerType()),
                               T.StructField("msg_offset", T.LongType())] + TRIP_SCHEMA.fields)
PAYMENT_MART_SCHEMA = T.StructType([
    T.StructField("week", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("avg_total_amount", T.DoubleType()), T.StructField("tip_ratio", T.DoubleType())])
URL_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()), T.StructField("hits", T.LongType())])

RUN_ONCE = {"availableNow": True}
# Files read per micro-batch unless a job is told otherwise: enough to keep a
# cluster busy, and a bound on what one batch holds.
MAX_FILES = 1000
# Messages are capped by size: a backlog of many records becomes several batches.
MAX_BYTES = 256 << 20


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_messages", TRIP_MESSAGE_SCHEMA)


def run_decode_trip_messages(spark: SparkSession, data_dir: str,
                             quarantine: str | None = None) -> DataFrame:
    """Typed trips of the valid messages; invalid messages are written with
    their partition, offset and text to a quarantine table."""
    valid, invalid = decode_trip_messages(read_messages(spark, data_dir))
    invalid.write.mode("overwrite").parquet(quarantine or job_dir(spark, "trip_quarantine"))
    return valid


def trip_json(trips: DataFrame) -> DataFrame:
    """One JSON message per trip: vendor id as a number, times as
    'yyyy-MM-dd HH:mm:ss' text, null fields left out."""
    fields = []
    for c in TRIP_COLUMNS:
        if c == "vendor_id":
            fields.append(F.col(c).try_cast("long").alias(c))
        elif isinstance(TRIP_SCHEMA[c].dataType, T.TimestampNTZType):
            fields.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c))
        else:
            fields.append(F.col(c))
    return trips.select(F.to_json(F.struct(*fields)).alias("value"))


def run_publish_trip_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every trip as one JSON message line to a text folder (the
    replay feed) and return the messages read back."""
    target = target or job_dir(spark, "trip_feed")
    trip_json(read_trips(spark, data_dir)).write.mode("overwrite").text(target)
    return spark.read.text(target)


def run_weekly_payment_mart_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                   max_bytes_per_trigger: int = MAX_BYTES) -> DataFrame:
    """Run the live payment mart over the whole topic and return the last
    published snapshot.  State and offsets live in the checkpoint under
    ``work``, so running again resumes without recounting."""
    work = work or job_dir(spark, "payment_mart_stream")
    messages = stream_table(spark, data_dir, "trip_messages", TRIP_MESSAGE_SCHEMA,
                            max_bytes_per_trigger=max_bytes_per_trigger)
    mart = stream_payment_mart(messages, payment_dimension(spark))
    # one row per payment name and week: a snapshot is always small
    query = publish_snapshots(mart, f"{work}/snapshots", f"{work}/checkpoint", "complete", RUN_ONCE,
                              None, single_file=True)
    query.awaitTermination()
    return read_latest_snapshot(spark, f"{work}/snapshots", PAYMENT_MART_SCHEMA)


def run_archive_trip_messages(spark: SparkSession, data_dir: str, work: str | None = None,
                              max_bytes_per_trigger: int = MAX_BYTES) -> DataFrame:
    """Archive decoded messages batch by batch and return the archive."""
    work = work or job_dir(spark, "trip_archive")
    messages = stream_table(spark, data_dir, "trip_messages", TRIP_MESSAGE_SCHEMA,
                            max_bytes_per_trigger=max_bytes_per_trigger)
    valid, _ = decode_trip_messages(messages)
    archive_batches(valid, f"{work}/archive", f"{work}/checkpoint", RUN_ONCE).awaitTermination()
    return read_archive(spark, f"{work}/archive", DECODED_SCHEMA)


def run_parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed; lines that are not well-formed are all null."""
    lines = read_table(spark, data_dir, "log_lines", LOG_LINE_SCHEMA)
    return lines.select("line_id", parse_access_log("line").alias("p")).select("line_id", "p.*")


HOST_VISITS_SQL = r"""WITH lines AS (SELECT DISTINCT line FROM log_lines),
m AS (
  SELECT regexp_extract(line, '^(\S+) \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)$',
                        ['host', 'at', 'sign', 'hh', 'mm', 'method', 'endpoint']) AS f
  FROM lines),
h AS (
  SELECT f.host, f.endpoint, try_strptime(f.at, '%d/%b/%Y:%H:%M:%S')
         - to_minutes(CAST(f.sign || '1' AS INT) * (CAST(f.hh AS INT) * 60 + CAST(f.mm AS INT))) AS event_time
  FROM m WHERE f.host != '' AND try_strptime(f.at, '%d/%b/%Y:%H:%M:%S') IS NOT NULL),
s AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM h WINDOW w AS (PARTITION BY host ORDER BY event_time)),
v AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY event_time, opens DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM s)
SELECT host, min(event_time), date_diff('second', min(event_time), max(event_time)), count(*), count(DISTINCT endpoint),
       count(*) * 60 / nullif(date_diff('second', min(event_time), max(event_time)), 0)
FROM v GROUP BY host, visit"""


def distinct_hits(lines: DataFrame) -> DataFrame:
    """Host, time and endpoint of every different well-formed line.  Lines are
    parsed before copies are dropped: parsing is the costly part, and the
    shuffle that finds copies may leave the lines in very few tasks."""
    parsed = lines.select("line", parse_access_log("line").alias("p")) \
        .select("line", "p.host", "p.event_time", "p.endpoint").where("host is not null")
    return parsed.distinct().drop("line")


def run_host_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of every host in the access log; a line delivered again counts once."""
    return host_visits(distinct_hits(read_table(spark, data_dir, "log_lines", LOG_LINE_SCHEMA)), 60 * gap_minutes)


def run_top_urls_sliding(spark: SparkSession, data_dir: str, work: str | None = None,
                         size: str = "30 seconds", slide: str = "10 seconds",
                         max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Sliding hit counts per endpoint as a stream over the log lines,
    complete result ranked by hits each trigger; returns the last one."""
    work = work or job_dir(spark, "top_urls")
    lines = stream_table(spark, data_dir, "log_lines", LOG_LINE_SCHEMA, max_files_per_trigger)
    counts = sliding_counts(lines, "line", size, slide)
    # each trigger publishes the complete result ranked by hits
    publish_snapshots(counts, f"{work}/snapshots", f"{work}/checkpoint", "complete",
                      RUN_ONCE, order_by=hits_order()).awaitTermination()
    return read_latest_snapshot(spark, f"{work}/snapshots", URL_COUNTS_SCHEMA)


def run_top_urls_sliding_final(spark: SparkSession, data_dir: str, work: str | None = None,
                               lateness: str = "4 hours",
                               max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Sliding hit counts emitted once per closed window: a window closes when
    a line ``lateness`` past its end has been read, is appended to the result
    and leaves the state, so a long-running stream keeps little of it."""
    work = work or job_dir(spark, "top_urls_final")
    lines = stream_table(spark, data_dir, "log_lines", LOG_LINE_SCHEMA, max_files_per_trigger)
    sliding_counts(lines, watermark=lateness).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{work}/checkpoint").trigger(**RUN_ONCE) \
        .start(f"{work}/closed").awaitTermination()
    return spark.read.schema(URL_COUNTS_SCHEMA).parquet(f"{work}/closed")


def _typed(field: str, sql_type: str) -> str:
    return f"TRY_CAST(json_extract_string(value, '$.{field}') AS {sql_type})"


_SQL_TYPES = {"vendor_id": "VARCHAR", "store_and_fwd_flag": "VARCHAR", "passenger_count": "INTEGER",
              "ratecode_id": "INTEGER", "pulocation_id": "INTEGER", "dolocation_id": "INTEGER",
              "payment_type": "INTEGER"}

DECODE_TRIP_MESSAGES_SQL = "WITH m AS (SELECT msg_partition, msg_offset, value FROM trip_messages " \
    "WHERE json_valid(value) AND json_type(value) = 'OBJECT' " \
    "AND regexp_full_match(json_extract_string(value, '$.tpep_pickup_datetime'), " \
    "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') " \
    "AND try_strptime(json_extract_string(value, '$.tpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL)\n" \
    "SELECT msg_partition, msg_offset, " + ", ".join(
        f"try_strptime(json_extract_string(value, '$.{c}'), '%Y-%m-%d %H:%M:%S') AS {c}"
        if c.startswith("tpep_") else f"{_typed(c, _SQL_TYPES.get(c, 'DOUBLE'))} AS {c}"
        for c in TRIP_COLUMNS) + " FROM m"

ARCHIVE_TRIP_MESSAGES_SQL = DECODE_TRIP_MESSAGES_SQL

WEEKLY_PAYMENT_MART_STREAM_SQL = f"""WITH d AS ({DECODE_TRIP_MESSAGES_SQL})
SELECT CAST(weekofyear(d.tpep_pickup_datetime) AS INTEGER) AS week, dim.name AS name,
       avg(d.total_amount) AS avg_total_amount,
       CASE WHEN sum(d.total_amount) = 0 THEN NULL ELSE sum(d.tip_amount) / sum(d.total_amount) END
         AS tip_ratio
FROM d JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
             (5, 'Unknown'), (6, 'Voided trip')) AS dim(id, name) ON d.payment_type = dim.id
GROUP BY 1, 2"""

_LOG_RE = ('^(\\S+) \\S+ \\S+ \\[(\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2}) ([+-])(\\d{2})(\\d{2})\\] '
           '"(\\S+) (\\S+)(?: (\\S+))?" (\\d{3}) (\\d+|-)$')

PARSE_ACCESS_LOG_SQL = f"""WITH p AS (
  SELECT line_id, regexp_matches(line, '{_LOG_RE}') AS shaped,
         regexp_extract(line, '{_LOG_RE}', ['host', 'ts', 'sign', 'hh', 'mm', 'method', 'endpoint',
                                            'protocol', 'status', 'size']) AS g
  FROM log_lines),
q AS (SELECT *, try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S') AS local_ts FROM p),
r AS (SELECT *, shaped AND local_ts IS NOT NULL AS ok FROM q)
SELECT line_id,
  CASE WHEN ok THEN g.host END AS host,
  CASE WHEN ok THEN local_ts - (CASE WHEN g.sign = '-' THEN -1 ELSE 1 END)
       * (TRY_CAST(g.hh AS INTEGER) * 60 + TRY_CAST(g.mm AS INTEGER)) * INTERVAL 1 MINUTE END AS event_time,
  CASE WHEN ok THEN g.method END AS method,
  CASE WHEN ok THEN g.endpoint END AS endpoint,
  CASE WHEN ok AND g.protocol <> '' THEN g.protocol END AS protocol,
  CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
  CASE WHEN ok AND g.size <> '-' THEN TRY_CAST(g.size AS INTEGER) END AS content_size
FROM r"""

TOP_URLS_SLIDING_SQL = f"""WITH p AS ({PARSE_ACCESS_LOG_SQL}),
e AS (SELECT endpoint, epoch_us(event_time) AS us FROM p WHERE event_time IS NOT NULL),
w AS (SELECT endpoint, (us // 10000000) * 10000000 - k * 10000000 AS s
      FROM e, (VALUES (0), (1), (2)) AS t(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end, endpoint,
       count(*) AS hits
FROM w GROUP BY s, endpoint"""

TOP_URLS_SLIDING_FINAL_SQL = f"""WITH t AS ({TOP_URLS_SLIDING_SQL}),
m AS (SELECT max(event_time) AS newest FROM ({PARSE_ACCESS_LOG_SQL}))
SELECT t.* FROM t, m WHERE t.window_end + INTERVAL 4 HOUR <= m.newest"""
