"""Message decoding, the replay feed round trip, stream-equals-batch for
the live marts, restarts from a checkpoint, and access-log parsing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import rows_equal
from lakeworks.operators.marts import payment_dimension, weekly_payment_mart
from lakeworks.plans import streams
from lakeworks.plans.taxi import read_trips
from lakeworks.sources.tables import TRIP_COLUMNS
from lakeworks.streaming.marts import decode_trip_messages, sliding_counts
from lakeworks.streaming.sinks import in_one_partition


def test_decode_keeps_fields_and_quarantines_junk(spark):
    # made-up messages: a bad tip, junk, a truncated body, an empty object
    msgs = spark.createDataFrame([
        (0, 1, '{"vendor_id": 2, "tpep_pickup_datetime": "2020-06-29 10:11:48", "tip_amount": "n/a",'
               ' "total_amount": 12.5, "payment_type": null, "extra_key": 1}'),
        (0, 2, "ping"), (0, 3, '{"vendor_id": 2, "tpep_pickup_datetime": "2020-0'), (1, 4, "{}"),
        (1, 5, ""), (1, 6, '{"tpep_pickup_datetime": "29.06.2020 10:11"}')],
        "msg_partition int, msg_offset long, value string")
    valid, invalid = decode_trip_messages(msgs)
    rows = valid.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.vendor_id == "2" and r.tip_amount is None and r.total_amount == 12.5
    assert r.tpep_pickup_datetime == dt.datetime(2020, 6, 29, 10, 11, 48)
    assert sorted(x.msg_offset for x in invalid.collect()) == [2, 3, 4, 5, 6]


def test_decode_matches_direct_json_parse(spark, sf001):
    import json
    got = streams.run_decode_trip_messages(spark, sf001).collect()
    raw = streams.read_messages(spark, sf001).collect()
    expected = 0
    for m in raw:
        try:
            body = json.loads(m.value)
        except (ValueError, TypeError):
            continue
        if not isinstance(body, dict):
            continue
        p = body.get("tpep_pickup_datetime")
        if isinstance(p, str) and len(p) == 19:
            try:
                dt.datetime.strptime(p, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            expected += 1
    assert len(got) == expected


def test_publish_then_decode_round_trips(spark, sf001):
    feed = streams.run_publish_trip_messages(spark, sf001)
    msgs = feed.select(F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"),
                       "value")
    back, bad = decode_trip_messages(msgs)
    assert bad.count() == 0
    a = back.select(*TRIP_COLUMNS).collect()
    b = read_trips(spark, sf001).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_stream_mart_equals_batch_and_restart_does_not_recount(spark, sf001, scratch):
    work = f"{scratch}/mart"
    first = streams.run_weekly_payment_mart_stream(spark, sf001, work).collect()
    valid, _ = decode_trip_messages(streams.read_messages(spark, sf001))
    batch = weekly_payment_mart(valid, payment_dimension(spark)).collect()
    rows_equal(first, batch)
    again = streams.run_weekly_payment_mart_stream(spark, sf001, work).collect()
    rows_equal(again, batch)


def test_archive_holds_each_valid_message_once(spark, sf001, scratch):
    work = f"{scratch}/arch"
    got = streams.run_archive_trip_messages(spark, sf001, work)
    direct = streams.run_decode_trip_messages(spark, sf001, f"{scratch}/q")
    rows_equal(got.collect(), direct.collect())
    again = streams.run_archive_trip_messages(spark, sf001, work)
    assert again.count() == direct.count()
    assert again.groupBy("msg_partition", "msg_offset").count().where("count > 1").count() == 0


def test_parse_access_log_cases(spark):
    # made-up log lines covering both offset signs, no protocol, '-' size and junk
    lines = spark.createDataFrame([
        (1, 'gw0 - - [07/Mar/2024:03:35:05 -0400] "GET /a.gif HTTP/1.0" 200 30861'),
        (2, '10.0.0.1 - - [07/Mar/2024:03:35:05 +0200] "POST /b?x=1" 304 -'),
        (3, 'junk line'), (4, ''), (5, 'host - - [07/Mar/2024:03:35:05 -0400] "GET /a.gif HTTP/1.0" 20')],
        "line_id long, line string")
    from lakeworks.functions.logs import parse_access_log
    got = {r.line_id: r for r in lines.select("line_id", parse_access_log("line").alias("p"))
           .select("line_id", "p.*").collect()}
    assert got[1].event_time == dt.datetime(2024, 3, 7, 7, 35, 5)
    assert got[1].protocol == "HTTP/1.0" and got[1].content_size == 30861 and got[1].status == 200
    assert got[2].event_time == dt.datetime(2024, 3, 7, 1, 35, 5)
    assert got[2].protocol is None and got[2].content_size is None and got[2].endpoint == "/b?x=1"
    for i in (3, 4, 5):
        assert all(v is None for k, v in got[i].asDict().items() if k != "line_id")


def test_top_urls_stream_equals_batch(spark, sf001, scratch):
    got = streams.run_top_urls_sliding(spark, sf001, f"{scratch}/urls").collect()
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    batch = sliding_counts(lines).collect()
    rows_equal(got, batch)
    parsed = streams.run_parse_access_log(spark, sf001).where("event_time is not null").count()
    assert sum(r.hits for r in got) == 3 * parsed


def test_reference_sql(spark, sf001):
    from conftest import duck
    for job, query, tables in [
        (streams.run_decode_trip_messages, streams.DECODE_TRIP_MESSAGES_SQL, ["trip_messages"]),
        (streams.run_parse_access_log, streams.PARSE_ACCESS_LOG_SQL, ["log_lines"]),
    ]:
        rows_equal(job(spark, sf001).collect(), duck(query, sf001, tables))
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    rows_equal(sliding_counts(lines).collect(), duck(streams.TOP_URLS_SLIDING_SQL, sf001, ["log_lines"]))
    valid, _ = decode_trip_messages(streams.read_messages(spark, sf001))
    rows_equal(weekly_payment_mart(valid, payment_dimension(spark)).collect(),
               duck(streams.WEEKLY_PAYMENT_MART_STREAM_SQL, sf001, ["trip_messages"]))


def test_stream_over_several_files_and_restart(spark, sf001, scratch):
    from lakeworks.streaming.sinks import (archive_writer, publish_snapshots, read_archive,
                                           read_latest_snapshot)
    from lakeworks.streaming.sources import stream_message_files
    from lakeworks.streaming.marts import stream_payment_mart
    msgs = streams.read_messages(spark, sf001)
    topic = f"{scratch}/topic"
    parts = [msgs.where(F.col("msg_offset") % 4 == i) for i in range(4)]
    for i, part in enumerate(parts[:3]):
        part.coalesce(1).write.mode("append").parquet(topic)
    work = f"{scratch}/live"

    def run():
        stream = stream_message_files(spark, topic, max_files_per_trigger=1)
        mart = stream_payment_mart(stream, payment_dimension(spark))
        q = publish_snapshots(mart, f"{work}/snap", f"{work}/ckpt", "complete", {"availableNow": True},
                              single_file=True)
        q.awaitTermination()
        return q

    q = run()
    assert q.lastProgress is not None
    first_three = msgs.where(F.col("msg_offset") % 4 < 3)
    valid, _ = decode_trip_messages(first_three)
    rows_equal(read_latest_snapshot(spark, f"{work}/snap", streams.PAYMENT_MART_SCHEMA).collect(),
               weekly_payment_mart(valid, payment_dimension(spark)).collect())
    batches = spark.read.text(f"{work}/snap").select("batch").distinct().count()
    assert batches >= 3
    parts[3].coalesce(1).write.mode("append").parquet(topic)
    run()
    valid_all, _ = decode_trip_messages(msgs)
    rows_equal(read_latest_snapshot(spark, f"{work}/snap", streams.PAYMENT_MART_SCHEMA).collect(),
               weekly_payment_mart(valid_all, payment_dimension(spark)).collect())
    # a replayed archive batch replaces its own output instead of adding to it
    arch = f"{scratch}/arch"
    write = archive_writer(arch)
    batch = valid_all.orderBy("msg_partition", "msg_offset").limit(5)
    write(batch, 0)
    write(batch, 0)
    write(valid_all.orderBy("msg_partition", "msg_offset").offset(5).limit(3), 1)
    assert read_archive(spark, arch, streams.DECODED_SCHEMA).count() == 8


def test_sliding_counts_with_watermark_emit_final_windows(spark, sf001, scratch):
    from lakeworks.sources.tables import LOG_LINE_SCHEMA
    from lakeworks.streaming.sources import stream_table
    lines = stream_table(spark, sf001, "log_lines", LOG_LINE_SCHEMA, 1)
    counts = sliding_counts(lines, watermark="1 hour")
    q = (counts.writeStream.outputMode("append").format("parquet")
         .option("path", f"{scratch}/final").option("checkpointLocation", f"{scratch}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = {(r.window_start, r.endpoint): r.hits for r in spark.read.parquet(f"{scratch}/final").collect()}
    batch = {(r.window_start, r.endpoint): r.hits
             for r in sliding_counts(spark.read.parquet(f"{sf001}/log_lines.parquet")).collect()}
    # closed windows are final; rows later than the watermark may be missing
    assert emitted and all(k in batch and v <= batch[k] for k, v in emitted.items())


def test_preview_stream_shows_the_current_result(spark, sf001):
    from lakeworks.sources.tables import TRIP_MESSAGE_SCHEMA
    from lakeworks.streaming.sinks import preview_stream
    from lakeworks.streaming.sources import stream_table
    msgs = stream_table(spark, sf001, "trip_messages", TRIP_MESSAGE_SCHEMA, 1)
    q = preview_stream(msgs.groupBy("msg_partition").count(), "message_counts_preview")
    try:
        q.processAllAvailable()
        got = {r.msg_partition: r["count"] for r in spark.table("message_counts_preview").collect()}
    finally:
        q.stop()
    direct = {r.msg_partition: r["count"] for r in
              streams.read_messages(spark, sf001).groupBy("msg_partition").count().collect()}
    assert got == direct


def test_a_backlog_is_taken_in_batches_by_size(spark, sf0001, scratch):
    topic = f"{scratch}/trip_messages.parquet"
    spark.read.parquet(f"{sf0001}/trip_messages.parquet").repartition(6).write.parquet(topic)
    largest = max(os.path.getsize(f"{topic}/{f}") for f in os.listdir(topic) if f.endswith(".parquet"))
    want = sorted(map(tuple, streams.run_weekly_payment_mart_stream(spark, sf0001).collect()))
    for _ in range(2):  # a restart counts nothing again
        got = streams.run_weekly_payment_mart_stream(spark, scratch, f"{scratch}/work", 2 * largest).collect()
        assert len(got) == len(want) and all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-6
                                             for a, b in zip(sorted(map(tuple, got)), want))
        batches = [f for f in os.listdir(f"{scratch}/work/checkpoint/offsets") if f.isdigit()]
        assert len(batches) >= 3


def test_a_result_in_one_partition_keeps_its_order_and_its_tasks(spark):
    from pyspark import TaskContext
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    ordered = spark.range(0, 800, 1, 8).select("id", task("id").alias("task"))
    got = in_one_partition(ordered)
    assert got.rdd.getNumPartitions() == 1
    rows = got.collect()
    assert [r.id for r in rows] == list(range(800))
    assert len({r.task for r in rows}) == 8
