"""Jobs give the same results in a session left at Spark's defaults for
partition overwrites and in a non-UTC session time zone."""

from __future__ import annotations

import contextlib

from conftest import duck, rows_equal
from lakeworks.plans import quality, retail, retail_sql, streams, taxi


@contextlib.contextmanager
def session_settings(spark, **conf):
    previous = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "static",
            "spark.sql.session.timeZone": "America/New_York"}


def test_partition_replacing_jobs_under_static_mode(spark, sf001):
    with session_settings(spark, **SETTINGS):
        hist = quality.run_quality_history(spark, sf001).collect()
        rows_equal(hist, duck(quality.QUALITY_HISTORY_SQL, sf001, ["product_stock"]))
        mart = taxi.run_refresh_daily_tips_mart(spark, sf001).collect()
        rows_equal(mart, duck(taxi.DAILY_TIPS_MART_SQL, sf001, ["taxi_trips"]))


def test_time_parsing_jobs_in_another_zone(spark, sf001):
    with session_settings(spark, **SETTINGS):
        rows_equal(streams.run_parse_access_log(spark, sf001).collect(),
                   duck(streams.PARSE_ACCESS_LOG_SQL, sf001, ["log_lines"]))
        rows_equal(streams.run_decode_trip_messages(spark, sf001).collect(),
                   duck(streams.DECODE_TRIP_MESSAGES_SQL, sf001, ["trip_messages"]))
        rows_equal(taxi.run_monthly_tips_report(spark, sf001).collect(),
                   duck(taxi.MONTHLY_TIPS_REPORT_SQL, sf001, ["taxi_trips"]))
        rows_equal(retail.run_active_users(spark, sf001).collect(),
                   duck(retail_sql.ACTIVE_USERS_SQL, sf001, ["retail_lines", "category_keywords"]))
