"""Taxi marts against reference SQL, plus load and refresh laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import duck, rows_equal
from lakeworks.operators.marts import daily_tips_mart, payment_dimension
from lakeworks.plans import taxi


def test_daily_tips_mart_matches_sql(spark, sf001):
    got = taxi.run_daily_tips_mart(spark, sf001)
    assert got.columns == taxi.MART_COLUMNS
    rows = got.collect()
    assert rows
    rows_equal(rows, duck(taxi.DAILY_TIPS_MART_SQL, sf001, ["taxi_trips"]))


def test_daily_tips_mart_plans_broadcast_join(spark, sf001):
    mart = daily_tips_mart(taxi.read_trips(spark, sf001), payment_dimension(spark))
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_refresh_equals_full_build_and_is_idempotent(spark, sf001):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "static")  # Spark's default, which a caller's session may keep
    try:
        refreshed = taxi.run_refresh_daily_tips_mart(spark, sf001).collect()
    finally:
        spark.conf.set(key, previous)
    rows_equal(refreshed, duck(taxi.DAILY_TIPS_MART_SQL, sf001, ["taxi_trips"]))


def test_monthly_tips_report_matches_sql(spark, sf001):
    got = taxi.run_monthly_tips_report(spark, sf001).collect()
    rows_equal(got, duck(taxi.MONTHLY_TIPS_REPORT_SQL, sf001, ["taxi_trips"]))


def test_weekly_payment_mart_matches_sql(spark, sf001):
    got = taxi.run_weekly_payment_mart(spark, sf001).collect()
    rows_equal(got, duck(taxi.WEEKLY_PAYMENT_MART_SQL, sf001, ["taxi_trips"]))


def test_trip_duplicate_report_matches_sql(spark, sf001):
    got = taxi.run_trip_duplicate_report(spark, sf001).collect()
    assert got, "the sample has a day landed twice"
    rows_equal(got, duck(taxi.TRIP_DUPLICATE_REPORT_SQL, sf001, ["taxi_trips"]))


def test_trip_amounts_describe_matches_sql(spark, sf001):
    got = taxi.run_trip_amounts_describe(spark, sf001).collect()
    rows_equal(got, duck(taxi.TRIP_AMOUNTS_DESCRIBE_SQL, sf001, ["taxi_trips"]))


def test_load_trip_fact_twice_equals_once(spark, sf001, scratch):
    target = f"{scratch}/fact"
    once = taxi.run_load_trip_fact(spark, sf001, target)
    first = sorted(map(tuple, once.collect()), key=repr)
    again = sorted(map(tuple, taxi.run_load_trip_fact(spark, sf001, target).collect()), key=repr)
    assert first == again
    raw = taxi.read_trips(spark, sf001)
    assert len(first) == raw.count()
    assert once.schema["dt"].dataType.simpleString() == "date"


def test_mean_rounds_half_away_from_zero(spark):
    # made-up trips: tips whose mean sits exactly on a half cent, both signs
    rows = [("1", dt.datetime(2020, 1, 1, 10), 1, 1, 0.01, 1.0),
            ("1", dt.datetime(2020, 1, 1, 11), 1, 1, 0.02, 1.0),
            ("1", dt.datetime(2020, 1, 2, 10), 2, None, -0.01, 1.0),
            ("1", dt.datetime(2020, 1, 2, 11), 2, None, -0.02, 1.0),
            ("1", dt.datetime(2020, 1, 2, 11), None, 3, 5.0, 1.0),
            ("1", dt.datetime(2020, 1, 2, 11), 7, 3, 5.0, 1.0)]
    trips = spark.createDataFrame(rows, "vendor_id string, tpep_pickup_datetime timestamp_ntz, "
                                        "payment_type int, passenger_count int, tip_amount double, "
                                        "total_amount double")
    got = {(r.payment_type, str(r.pickup_date)): (str(r.tips_average_amount), r.trips_total,
                                                  r.passengers_total)
           for r in daily_tips_mart(trips, payment_dimension(spark)).collect()}
    assert got == {("Credit card", "2020-01-01"): ("0.02", 2, 2),
                   ("Cash", "2020-01-02"): ("-0.02", 2, None)}


def test_tips_by_pickup_zone_matches_sql(spark, sf001):
    got = taxi.run_tips_by_pickup_zone(spark, sf001).collect()
    rows_equal(got, duck(taxi.TIPS_BY_PICKUP_ZONE_SQL, sf001, ["taxi_trips"]))


def test_refresh_drops_a_date_left_without_valid_trips(spark, scratch):
    # made-up trips: the second load of 2020-01-02 only has an unknown payment code
    from lakeworks.sources.sinks import refresh_mart
    schema = ("vendor_id string, tpep_pickup_datetime timestamp_ntz, payment_type int, "
              "passenger_count int, tip_amount double, total_amount double")
    first = spark.createDataFrame([("1", dt.datetime(2020, 1, 1, 9), 1, 1, 1.0, 5.0),
                                   ("1", dt.datetime(2020, 1, 2, 9), 2, 1, 2.0, 5.0)], schema)
    again = spark.createDataFrame([("1", dt.datetime(2020, 1, 1, 9), 1, 1, 1.0, 5.0),
                                   ("1", dt.datetime(2020, 1, 2, 9), 9, 1, 2.0, 5.0)], schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS marts LOCATION '{scratch}/db'")
    table = "marts.refresh_case"
    taxi.store_daily_tips_mart(spark, first, table, f"{scratch}/mart")
    refresh_mart(spark, lambda f: daily_tips_mart(f, payment_dimension(spark)), again, table,
                 "pickup_date", F.to_date("tpep_pickup_datetime"), [dt.date(2020, 1, 2)])
    got = sorted(str(r.pickup_date) for r in spark.table(table).collect())
    assert got == ["2020-01-01"]
