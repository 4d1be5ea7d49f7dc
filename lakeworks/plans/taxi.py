"""Taxi jobs: the partitioned trip fact, the daily tips mart and its
refresh, the monthly tips report, the weekly payment mart, the duplicate-load
report and a first statistical look at the trip amounts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.marts import (daily_tips_mart, duplicate_rows_by_date, monthly_tips,
                                       payment_dimension, tips_by_zone, weekly_payment_mart)
from lakeworks.operators.models import fit_regressor
from lakeworks.operators.quantiles import describe_columns
from lakeworks.operators.splits import random_split
from lakeworks.session import job_dir, work_root
from lakeworks.sources.sinks import (load_partitioned_fact, materialize_mart, refresh_mart,
                                     write_lines)
from lakeworks.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA, read_table
from lakeworks.sources.text import LOSSLESS, ingest_files

MART_COLUMNS = ["payment_type", "pickup_date", "tips_average_amount", "trips_total",
                "passengers_total"]
AMOUNT_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]

# Reference SQL over the raw table, written for DuckDB.
PAYMENT_DIM_SQL = """(VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
    (5, 'Unknown'), (6, 'Voided trip')) AS dim(id, name)"""

DAILY_TIPS_MART_SQL = f"""
WITH g AS (
  SELECT dim.name AS payment_type, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
         SUM(CAST(CAST(t.tip_amount AS DECIMAL(18, 2)) * 100 AS BIGINT)) AS c,
         COUNT(t.tip_amount) AS k, COUNT(*) AS trips_total, SUM(t.passenger_count) AS passengers_total
  FROM taxi_trips t JOIN {PAYMENT_DIM_SQL} ON t.payment_type = dim.id
  GROUP BY 1, 2)
SELECT payment_type, pickup_date,
       CAST(SIGN(c) * FLOOR((ABS(c) * 2 + k) / (2 * k)) / 100 AS DECIMAL(12, 2)) AS tips_average_amount,
       CAST(trips_total AS BIGINT) AS trips_total, CAST(passengers_total AS BIGINT) AS passengers_total
FROM g
"""

MONTHLY_TIPS_REPORT_SQL = """
WITH t AS (
  SELECT CASE WHEN payment_type IS NULL THEN 'Unknown'
              WHEN payment_type = 1 THEN 'Credit card' WHEN payment_type = 2 THEN 'Cash'
              WHEN payment_type = 3 THEN 'No charge' WHEN payment_type = 4 THEN 'Dispute'
              WHEN payment_type = 5 THEN 'Unknown' WHEN payment_type = 6 THEN 'Voided trip'
              ELSE CAST(payment_type AS VARCHAR) END AS payment_label,
         strftime(tpep_pickup_datetime, '%Y-%m') AS month, tip_amount
  FROM taxi_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-01-01'),
g AS (
  SELECT payment_label, month, SUM(CAST(CAST(tip_amount AS DECIMAL(18, 2)) * 100 AS BIGINT)) AS c,
         COUNT(tip_amount) AS k
  FROM t GROUP BY 1, 2 HAVING COUNT(tip_amount) > 0)
SELECT payment_label, month,
       CAST(SIGN(c) * FLOOR((ABS(c) * 2 + k) / (2 * k)) / 100 AS DECIMAL(12, 2)) AS tips_average_amount
FROM g
"""

WEEKLY_PAYMENT_MART_SQL = f"""
SELECT CAST(weekofyear(t.tpep_pickup_datetime) AS INTEGER) AS week, dim.name AS name,
       AVG(t.total_amount) AS avg_total_amount,
       CASE WHEN SUM(t.total_amount) = 0 THEN NULL
            ELSE SUM(t.tip_amount) / SUM(t.total_amount) END AS tip_ratio
FROM taxi_trips t JOIN {PAYMENT_DIM_SQL} ON t.payment_type = dim.id
GROUP BY 1, 2
"""

TRIP_DUPLICATE_REPORT_SQL = f"""
WITH g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS n
  FROM taxi_trips GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT pickup_date, CAST(SUM(n) AS BIGINT) AS rows_total, CAST(SUM(n - 1) AS BIGINT) AS extra_copies,
       SUM(n - 1) / SUM(n) AS extra_share
FROM g GROUP BY pickup_date HAVING SUM(n - 1) > 0
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(["1"] + TRIP_COLUMNS))

TRIP_AMOUNTS_DESCRIBE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS std, MIN({c}) AS min_value,
       QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS median,
       QUANTILE_CONT({c}, 0.75) AS q75, MAX({c}) AS max_value
FROM taxi_trips""" for c in AMOUNT_COLUMNS)

TIPS_BY_PICKUP_ZONE_SQL = """
WITH g AS (
  SELECT pulocation_id, count(*) AS trips,
         sum(CAST(CAST(tip_amount AS DECIMAL(18, 2)) * 100 AS BIGINT)) AS c, count(tip_amount) AS k,
         sum(CAST(CAST(total_amount AS DECIMAL(18, 2)) * 100 AS BIGINT)) AS t
  FROM taxi_trips GROUP BY 1)
SELECT pulocation_id, trips,
       CAST(SIGN(c) * FLOOR((ABS(c) * 2 + k) / (2 * k)) / 100 AS DECIMAL(12, 2)) AS tips_average_amount,
       CAST(c / 100 AS DECIMAL(18, 2)) AS tips_sum, CASE WHEN t = 0 THEN NULL ELSE c / t END AS tip_ratio
FROM g
"""

LOAD_TRIP_FACT_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS dt FROM taxi_trips"

REFRESH_MART_FROM_FACT_SQL = DAILY_TIPS_MART_SQL.replace("FROM taxi_trips t", """FROM (
    SELECT * FROM taxi_trips WHERE CAST(tpep_pickup_datetime AS DATE) <> DATE '2020-03-16'
    UNION ALL
    SELECT DISTINCT * FROM taxi_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2020-03-16') t""")

REFRESH_DATES = [_dt.date(2020, 3, 16), _dt.date(2020, 7, 1)]


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips, typed by the declared 18-column schema."""
    return read_table(spark, data_dir, "taxi_trips", TRIP_SCHEMA)


def _mart_database(spark: SparkSession) -> str:
    location = f"{work_root(spark)}/lakeworks/warehouse/marts.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS marts LOCATION '{location}'")
    return "marts"


def store_daily_tips_mart(spark: SparkSession, trips: DataFrame, table: str, path: str) -> DataFrame:
    """Build the daily tips mart and store it as a named table partitioned by
    pickup date (so single dates can be refreshed later)."""
    mart = daily_tips_mart(trips, payment_dimension(spark))
    materialize_mart(spark, mart, table, path, ["pickup_date"])
    return spark.table(table).select(*MART_COLUMNS)


def run_daily_tips_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship star-schema mart over every landed trip, stored as the named
    table ``marts.daily_tips_mart`` and read back."""
    db = _mart_database(spark)
    return store_daily_tips_mart(spark, read_trips(spark, data_dir), f"{db}.daily_tips_mart",
                                 job_dir(spark, "daily_tips_mart"))


def run_refresh_daily_tips_mart(spark: SparkSession, data_dir: str,
                                dates=tuple(REFRESH_DATES)) -> DataFrame:
    """Refresh scenario: the stored mart was built while the facts of
    ``dates`` were missing; those dates are reloaded, so only their mart
    partitions are recomputed and overwritten (twice, to show a rerun changes
    nothing).  Returns the stored mart."""
    db = _mart_database(spark)
    table = f"{db}.daily_tips_mart_refreshed"
    trips = read_trips(spark, data_dir)
    pickup_date = F.to_date("tpep_pickup_datetime")
    wanted = [F.lit(d).cast("date") for d in dates]
    store_daily_tips_mart(spark, trips.where(~pickup_date.isin(*wanted)), table,
                          job_dir(spark, "daily_tips_mart_refreshed"))
    def build(facts: DataFrame) -> DataFrame:
        return daily_tips_mart(facts, payment_dimension(spark))

    for _ in range(2):
        refresh_mart(spark, build, trips, table, "pickup_date", pickup_date, dates)
    return spark.table(table).select(*MART_COLUMNS)


def reload_fact_dates(trips: DataFrame, fact: str, dates) -> None:
    """Replace the fact partitions of ``dates`` by each distinct trip of those
    dates once (mends a file landed twice)."""
    day = F.col("tpep_pickup_datetime")
    in_dates = F.lit(False)
    for d in dates:
        # ranges of the raw column reach the scan, a filter on its date would not
        in_dates = in_dates | ((day >= F.lit(d).cast("timestamp_ntz"))
                               & (day < F.lit(d + _dt.timedelta(days=1)).cast("timestamp_ntz")))
    load_partitioned_fact(trips.where(in_dates).distinct(), fact, "tpep_pickup_datetime")


def run_refresh_mart_from_fact(spark: SparkSession, data_dir: str,
                               dates=(_dt.date(2020, 3, 16),)) -> DataFrame:
    """Reload ``dates`` in the date-partitioned fact, then refresh only their
    rows of the stored mart, reading only their fact partitions."""
    table = f"{_mart_database(spark)}.daily_tips_mart_from_fact"
    fact = job_dir(spark, "trip_fact")
    trips = read_trips(spark, data_dir)
    load_partitioned_fact(trips, fact, "tpep_pickup_datetime")
    store_daily_tips_mart(spark, read_trip_fact(spark, fact), table,
                          job_dir(spark, "daily_tips_mart_from_fact"))
    reload_fact_dates(trips, fact, dates)
    refresh_mart(spark, lambda facts: daily_tips_mart(facts, payment_dimension(spark)),
                 read_trip_fact(spark, fact), table, "pickup_date", F.col("dt"), dates)
    return spark.table(table).select(*MART_COLUMNS)


def run_fare_tree(spark: SparkSession, data_dir: str, depth: int = 6, seed: int = 11) -> DataFrame:
    """Regression tree of the fare from distance, passengers and pickup hour,
    fitted on 80% of the complete trips; the held-out trips with their
    predicted fare."""
    features = ["trip_distance", "passenger_count", "pickup_hour"]
    rows = read_trips(spark, data_dir).select(
        "trip_distance", "passenger_count", F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        "fare_amount").dropna()
    split = random_split(rows, [0.8, 0.2], seed)
    model = fit_regressor(split.where("split = 'train'"), "fare_amount", features, seed, maxDepth=depth)
    return model.transform(split.where("split = 'test'")).select(*features, "fare_amount", "prediction")


def land_trip_files(spark: SparkSession, folder: str, pattern: str, target: str) -> DataFrame:
    """Land the delimited trip files whose names match ``pattern`` as a typed
    table at ``target``.  Landing the same files again gives the same table."""
    return ingest_files(spark, folder, pattern, TRIP_SCHEMA, target, table="landing.trip_files", options=LOSSLESS)


def run_load_trip_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw trips, read with the declared schema, into a fact table
    partitioned by pickup date at ``target`` (a new folder apart from the raw
    input when not given); returns the fact read back."""
    target = target or job_dir(spark, "trip_fact")
    load_partitioned_fact(read_trips(spark, data_dir), target, "tpep_pickup_datetime")
    return read_trip_fact(spark, target)


def read_trip_fact(spark: SparkSession, path: str) -> DataFrame:
    """The trip fact with its 18 columns and the ``dt`` partition."""
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("dt", T.DateType())])
    fact = spark.read.schema(schema).parquet(path)
    return fact.select(*TRIP_COLUMNS, "dt")


def run_monthly_tips_report(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Monthly mean tip per payment label for one year, written as
    'label;month;mean' text lines and read back from them."""
    out = job_dir(spark, "monthly_tips_report")
    report = monthly_tips(read_trips(spark, data_dir), year)
    write_lines(report, ["payment_label", "month",
                         F.col("tips_average_amount").cast("string")], out, sep=";")
    parts = F.split(F.col("value"), ";")
    return spark.read.text(out).select(
        F.get(parts, 0).alias("payment_label"), F.get(parts, 1).alias("month"),
        F.get(parts, 2).cast("decimal(12,2)").alias("tips_average_amount"))


def run_weekly_payment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the live payment mart over all trips."""
    return weekly_payment_mart(read_trips(spark, data_dir), payment_dimension(spark))


def run_trip_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, the trip rows that were landed more than once."""
    trips = read_trips(spark, data_dir)
    return duplicate_rows_by_date(trips, TRIP_COLUMNS, F.to_date("tpep_pickup_datetime"))


def run_tips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip level and tip ratio per pickup zone over every trip."""
    return tips_by_zone(read_trips(spark, data_dir))


def run_trip_amounts_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the distance
    and money columns."""
    return describe_columns(read_trips(spark, data_dir), AMOUNT_COLUMNS)
