"""Taxi marts: the daily tips star-schema mart, the monthly tips report,
the weekly payment mart and the load-duplicate report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.numeric import mean_of_cents, to_cents

# Payment type dimension: code and name of each of the six payment types.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]


def payment_dimension(spark: SparkSession, rows: Sequence[tuple[int, str]] = PAYMENT_TYPES) -> DataFrame:
    """The (id, name) payment dimension built from literals."""
    return spark.createDataFrame(list(rows), "id int, name string")


def daily_tips_mart(trips: DataFrame, payments: DataFrame,
                    ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Per payment name and pickup date: mean tip (exact cents, rounded half
    away from zero to 2 places), trip count and passenger sum.

    The dimension is a handful of rows, so it is broadcast and the join is a
    map-side lookup; trips with a null or unknown code drop out.  One shuffle
    on (name, date) follows the map-side partial aggregate."""
    joined = trips.join(F.broadcast(payments), trips["payment_type"] == payments["id"])
    agg = joined.groupBy(
        payments["name"].alias("payment_type"),
        F.to_date(ts_col).alias("pickup_date"),
    ).agg(
        F.sum(to_cents("tip_amount")).alias("_cents"),
        F.count("tip_amount").alias("_tips"),
        F.count(F.lit(1)).alias("trips_total"),
        F.sum("passenger_count").alias("passengers_total"),
    )
    return agg.select(
        "payment_type", "pickup_date",
        mean_of_cents("_cents", "_tips").alias("tips_average_amount"),
        F.col("trips_total").cast("bigint"),
        F.col("passengers_total").cast("bigint"),
    )


def payment_label(code: str | Column, names: Sequence[tuple[int, str]] = PAYMENT_TYPES,
                  null_label: str = "Unknown") -> Column:
    """Label of a payment code: its dimension name, ``null_label`` for a
    null code, and the code's digits for any other code (whole codes only)."""
    c = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[x for k, v in names for x in (F.lit(k), F.lit(v))])
    return F.when(c.isNull(), F.lit(null_label)) \
            .otherwise(F.coalesce(F.try_element_at(mapping, c), c.cast("string")))


def monthly_tips(trips: DataFrame, year: int, ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Mean tip per payment label and 'yyyy-MM' month for one calendar year.

    The year is a range predicate on the raw timestamp so the scan can skip
    row groups; groups with no non-null tip are omitted."""
    ts = F.col(ts_col)
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    agg = (trips.where((ts >= start) & (ts < end))
                .groupBy(payment_label("payment_type").alias("payment_label"),
                         F.date_format(ts, "yyyy-MM").alias("month"))
                .agg(F.sum(to_cents("tip_amount")).alias("_cents"),
                     F.count("tip_amount").alias("_tips")))
    return agg.where(F.col("_tips") > 0).select(
        "payment_label", "month",
        mean_of_cents("_cents", "_tips").alias("tips_average_amount"))


def weekly_payment_mart(trips: DataFrame, payments: DataFrame,
                        ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Per payment name and ISO week number (years merged): mean total
    amount and the tip ratio sum(tip) / sum(total), null when the total sum
    is 0 (summed as exact decimals).  Aggregates on the code first and joins the names afterwards, so
    the join touches one row per group instead of one per trip."""
    agg = trips.groupBy("payment_type", F.weekofyear(ts_col).alias("week")).agg(
        F.avg("total_amount").alias("avg_total_amount"),
        F.sum(to_cents("tip_amount", 4)).alias("_tip"),
        F.sum(to_cents("total_amount", 4)).alias("_total"))
    named = agg.join(F.broadcast(payments), agg["payment_type"] == payments["id"])
    return named.select(
        F.col("week").cast("int"), F.col("name"),
        F.col("avg_total_amount").cast("double"),
        F.try_divide(F.col("_tip"), F.col("_total")).cast("double").alias("tip_ratio"))


def duplicate_rows_by_date(df: DataFrame, cols: Sequence[str], date_expr: Column,
                           date_name: str = "pickup_date") -> DataFrame:
    """Per date with at least one copy: all rows, rows beyond the first of
    each group of identical rows (null equal to null), and their share.

    Identical rows are counted by a grouping on all columns, which Spark
    pre-aggregates map-side, so a large group of copies costs one row per
    task before the shuffle."""
    groups = df.groupBy(date_expr.alias(date_name), *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_date = groups.groupBy(date_name).agg(
        F.sum("_n").alias("rows_total"), F.sum(F.col("_n") - 1).alias("extra_copies"))
    return per_date.where(F.col("extra_copies") > 0).select(
        date_name, F.col("rows_total").cast("bigint"), F.col("extra_copies").cast("bigint"),
        (F.col("extra_copies") / F.col("rows_total")).cast("double").alias("extra_share"))


def tips_by_zone(trips: DataFrame, zone_col: str = "pulocation_id") -> DataFrame:
    """Per pickup zone: trips, mean tip (exact cents, half away from zero to
    2 places), total tips and tip ratio sum(tip) / sum(total) (null when the
    total is 0).  A zone holding a large share of trips is pre-aggregated in
    every task before the shuffle, so it costs one row per task."""
    agg = trips.groupBy(zone_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(to_cents("tip_amount")).alias("_cents"), F.count("tip_amount").alias("_tips"),
        F.sum(to_cents("total_amount")).alias("_total"))
    return agg.select(
        zone_col, "trips", mean_of_cents("_cents", "_tips").alias("tips_average_amount"),
        (F.col("_cents") / 100).cast("decimal(18,2)").alias("tips_sum"),
        F.try_divide(F.col("_cents"), F.col("_total")).cast("double").alias("tip_ratio"))
