"""Physical-plan checks: partition pruning on refresh, column pruning on
scans, no row-at-a-time Python and no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import datetime as dt

from pyspark.sql import functions as F

from lakeworks.operators.marts import daily_tips_mart, payment_dimension
from lakeworks.plans import evaluation, retail, taxi


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_refresh_from_fact_prunes_partitions(spark, sf001, scratch):
    fact = taxi.run_load_trip_fact(spark, sf001, f"{scratch}/fact")
    wanted = [F.lit(d).cast("date") for d in (dt.date(2020, 3, 16), dt.date(2020, 7, 1))]
    fresh = daily_tips_mart(fact.where(F.col("dt").isin(*wanted)), payment_dimension(spark))
    plan = _plan(fresh)
    assert "PartitionFilters: [dt#" in plan and "IN (2020-03-16,2020-07-01)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(daily_tips_mart(taxi.read_trips(spark, sf001), payment_dimension(spark)))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:int," \
           "payment_type:int,tip_amount:double>" in plan


def test_no_python_rows_or_cartesian_products(spark, sf001):
    for df in (taxi.run_weekly_payment_mart(spark, sf001), retail.run_retail_sigma_outliers(spark, sf001),
               evaluation.run_binary_metrics(spark, sf001), retail.run_category_mix(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    from lakeworks.plans import movies
    for df in (retail.run_top_products_per_category(spark, sf001),
               movies.run_similar_movies_all(spark, sf001)):
        assert "WindowGroupLimit" in _plan(df)
