"""Edge cases on made-up rows: zero totals, weeks across years, the year
filter and label merging of the monthly report, and the sigma bound."""

from __future__ import annotations

import datetime as dt

from lakeworks.operators.marts import monthly_tips, payment_dimension, weekly_payment_mart
from lakeworks.operators.relational import trim_outliers

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, payment_type int, tip_amount double, "
          "total_amount double")


def test_weekly_mart_zero_totals_and_weeks_across_years(spark):
    # made-up trips: 2019-12-31 and 2020-01-01 share ISO week 1; cash totals cancel out
    rows = [(dt.datetime(2019, 12, 31, 8), 1, 1.0, 10.0), (dt.datetime(2020, 1, 1, 8), 1, 3.0, 10.0),
            (dt.datetime(2020, 1, 8, 8), 2, 0.0, 5.0), (dt.datetime(2020, 1, 8, 9), 2, 0.0, -5.0),
            (dt.datetime(2020, 1, 8, 9), None, 9.0, 9.0), (dt.datetime(2020, 1, 8, 9), 8, 9.0, 9.0)]
    trips = spark.createDataFrame(rows, SCHEMA)
    got = {(r.name, r.week): r for r in weekly_payment_mart(trips, payment_dimension(spark)).collect()}
    assert set(got) == {("Credit card", 1), ("Cash", 2)}
    assert got[("Credit card", 1)].tip_ratio == 0.2 and got[("Credit card", 1)].avg_total_amount == 10.0
    assert got[("Cash", 2)].tip_ratio is None


def test_monthly_report_year_filter_and_labels(spark):
    # made-up trips: one outside the year, a null code merging with code 5, an unknown code 12
    rows = [(dt.datetime(2019, 12, 31, 23), 1, 5.0, 9.0), (dt.datetime(2020, 2, 1, 1), None, 1.0, 9.0),
            (dt.datetime(2020, 2, 2, 1), 5, 2.0, 9.0), (dt.datetime(2020, 2, 3, 1), 12, 0.5, 9.0),
            (dt.datetime(2020, 2, 3, 2), 1, None, 9.0)]
    got = {(r.payment_label, r.month): str(r.tips_average_amount)
           for r in monthly_tips(spark.createDataFrame(rows, SCHEMA), 2020).collect()}
    assert got == {("Unknown", "2020-02"): "1.50", ("12", "2020-02"): "0.50"}


def test_quantity_equal_to_the_bound_is_trimmed(spark):
    # five ones and a 2: mean + 3 sd is about 2.39, rounded to 2, so the 2 goes
    rows = [(1,)] * 5 + [(2,)]
    df = spark.createDataFrame(rows, "quantity int")
    kept = [r.quantity for r in trim_outliers(df, "quantity").collect()]
    assert kept == [1] * 5
