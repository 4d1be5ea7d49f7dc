"""Small operators on rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import normalize_text, split_fields
from lakeworks.operators.aggregates import duplicate_counts, period_growth, top_n_per_group
from lakeworks.operators.marts import payment_label
from lakeworks.operators.relational import (complete_rows, decode_codes, derive_columns, filter_rows,
                                            keep_latest, project, sigma_bounds, slice_rows, sort_rows,
                                            union_all)


def test_decode_codes_whole_codes_only(spark):
    df = spark.createDataFrame([("1",), ("12",), ("",), (None,), ("5",)], "c string")
    got = [r[0] for r in df.select(decode_codes("c", {1: "Card", 5: "Unknown"}, "Unknown")).collect()]
    assert got == ["Card", "12", "Unknown", "Unknown", "Unknown"]
    codes = spark.createDataFrame([(1,), (0,), (None,), (7,)], "p int")
    assert [r[0] for r in codes.select(payment_label("p")).collect()] == ["Credit card", "0", "Unknown", "7"]


def test_split_fields_and_normalize(spark):
    df = spark.createDataFrame([("a, b ,c,d",), ("x",)], "s string")
    key = [r[0] for r in df.select(split_fields("s", ",", [0, 2], limit=3, joiner="|")).collect()]
    assert key == ["a|c,d", "x"]
    names = spark.createDataFrame([("Ёлка (Большая), ЗЕЛЁНАЯ  ",)], "p string")
    assert names.select(normalize_text("p")).first()[0] == "елка большая зеленая  "


def test_projection_filter_sort_slice_union(spark):
    df = spark.createDataFrame([(1, "b", 2.0), (2, "a", None), (3, None, 1.0)], "i int, s string, x double")
    assert project(df, drop=["x"], rename={"s": "name"}).columns == ["i", "name"]
    assert project(df, types=[T.IntegerType, T.DoubleType]).columns == ["i", "x"]
    assert derive_columns(df, {"y": "i * 2"}).where("y = 4").count() == 1
    assert filter_rows(df, "s = 'b' OR x IS NULL").count() == 2
    assert [r.i for r in sort_rows(df, [("s", True)]).collect()] == [3, 2, 1]
    assert [r.i for r in slice_rows(df, ["i"], 1, 1).collect()] == [2]
    assert union_all(df, df.limit(1)).count() == 4


def test_keep_latest_keeps_ties(spark):
    t1, t2 = dt.datetime(2019, 1, 1, 10), dt.datetime(2019, 1, 1, 12)
    df = spark.createDataFrame([("c", 1, t1, 5), ("c", 1, t2, 2), ("c", 1, t2, 3), ("c", 1, t2, 3),
                                ("d", 2, t1, 1)], "cust string, ord int, ts timestamp_ntz, q int")
    got = sorted(r.q for r in keep_latest(df, ["cust", "ord"], "ts").collect())
    assert got == [1, 2, 3, 3]


def test_sigma_bounds_round_half_to_even(spark):
    # values whose mean + 3 sd lands exactly on .5 after rounding the inputs
    df = spark.createDataFrame([(0.5,), (0.5,)], "q double")
    b = sigma_bounds(df, "q").first()
    assert b.upper_bound == 0 and b.lower_bound == 0


def test_duplicates_and_complete_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None)], "k int, v string")
    d = duplicate_counts(df, ["k", "v"]).first()
    assert d.extra_rows == 3 and d.share == 0.6
    c = complete_rows(df).first()
    assert (c.total_rows, c.complete_rows, str(c.complete_pct)) == (5, 3, "60.00")
    empty = complete_rows(df.limit(0)).first()
    assert empty.total_rows == 0 and empty.complete_pct is None


def test_growth_does_not_skip_gaps_and_top_n_ties(spark):
    m = spark.createDataFrame([(0, 100.0), (1, 50.0), (3, 30.0)], "idx int, revenue double")
    g = {r.idx: r for r in period_growth(m, "idx", "revenue").collect()}
    assert g[1].growth_pct == 50.0 and g[3].prev_value is None and g[0].growth_pct is None
    df = spark.createDataFrame([("x", "a", 1.0), ("x", "b", 1.0), ("x", "c", 0.5)], "g string, p string, v double")
    top = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("p")], 2).collect()
    assert [r.p for r in sorted(top, key=lambda r: r["rank"])] == ["a", "b"]


def test_holdout_cap_keeps_first_test_rows_overall(spark):
    from lakeworks.operators.splits import per_user_holdout
    # made-up ratings: three users with four ratings each
    rows = [(u, m, 3, 100 + m) for u in (1, 2, 3) for m in range(4)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    out = per_user_holdout(df, "user_id", ["rated_at", "movie_id"], 1, 2, cap=3).collect()
    assert len(out) == 12
    test = sorted((r.user_id, r.position) for r in out if r.split == "test")
    assert test == [(1, 1), (1, 2), (2, 1)]
