"""Distributed running totals and positions against brute force, with
many buckets, groups, descending order, ties and nulls."""

from __future__ import annotations

import random

from lakeworks.operators.quantiles import exact_quantiles
from lakeworks.operators.ranking import row_positions, running_totals


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), float(i), rng.randint(1, 5)) for i in range(400)]
    rows += [("a", None, 2), ("b", None, 3)]
    df = spark.createDataFrame(rows, "g string, k double, w long").repartition(5)
    for asc in (True, False):
        got = running_totals(df, ["k"], ["w"], ["g"], ascending=asc, buckets=13).collect()
        for g in "abc":
            mine = [r for r in rows if r[0] == g]
            present = sorted([r for r in mine if r[1] is not None], key=lambda r: r[1], reverse=not asc)
            nulls = [r for r in mine if r[1] is None]
            ordered = nulls + present if asc else present + nulls
            cum, expect = 0, {}
            for r in ordered:
                cum += r[2]
                expect[r[1]] = cum
            for r in got:
                if r.g == g:
                    assert r.cum_w == expect[r.k]


def test_positions_are_a_permutation_with_ties(spark):
    rows = [(i % 7, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = row_positions(df, ["a", "b"], buckets=9).collect()
    assert sorted(r.position for r in got) == list(range(1, 301))
    by_pos = sorted(got, key=lambda r: r.position)
    keys = [(r.a, r.b) for r in by_pos]
    assert keys == sorted(keys)


def test_exact_quantiles_interpolate(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0, 7.0, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    q = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.95, 1.0]).first()
    s = sorted(vals)

    def ref(p):
        pos = p * (len(s) - 1)
        lo, hi = int(pos), min(int(pos) + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert [round(v, 12) for v in q] == [round(ref(p), 12) for p in [0.0, 0.25, 0.5, 0.95, 1.0]]
