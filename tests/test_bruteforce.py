"""Jobs without reference SQL checked against direct computations in
Python on the same rows."""

from __future__ import annotations

import math
import statistics
import xml.etree.ElementTree as ET
from lakeworks.plans import rates, retail
from lakeworks.sources.tables import read_table


def _segment_values(spark, sf001):
    rows = retail.segment_values(spark, sf001).collect()
    groups = {0: [], 1: []}
    for r in rows:
        groups[r.segment].append(r)
    return groups


def test_segment_profile_and_comparison(spark, sf001):
    groups = _segment_values(spark, sf001)
    prof = {r.segment: r for r in retail.run_segment_profile(spark, sf001).collect()}
    comp = {r.segment: r for r in retail.run_compare_segments(spark, sf001).collect()}
    var = {}
    for seg, rows in groups.items():
        checks = [r.avg_check for r in rows]
        assert prof[seg].products == len(rows)
        assert math.isclose(prof[seg].avg_check, statistics.fmean(checks), rel_tol=1e-9)
        assert math.isclose(prof[seg].orders, statistics.fmean(r.orders for r in rows), rel_tol=1e-9)
        assert math.isclose(comp[seg].median, statistics.median(checks), rel_tol=1e-9)
        var[seg] = statistics.variance(checks) if len(checks) > 1 else None
        if var[seg] is not None:
            assert math.isclose(comp[seg].variance, var[seg], rel_tol=1e-9)
    if var[0]:
        assert math.isclose(comp[0].var_ratio, var[1] / var[0], rel_tol=1e-9)


def test_mann_whitney_by_hand(spark, sf001):
    groups = _segment_values(spark, sf001)
    a = [r.avg_check for r in groups[0]]
    b = [r.avg_check for r in groups[1]]
    pooled = sorted(a + b)
    ranks, i = {}, 0
    while i < len(pooled):
        j = i
        while j < len(pooled) and pooled[j] == pooled[i]:
            j += 1
        ranks[pooled[i]] = (i + 1 + j) / 2
        i = j
    n1, n2, n = len(a), len(b), len(a) + len(b)
    u = sum(ranks[v] for v in a) - n1 * (n1 + 1) / 2
    ties = sum(t ** 3 - t for t in (pooled.count(v) for v in set(pooled)))
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    p = min(1.0, math.erfc(z / math.sqrt(2)))
    got = retail.run_mann_whitney_segments(spark, sf001).first()
    assert (got.n1, got.n2) == (n1, n2)
    assert math.isclose(got.u_stat, u, rel_tol=1e-12) and math.isclose(got.z, z, rel_tol=1e-9)
    assert math.isclose(got.p_value, p, rel_tol=1e-9, abs_tol=1e-15) and got.reject == (p < 0.05)


def _csv_field(text: str) -> str:
    if any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def test_rates_csv_lines_exactly(spark, sf001, scratch):
    got = {(r.file_name, r.position): r.line
           for r in rates.run_rates_to_csv(spark, sf001, f"{scratch}/csv").collect()}
    expect = {}
    for f in read_table(spark, sf001, "rate_files").collect():
        root = ET.fromstring(bytes(f.content).decode("cp1251").split("?>", 1)[1])
        for pos, v in enumerate(root.findall("Valute"), start=1):
            fields = [root.get("Date"), v.get("ID"), v.findtext("NumCode"), v.findtext("CharCode"),
                      v.findtext("Nominal"), v.findtext("Name"), v.findtext("Value").replace(",", ".")]
            expect[(f.file_name, pos)] = ",".join(_csv_field(x or "") for x in fields)
    assert got == expect
