"""Retail jobs against reference SQL, plus the laws of the jobs whose
output is not unique (sample, segments) and of the hypothesis tests."""

from __future__ import annotations

import math
import threading

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_equal
from lakeworks.plans import retail
from lakeworks.plans import retail_sql as sql

TABLES = ["retail_lines", "category_keywords"]

PARITY = [
    ("clean_retail_lines", retail.run_clean_retail_lines, sql.CLEAN_RETAIL_LINES_SQL),
    ("categorize_products", retail.run_categorize_products, sql.CATEGORIZE_PRODUCTS_SQL),
    ("heavy_customers", retail.run_heavy_customers, sql.HEAVY_CUSTOMERS_SQL),
    ("order_count_percentiles", retail.run_order_count_percentiles, sql.ORDER_COUNT_PERCENTILES_SQL),
    ("retail_complete_rows", retail.run_retail_complete_rows, sql.RETAIL_COMPLETE_ROWS_SQL),
    ("retail_duplicate_report", retail.run_retail_duplicate_report, sql.RETAIL_DUPLICATE_REPORT_SQL),
    ("retail_sigma_outliers", retail.run_retail_sigma_outliers, sql.RETAIL_SIGMA_OUTLIERS_SQL),
    ("retail_describe", retail.run_retail_describe, sql.RETAIL_DESCRIBE_SQL),
    ("retail_time_span", retail.run_retail_time_span, sql.RETAIL_TIME_SPAN_SQL),
    ("order_time_histogram", retail.run_order_time_histogram, sql.ORDER_TIME_HISTOGRAM_SQL),
    ("active_users", retail.run_active_users, sql.ACTIVE_USERS_SQL),
    ("stickiness", retail.run_stickiness, sql.STICKINESS_SQL),
    ("sales_totals", retail.run_sales_totals, sql.SALES_TOTALS_SQL),
    ("orders_by_period", retail.run_orders_by_period, sql.ORDERS_BY_PERIOD_SQL),
    ("revenue_by_period", retail.run_revenue_by_period, sql.REVENUE_BY_PERIOD_SQL),
    ("average_check", retail.run_average_check, sql.AVERAGE_CHECK_SQL),
    ("product_summary", retail.run_product_summary, sql.PRODUCT_SUMMARY_SQL),
    ("category_summary", retail.run_category_summary, sql.CATEGORY_SUMMARY_SQL),
    ("category_shares", retail.run_category_shares, sql.CATEGORY_SHARES_SQL),
    ("category_mix", retail.run_category_mix, sql.CATEGORY_MIX_SQL),
    ("seasonal_revenue", retail.run_seasonal_revenue, sql.SEASONAL_REVENUE_SQL),
    ("top_products_per_category", retail.run_top_products_per_category,
     sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("top_sellers", retail.run_top_sellers, sql.TOP_SELLERS_SQL),
    ("monthly_revenue_growth", retail.run_monthly_revenue_growth, sql.MONTHLY_REVENUE_GROWTH_SQL),
    ("revenue_box_stats", retail.run_revenue_box_stats, sql.REVENUE_BOX_STATS_SQL),
    ("correlation_matrix", retail.run_correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    ("term_frequencies", retail.run_term_frequencies, sql.TERM_FREQUENCIES_SQL),
    ("product_features", retail.run_product_features, sql.PRODUCT_FEATURES_SQL),
    ("standardize_product_features", retail.run_standardize_product_features,
     sql.STANDARDIZE_PRODUCT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,query", PARITY, ids=[p[0] for p in PARITY])
def test_matches_reference_sql(spark, sf001, name, job, query):
    got = job(spark, sf001).collect()
    assert got, f"{name} returned no rows"
    rows_equal(got, duck(query, sf001, TABLES))


def test_sample_is_repeatable_and_whole_rows(spark, sf001):
    a = retail.run_retail_sample(spark, sf001).collect()
    b = retail.run_retail_sample(spark, sf001).collect()
    assert len(a) == 5 and sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    clean = retail.clean_lines(spark, sf001).select(*a[0].__fields__).repartition(3)
    for r in a:
        assert clean.where(F.col("order_id") == r.order_id).count() > 0


def test_segments_are_a_fixed_point(spark, sf001):
    feats = retail.standardize(retail.product_features(retail.clean_lines(spark, sf001)),
                               retail.FEATURES, keep=["product"])
    seg = retail.run_product_segments(spark, sf001)
    rows = feats.join(seg, "product").collect()
    cols = [f"{c}_z" for c in retail.FEATURES]
    groups = {0: [], 1: []}
    for r in rows:
        groups[r.segment].append([r[c] for c in cols])
    assert groups[0] and groups[1] and len(groups[0]) >= len(groups[1])
    means = {g: [sum(v[i] for v in pts) / len(pts) for i in range(len(cols))]
             for g, pts in groups.items()}
    for g, pts in groups.items():
        other = 1 - g
        for p in pts:
            own = sum((a - b) ** 2 for a, b in zip(p, means[g]))
            far = sum((a - b) ** 2 for a, b in zip(p, means[other]))
            assert own <= far + 1e-9


def test_segment_jobs_run(spark, sf001):
    prof = retail.run_segment_profile(spark, sf001).collect()
    assert {r.segment for r in prof} == {0, 1}
    comp = retail.run_compare_segments(spark, sf001).collect()
    assert len(comp) == 2 and comp[0].var_ratio == comp[1].var_ratio
    mw = retail.run_mann_whitney_segments(spark, sf001).collect()
    assert len(mw) == 1 and 0 <= mw[0].p_value <= 1
    cost = retail.run_segment_cost_by_k(spark, sf001, ks=[2, 3]).collect()
    assert [r.k for r in cost] == [2, 3]


def test_t_test_matches_direct_computation(spark, sf001):
    got = retail.run_weekday_weekend_t_test(spark, sf001).first()
    rows = duck(sql.WITH_CLEAN + "SELECT weekend, revenue FROM clean", sf001, TABLES)
    a = [r[1] for r in rows if r[0] == 0]
    b = [r[1] for r in rows if r[0] == 1]
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
    sp2 = ((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2)
    t = (ma - mb) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert got.n_weekday == len(a) and got.n_weekend == len(b)
    assert math.isclose(got.t, t, rel_tol=1e-9)
    assert got.df == len(a) + len(b) - 2
    assert 0 <= got.p_value <= 1


def test_segment_costs_are_fitted_side_by_side(spark, monkeypatch):
    from lakeworks.operators import segments
    both = threading.Barrier(2, timeout=60)

    class Fit(segments.BisectingKMeans):
        def fit(self, *args):
            both.wait()  # breaks unless another fit has begun
            return super().fit(*args)

    monkeypatch.setattr(segments, "BisectingKMeans", Fit)
    points = spark.range(40).selectExpr("double(id % 4) AS x", "double(id % 2) AS y")
    got = segments.divisive_cost_by_k(points, ["x", "y"], [2, 4]).collect()
    assert [(r.k, r.clusters) for r in got] == [(2, 2), (4, 4)]
    assert got[1].cost < 1e-9 < got[0].cost
