"""Retail analysis of the shop's order lines: cleaning, headline KPIs,
activity and stickiness, period breakdowns, product and category summaries,
outlier and duplicate checks, product segments and hypothesis tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.numeric import format_percent, percent_half_up
from lakeworks.operators.aggregates import (cohort_retention, correlation_matrix, duplicate_counts,
                                            month_index, pairs_together, period_growth, share_of_total, term_frequencies,
                                            time_histogram, time_span, top_n, top_n_per_group)
from lakeworks.operators.quantiles import box_stats, describe_columns, exact_quantiles
from lakeworks.operators.relational import complete_rows, sample_rows, sigma_outliers
from lakeworks.operators.retail import (categorize_products, clean_retail_lines, grain_periods,
                                        heavy_customers, latest_revisions, parsed_lines,
                                        week_period, without_quantity_outliers)
from lakeworks.operators.segments import divisive_cost_by_k, kmeans_segments, standardize
from lakeworks.operators.stats import compare_groups, mann_whitney, pooled_t_test
from lakeworks.plans.retail_sql import CORRELATION_COLUMNS
from lakeworks.session import job_dir, stored_table, table_path
from lakeworks.sources.tables import RETAIL_LINE_SCHEMA, read_table

FEATURES = ["orders", "quantity", "mean_price", "weekend_lines"]
SEGMENT_SEED = 7


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines", RETAIL_LINE_SCHEMA)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_keywords")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, enriched order lines, stored once per version of the
    inputs and read back by every later analysis."""
    inputs = [table_path(data_dir, "retail_lines"), table_path(data_dir, "category_keywords")]
    return stored_table(spark, "clean_retail_lines", inputs,
                        lambda: clean_retail_lines(read_lines(spark, data_dir),
                                                   read_rules(spark, data_dir)))


def run_clean_retail_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the order lines and write them as a Parquet table at ``target``
    (a new folder when not given); returns the written table."""
    target = target or job_dir(spark, "clean_retail_lines")
    clean_retail_lines(read_lines(spark, data_dir), read_rules(spark, data_dir)) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize_products(parsed_lines(read_lines(spark, data_dir)), "product",
                               read_rules(spark, data_dir))


def run_heavy_customers(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    return heavy_customers(read_lines(spark, data_dir), limit)


def run_order_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    trimmed = without_quantity_outliers(read_lines(spark, data_dir))
    per = trimmed.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n"))
    q = exact_quantiles(per, "n", [0.95, 0.99], names=["p95", "p99"], count_name="customers")
    return q.select(F.col("customers").cast("bigint"), "p95", "p99")


def run_retail_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(read_lines(spark, data_dir))


def run_retail_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_lines(read_lines(spark, data_dir))
    full = duplicate_counts(parsed, parsed.columns).select(F.lit("full").alias("check_name"), "*")
    part = duplicate_counts(parsed, ["product", "customer_id", "order_id"]) \
        .select(F.lit("partial").alias("check_name"), "*")
    return full.unionByName(part)


def run_retail_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sigma_outliers(latest_revisions(read_lines(spark, data_dir)), "quantity", 3.0)


def run_retail_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(clean_lines(spark, data_dir), ["quantity", "price", "revenue"])


def run_retail_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_span(clean_lines(spark, data_dir), "ts")


def run_order_time_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    return time_histogram(clean_lines(spark, data_dir), "ts", bins)


def active_users(clean: DataFrame) -> DataFrame:
    """Distinct customers per day, per (year, ISO week) and per month."""
    grains = grain_periods({"day": F.date_format("dt", "yyyy-MM-dd"), "week": week_period("dt"),
                            "month": F.date_format("dt", "yyyy-MM")})
    long = clean.select("customer_id", F.inline(grains))
    return long.groupBy("grain", "period").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"))


def run_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_users(clean_lines(spark, data_dir))


def run_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    au = active_users(clean_lines(spark, data_dir))
    m = au.agg(*[F.avg(F.when(F.col("grain") == g, F.col("customers"))).alias(n)
                 for g, n in [("day", "dau"), ("week", "wau"), ("month", "mau")]])
    return m.select("dau", "wau", "mau",
                    (F.lit(100.0) * F.try_divide(F.col("dau"), F.col("wau"))).alias("sticky_wau"),
                    (F.lit(100.0) * F.try_divide(F.col("dau"), F.col("mau"))).alias("sticky_mau"))


def run_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_lines(spark, data_dir)
    return c.agg(F.count_distinct("customer_id").cast("bigint").alias("customers"),
                 F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.sum("revenue").alias("revenue"), F.avg("revenue").alias("mean_line_revenue"))


def _period_grains(clean: DataFrame) -> DataFrame:
    grains = grain_periods({"hour": F.col("hour"), "weekday": F.col("weekday"),
                            "month": F.col("month"), "year_month": F.date_format("ts", "yyyy-MM")})
    return clean.select("order_id", "revenue", F.inline(grains))


def run_orders_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _period_grains(clean_lines(spark, data_dir)).groupBy("grain", "period").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"))


def run_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _period_grains(clean_lines(spark, data_dir)).groupBy("grain", "period").agg(
        F.sum("revenue").alias("revenue"), F.avg("revenue").alias("mean_line_revenue"))


def run_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = clean_lines(spark, data_dir).groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))
    return agg.withColumns({
        "revenue_per_customer": F.try_divide(F.col("revenue"), F.col("customers")),
        "revenue_per_order": F.try_divide(F.col("revenue"), F.col("orders"))})


def product_summary(clean: DataFrame) -> DataFrame:
    """Per cleaned product: category, distinct orders and customers,
    quantity and revenue.  The category is a function of the product, so it
    is a grouping key rather than a 'first' aggregate."""
    return clean.where(F.col("product").isNotNull()).groupBy("product", "category").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").alias("revenue"))


def run_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_summary(clean_lines(spark, data_dir))


def category_summary(clean: DataFrame) -> DataFrame:
    agg = clean.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.max("dt").alias("last_date"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("quantity").cast("bigint").alias("quantity"))
    return agg.withColumns({
        "revenue_per_customer": F.try_divide(F.col("revenue"), F.col("customers")),
        "revenue_per_order": F.try_divide(F.col("revenue"), F.col("orders"))})


def run_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_summary(clean_lines(spark, data_dir))


def run_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = category_summary(clean_lines(spark, data_dir)).select(
        "category", "revenue", "customers", "orders")
    shares = share_of_total(cs, ["revenue", "customers", "orders"])
    return shares.select("category", "revenue_pct", "customers_pct", "orders_pct")


def run_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    base = read_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("_base"))
    counts = clean_lines(spark, data_dir).where(F.col("category").isNotNull()) \
        .groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    pct = percent_half_up("lines", "_base", 1, 5)
    out = counts.crossJoin(F.broadcast(base)).select("category", "lines", pct.alias("ratio_pct"))
    return out.withColumn("ratio_text", format_percent("ratio_pct", 1))


def run_seasonal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir).where(F.col("category").isNotNull()) \
        .groupBy("category", "season").agg(F.sum("revenue").alias("revenue"),
                                           F.count(F.lit(1)).cast("bigint").alias("lines"))


def run_top_products_per_category(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    ps = product_summary(clean_lines(spark, data_dir)).where(F.col("category").isNotNull())
    long = ps.select("category", "product", F.inline(F.array(
        F.struct(F.lit("orders").alias("metric"), F.col("orders").cast("double").alias("value")),
        F.struct(F.lit("revenue").alias("metric"), F.col("revenue").cast("double").alias("value")))))
    ranked = top_n_per_group(long, ["metric", "category"],
                             [F.desc("value"), F.asc("product")], n)
    return ranked.select("metric", "category", F.col("rank").cast("int"), "product", "value")


def run_top_sellers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    g = clean_lines(spark, data_dir).where(F.col("product").isNotNull()) \
        .groupBy("order_id", "product").agg(F.sum("revenue").alias("revenue"),
                                            F.sum("quantity").cast("bigint").alias("quantity"))
    parts = []
    for metric in ("revenue", "quantity"):
        best = top_n(g, [F.desc(metric), F.asc("order_id"), F.asc("product")], n)
        parts.append(best.select(F.lit(metric).alias("metric"), F.col("rank").cast("int"),
                                 "order_id", "product", "revenue", "quantity"))
    return parts[0].unionByName(parts[1])


def run_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    m = clean_lines(spark, data_dir).groupBy("year", "month").agg(F.sum("revenue").alias("revenue")) \
        .withColumn("_idx", month_index("year", "month"))
    g = period_growth(m, "_idx", "revenue", 1, "prev_revenue", "growth_pct")
    return g.select("year", "month", "revenue", "prev_revenue", "growth_pct")


def run_revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_lines(spark, data_dir)
    long = c.select("revenue", F.inline(F.array(
        F.struct(F.lit("season").alias("grain"), F.col("season").alias("grp")),
        F.struct(F.lit("month").alias("grain"), F.col("month").cast("string").alias("grp")))))
    out = box_stats(long, ["grain", "grp"], "revenue")
    return out.select("grain", "grp", F.col("lines").cast("bigint"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint"))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(clean_lines(spark, data_dir), CORRELATION_COLUMNS)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and their revenue in each month after their first."""
    return cohort_retention(clean_lines(spark, data_dir), "customer_id", "dt", "revenue")


def run_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs found in the same orders, with their lift."""
    lines = clean_lines(spark, data_dir)
    pairs = pairs_together(lines.where("product is not null"), "order_id", "product")
    return pairs.withColumnsRenamed({"item1": "product1", "item2": "product2", "both": "orders_together",
                                     "groups1": "orders1", "groups2": "orders2"})


def run_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    products = parsed_lines(read_lines(spark, data_dir)).select("product") \
        .where(F.col("product").isNotNull()).distinct()
    return term_frequencies(products, "product")


def run_retail_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 13) -> DataFrame:
    cols = ["ts", "customer_id", "order_id", "product", "quantity", "price", "revenue", "category"]
    return sample_rows(clean_lines(spark, data_dir).select(*cols), n, seed)


def product_features(clean: DataFrame) -> DataFrame:
    """Per product: distinct orders, quantity, mean price, weekend lines."""
    return clean.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.avg("price").alias("mean_price"),
        F.sum("weekend").cast("bigint").alias("weekend_lines"))


def run_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_features(clean_lines(spark, data_dir))


def run_standardize_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(product_features(clean_lines(spark, data_dir)), FEATURES, keep=["product"])


def product_segments(features: DataFrame, k: int = 2, seed: int = SEGMENT_SEED) -> DataFrame:
    z = standardize(features, FEATURES, keep=["product"])
    return kmeans_segments(z, "product", [f"{c}_z" for c in FEATURES], k, seed)


def run_product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product segments, fitted once per version of the inputs and stored:
    every later analysis of segments reads the same ones."""
    inputs = [table_path(data_dir, "retail_lines"), table_path(data_dir, "category_keywords")]
    return stored_table(spark, "product_segments", inputs, lambda: product_segments(
        product_features(clean_lines(spark, data_dir))))


def run_segment_cost_by_k(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    z = standardize(product_features(clean_lines(spark, data_dir)), FEATURES, keep=["product"])
    return divisive_cost_by_k(z, [f"{c}_z" for c in FEATURES], list(ks), SEGMENT_SEED)


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product features with revenue, average check and the product's segment."""
    features = product_features(clean_lines(spark, data_dir))
    segments = run_product_segments(spark, data_dir)
    out = features.join(segments, "product")
    revenue = F.col("quantity") * F.col("mean_price")
    return out.withColumns({"revenue": revenue,
                            "avg_check": F.try_divide(revenue, F.col("orders"))})


def run_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    v = segment_values(spark, data_dir)
    return v.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        *[F.avg(c).cast("double").alias(c) for c in FEATURES + ["revenue", "avg_check"]])


def run_compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_groups(segment_values(spark, data_dir), "segment", "avg_check", 1, 0)


def run_mann_whitney_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return mann_whitney(segment_values(spark, data_dir), "segment", "avg_check", 0, 1, 0.05)


def run_weekday_weekend_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_t_test(clean_lines(spark, data_dir), "weekend", "revenue", 0, 1, 0.05,
                         names=("weekday", "weekend"))
