"""The shop's order-line cleaning chain and its keyword categories.

Order matters and is kept: parse the hour stamp, normalise product text,
keep each order's latest revision, trim quantity outliers above mean + 3
sigma, drop wholesale customers, then add revenue, calendar, season and
category columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.calendar import calendar_features, parse_timestamp, season
from lakeworks.functions.text import keyword_matches, normalize_text
from lakeworks.operators.relational import (drop_groups_over_limit, groups_over_limit,
                                            keep_latest, trim_outliers)
from lakeworks.session import job_dir

CLEAN_COLUMNS = ["ts", "customer_id", "order_id", "product", "quantity", "price", "revenue",
                 "dt", "year", "month", "week", "weekday", "hour", "weekend", "season", "category"]


def prepared_rules(rules: DataFrame) -> DataFrame:
    """Keyword rules with keywords cleaned like product names."""
    return rules.select(F.col("priority").cast("int").alias("priority"), "category",
                        normalize_text("keyword").alias("keyword")).where(
        F.col("keyword").isNotNull())


def default_category(rules: DataFrame) -> DataFrame:
    """One row: the catch-all category, that of the largest priority."""
    return rules.agg(F.min_by("category", F.struct(-F.col("priority"), F.col("category")))
                     .alias("default_category"))


def categorize_products(products: DataFrame, product_col: str, rules: DataFrame) -> DataFrame:
    """(product, category) for each distinct non-null product: the category of
    the smallest priority with a keyword contained in the product, else the
    catch-all category.  An empty keyword is contained in every product."""
    distinct = products.select(product_col).where(F.col(product_col).isNotNull()).distinct()
    prepared = prepared_rules(rules)
    first = F.min(F.struct("priority", "category"))
    best = keyword_matches(distinct, product_col, prepared.where("keyword != ''")).groupBy(product_col).agg(
        first.alias("_best"))
    always = prepared.where("keyword = ''").agg(first.alias("_always"))
    return (distinct.join(best, product_col, "left").crossJoin(F.broadcast(always))
            .crossJoin(F.broadcast(default_category(prepared)))
            .select(product_col, F.coalesce(F.least("_best", "_always")["category"], "default_category")
                    .alias("category")))


def with_category(df: DataFrame, product_col: str, rules: DataFrame) -> DataFrame:
    """Add ``category`` per row through the map of distinct products."""
    return df.join(categorize_products(df, product_col, rules), product_col, "left")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Steps 1-2: the hour stamp as a timestamp and the normalised product."""
    return lines.select(parse_timestamp("date", "yyyyMMddHH").alias("ts"), "customer_id",
                        "order_id", normalize_text("product").alias("product"), "quantity",
                        "price")


def latest_revisions(lines: DataFrame) -> DataFrame:
    """Steps 1-3: keep every line at the latest time of its (customer, order)."""
    return keep_latest(parsed_lines(lines), ["customer_id", "order_id"], "ts")


def without_quantity_outliers(lines: DataFrame) -> DataFrame:
    """Steps 1-4: also drop lines at or above mean + 3 sigma of quantity."""
    return trim_outliers(latest_revisions(lines), "quantity", 3.0, "upper")


def heavy_customers(lines: DataFrame, limit: int = 3) -> DataFrame:
    """Customers with more than ``limit`` distinct orders after step 4, with
    their lines and revenue."""
    trimmed = without_quantity_outliers(lines)
    return groups_over_limit(
        trimmed, "customer_id", "order_id", limit,
        extra=[F.count(F.lit(1)).alias("lines"),
               F.sum(F.col("quantity") * F.col("price")).alias("revenue")]
    ).select("customer_id", F.col("orders").cast("bigint"), F.col("lines").cast("bigint"),
             F.col("revenue").cast("double"))


def clean_retail_lines(lines: DataFrame, rules: DataFrame, order_limit: int = 3) -> DataFrame:
    """The cleaned order lines with revenue, calendar, season and category.

    The latest revisions are stored first: bounds, heavy customers and
    categories all come from them, and the raw lines are not read again."""
    folder = job_dir(lines.sparkSession, "order_revisions")
    latest_revisions(lines).write.parquet(folder)
    trimmed = trim_outliers(lines.sparkSession.read.parquet(folder), "quantity", 3.0, "upper")
    kept = drop_groups_over_limit(trimmed, "customer_id", "order_id", order_limit)
    enriched = calendar_features(kept.withColumn("revenue", F.col("quantity") * F.col("price")),
                                 "ts")
    enriched = enriched.withColumn("season", season("month"))
    return with_category(enriched, "product", rules).select(*CLEAN_COLUMNS)


def week_period(dt: str | Column) -> Column:
    """'yyyy-Www': calendar year with the two-digit ISO week number."""
    d = F.col(dt) if isinstance(dt, str) else dt
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def grain_periods(grains: dict[str, Column]) -> Column:
    """An array of (grain, period) structs for exploding one row into one row
    per grain."""
    return F.array(*[F.struct(F.lit(g).alias("grain"), p.cast("string").alias("period"))
                     for g, p in grains.items()])
