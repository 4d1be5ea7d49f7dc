"""Baskets, cohorts, landing of text files and house prices."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import duck, rows_equal
from lakeworks.operators.aggregates import cohort_retention, pairs_together
from lakeworks.plans import houses, retail, retail_sql
from lakeworks.sources.text import LOSSLESS, ingest_files

TABLES = ["retail_lines", "category_keywords"]


def test_retention_matches_sql(spark, sf001):
    got = retail.run_cohort_retention(spark, sf001)
    rows_equal(got.collect(), duck(retail_sql.COHORT_RETENTION_SQL, sf001, TABLES))
    total = retail.run_sales_totals(spark, sf001).first()
    sums = got.agg(F.sum("revenue").alias("r"), F.sum(F.when(F.col("month_offset") == 0, F.col("customers"))).alias("c"))
    assert abs(sums.first().r - total.revenue) < 1e-6 * total.revenue and sums.first().c == total.customers


def test_retention_keeps_empty_months(spark):
    rows = [("a", dt.date(2024, 1, 31), 2.0), ("a", dt.date(2024, 4, 1), 3.0), ("b", dt.date(2024, 3, 5), 1.0)]
    df = spark.createDataFrame(rows, "who string, day date, paid double")
    got = sorted(tuple(r) for r in cohort_retention(df, "who", "day", "paid").collect())
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert got == [(jan, 0, 1, 1, 100.0, 2.0), (jan, 1, 1, 0, 0.0, 0.0), (jan, 2, 1, 0, 0.0, 0.0),
                   (jan, 3, 1, 1, 100.0, 3.0), (mar, 0, 1, 1, 100.0, 1.0), (mar, 1, 1, 0, 0.0, 0.0)]
    assert cohort_retention(df.limit(0), "who", "day", "paid").collect() == []


def test_baskets_match_sql(spark, sf0001):
    got = retail.run_bought_together(spark, sf0001)
    assert got.columns == ["product1", "product2", "orders_together", "orders1", "orders2", "lift"]
    rows_equal(got.collect(), duck(retail_sql.BOUGHT_TOGETHER_SQL, sf0001, TABLES))


def test_one_huge_basket_is_split(spark):
    rng = random.Random(6)
    baskets = {g: rng.sample(range(60), rng.randint(1, 8)) for g in range(40)} | {99: list(range(60))}
    rows = [(g, i) for g, items in baskets.items() for i in items * rng.randint(1, 2)] + [(1, None), (None, 3)]
    df = spark.createDataFrame(rows, "basket long, thing long")
    both = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    single = Counter(i for items in baskets.values() for i in items)
    want = [(a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items()]
    for block in (7, 400):
        rows_equal(pairs_together(df, "basket", "thing", block).collect(), want)
    assert pairs_together(df.limit(0), "basket", "thing").collect() == []


def test_landed_texts_are_unchanged(spark, scratch):
    # texts made up to break careless parsers
    texts = [None, "", " edge ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "\\", '\\"', "N/A", "null", "#x", "é"]
    rows = [(t, i, 0.1 + i, dt.datetime(2020, 1, 2, 3, 4, 5, i)) for i, t in enumerate(texts)] * 2 + [(None,) * 4]
    schema = T.StructType.fromDDL("name string, n int, x double, at timestamp_ntz")
    spark.createDataFrame(rows, schema).repartition(3).write.option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .options(**LOSSLESS).csv(f"{scratch}/in")
    for _ in range(2):  # landing again changes nothing
        got = ingest_files(spark, f"{scratch}/in", "part-*", schema, f"{scratch}/out", options=LOSSLESS)
        assert got.schema == schema and Counter(map(tuple, got.collect())) == Counter(rows)


def test_house_prices_are_learnt(spark, sf001):
    homes = houses.run_house_price_tree(spark, sf001.replace("sf0.01", "sf0.1"))
    error, spread = homes.agg(F.avg(F.abs(F.col("price_per_area") - F.col("predicted_price"))),
                              F.avg(F.abs(F.col("price_per_area") - 47.5))).first()
    assert homes.count() > 2000 and error < 0.7 * spread
