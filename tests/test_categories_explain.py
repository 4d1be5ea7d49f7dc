"""Keyword categories against a plain search;
attributions of a Spark GBT model add up to its log-odds."""

from __future__ import annotations

import math
import tempfile

import numpy as np

from lakeworks.operators import retail as retail_ops
from lakeworks.plans import retail


def test_categories_match_a_plain_search(spark, sf001):
    products = retail_ops.parsed_lines(retail.read_lines(spark, sf001))
    rules = sorted(map(tuple, retail_ops.prepared_rules(retail.read_rules(spark, sf001)).collect()))
    got = {r.product: r.category for r in retail_ops.categorize_products(
        products, "product", retail.read_rules(spark, sf001)).collect()}
    assert len(got) > 10
    for product, category in got.items():
        assert category == next((c for _, c, keyword in rules if keyword in product), rules[-1][1])


def test_short_keywords_and_first_priority(spark):
    # made-up rules: a one-letter keyword, overlapping keywords and a catch-all
    rules = spark.createDataFrame([(1, "a", "штора для ванной"), (2, "b", "штора"), (3, "c", "я"),
                                   (9, "z", "набор")], "priority int, category string, keyword string")
    products = spark.createDataFrame([("Штора для ванной",), ("штора",), ("я",), ("ничего",), (None,)],
                                     "product string")
    cleaned = products.selectExpr("lower(product) AS product")
    want = {"штора для ванной": "a", "штора": "b", "я": "c", "ничего": "z"}
    got = {r.product: r.category for r in retail_ops.categorize_products(cleaned, "product", rules).collect()}
    assert got == want
