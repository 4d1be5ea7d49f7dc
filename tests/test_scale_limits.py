"""Results that must not depend on the size of the input or of the cluster."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.functions.distributions import normal_two_sided_p, student_t_two_sided_p
from lakeworks.functions.json import decode_json
from lakeworks.functions.numeric import round_ratio_half_away
from lakeworks.operators.marts import weekly_payment_mart
from lakeworks.operators.metrics import classification_report
from lakeworks.operators.ranking import row_positions
from lakeworks.operators.retail import categorize_products
from lakeworks.operators.splits import random_split
from lakeworks.session import work_root


def test_ranking_with_many_ranges(spark):
    df = spark.range(20_000).select((F.col("id") % 7).alias("k"))
    got = row_positions(df, ["k"], buckets=5000).agg(
        F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (20_000, 20_000, 1, 20_000)


def test_identical_rows_are_spread_over_ranges(spark):
    ranged = row_positions(spark.range(10_000).select(F.lit(1).alias("k")), ["k"], buckets=8)
    assert ranged.agg(F.countDistinct("position")).first()[0] == 10_000


def test_ratios_round_on_whole_numbers(spark):
    cases = [(1_000_000, 200_000_100, "0.00"), (1, 200, "0.01"), (-1, 200, "-0.01"), (5, 0, None), (2, 3, "0.67")]
    rows = spark.createDataFrame([c[:2] for c in cases], "n long, d long")
    assert [None if r[0] is None else str(r[0]) for r in rows.select(round_ratio_half_away("n", "d")).collect()] == \
        [c[2] for c in cases]


def test_zero_total_has_no_ratio(spark):
    trips = spark.sql("""select 1 payment_type, timestamp_ntz '2020-01-06 00:00:00' tpep_pickup_datetime,
                         double(t) total_amount, 1.0D tip_amount from values 0.1, 0.2, -0.3 as v(t)""")
    payments = spark.createDataFrame([(1, "Card")], "id int, name string")
    assert weekly_payment_mart(trips, payments).first()["tip_ratio"] is None


def test_p_values_at_the_edges():
    assert normal_two_sided_p(-0.2) == 1.0
    assert abs(student_t_two_sided_p(1.959963985, 1e10) - 0.05) < 1e-9


def test_nothing_may_follow_a_json_object(spark):
    schema = spark.range(1).select(F.lit("").alias("a")).schema
    texts = ['{"a": "1"}', ' {"a": "1"} ', '{"a": "1"} junk', '{"a": "1"}{"a": "2"}', '{"a": "1"},{"a": "2"}', "{"]
    valid, invalid = decode_json(spark.createDataFrame([(t,) for t in texts], "value string"), "value", schema)
    assert valid.count() == 2 and invalid.count() == 4


def test_report_has_every_class(spark):
    rows = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    assert {r.label: r.support for r in classification_report(rows, "label", "prediction").collect()} == {0: 2, 1: 0}


def test_copies_are_split_one_by_one(spark):
    rows = spark.range(1000).select(F.lit("same").alias("x"))
    train = random_split(rows, [0.8, 0.2], 7).where("split = 'train'").count()
    assert 740 < train < 860


@pytest.mark.parametrize("more", [0, 3000])
def test_empty_keywords_match_at_any_rule_count(spark, more):
    rules = [(1, "a", "()"), (2, "b", "lamp"), (9, "z", "other")] + [(5, "m", f"key{i}") for i in range(more)]
    rules = spark.createDataFrame(rules, "priority int, category string, keyword string")
    products = spark.createDataFrame([("lamp",), ("chair",)], "product string")
    assert {r.category for r in categorize_products(products, "product", rules).collect()} == {"a"}


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(Session())


def test_heavy_user_is_split_in_item_similarity(spark):
    """One user with most of the ratings: the join is planned as skewed."""
    from lakeworks.operators.similarity import item_similarity
    small = spark.range(3000).select((F.col("id") % 1000 + 1).alias("user_id"), "id")
    heavy = spark.range(1500).select(F.lit(0).cast("long").alias("user_id"), "id")
    ratings = small.unionByName(heavy).select(
        "user_id", F.col("id").alias("movie_id"), (F.col("id") % 5 + 1).alias("rating"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = item_similarity(ratings, ts=None)
        assert out.agg(F.max("score")).first()[0] <= 1
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
