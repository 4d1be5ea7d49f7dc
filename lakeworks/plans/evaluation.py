"""Evaluation reports over a scored table.  The session table gives a
stand-in score (events per minute squashed into [0, 1)) against the bot
label, so every metric has an exact reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.metrics import (binary_metrics, classification_report, multiclass_metrics,
                                         select_threshold, threshold_costs_frame, threshold_curves)
from lakeworks.sources.tables import read_table

_SCORED = """scored AS (
  SELECT is_bot AS label, events_per_min / (events_per_min + 10) AS score,
         CASE WHEN events_per_min / (events_per_min + 10) > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM web_sessions)"""

_REPORT = f"""{_SCORED},
cls AS (SELECT label AS c FROM scored UNION SELECT prediction FROM scored),
rep AS (
  SELECT CAST(c AS INTEGER) AS label,
         (SELECT count(*) FROM scored WHERE label = c) AS support,
         (SELECT count(*) FROM scored WHERE prediction = c) AS predicted,
         (SELECT count(*) FROM scored WHERE label = c AND prediction = c) AS correct
  FROM cls),
rep2 AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
         CASE WHEN support = 0 THEN NULL ELSE correct / support END AS recall FROM rep)"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_REPORT}
SELECT label, support, predicted, correct, precision, recall,
       CASE WHEN precision + coalesce(recall, 0) > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1
FROM rep2"""

MULTICLASS_METRICS_SQL = f"""WITH {_REPORT},
f AS (SELECT *, CASE WHEN precision + coalesce(recall, 0) > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM rep2)
SELECT sum(correct) / sum(support) AS accuracy, 1 - sum(correct) / sum(support) AS error,
       sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * coalesce(recall, 0)) / sum(support) AS weighted_recall,
       sum(support * f1) / sum(support) AS weighted_f1
FROM f"""

_CURVE = f"""{_SCORED},
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
cum AS (SELECT c.*, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
               t.P, t.N FROM c, t)"""

THRESHOLD_CURVES_SQL = f"""WITH {_CURVE}
SELECT score AS threshold, CAST(cp AS BIGINT) AS tp, CAST(cn AS BIGINT) AS fp,
       CASE WHEN P > 0 THEN cp / P END AS tpr, CASE WHEN N > 0 THEN cn / N END AS fpr,
       CASE WHEN P > 0 THEN 1 - cp / P END AS fnr, cp / (cp + cn) AS precision
FROM cum"""

SELECT_THRESHOLD_SQL = f"""WITH curves AS ({THRESHOLD_CURVES_SQL})
SELECT (SELECT max(threshold) FROM curves WHERE fnr <= 0.18) AS threshold_fnr,
       (SELECT fnr FROM curves WHERE fnr <= 0.18 ORDER BY threshold DESC LIMIT 1) AS fnr_at,
       (SELECT min(threshold) FROM curves WHERE fpr <= 0.18) AS threshold_fpr,
       (SELECT fpr FROM curves WHERE fpr <= 0.18 ORDER BY threshold LIMIT 1) AS fpr_at"""

THRESHOLD_COST_SQL = f"""WITH curves AS ({THRESHOLD_CURVES_SQL}),
k AS (SELECT threshold, CAST(fp + (SELECT max(tp) FROM curves) - tp AS BIGINT) AS cost FROM curves),
b AS (SELECT threshold AS best FROM k ORDER BY cost, threshold LIMIT 1)
SELECT threshold, cost, threshold = (SELECT best FROM b) AS is_min FROM k"""

BINARY_METRICS_SQL = f"""WITH {_CURVE},
prev AS (SELECT *, cp - pos AS pp, cp - pos + cn - neg AS pa FROM cum),
a AS (SELECT sum(pos * (N - cn + 0.5 * neg)) / (max(P) * max(N)) AS roc_auc,
             sum(pos * cp / (cp + cn)) / max(P) AS average_precision,
             sum(pos * (cp / (cp + cn) + CASE WHEN pa = 0 THEN 1.0 ELSE pp / pa END) / 2) / max(P)
               AS pr_auc_trapezoid FROM prev),
b AS (SELECT avg(-(label * ln(greatest(least(score, 1 - 1e-15), 1e-15))
                   + (1 - label) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15)))) AS log_loss,
             count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5) AS pp, count(*) FILTER (WHERE label = 1) AS ap
      FROM scored),
m AS (SELECT a.*, b.log_loss, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
             CASE WHEN ap > 0 THEN tp / ap ELSE 0.0 END AS recall FROM a, b)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
            AS f1 FROM m"""


def scored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, score, prediction) of every session: score =
    events_per_min / (events_per_min + 10), prediction = score > 0.5."""
    s = read_table(spark, data_dir, "web_sessions")
    score = F.col("events_per_min") / (F.col("events_per_min") + 10)
    return s.select(F.col("is_bot").alias("label"), score.alias("score"),
                    F.when(score > 0.5, 1).otherwise(0).alias("prediction"))


def run_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return multiclass_metrics(scored_sessions(spark, data_dir), "label", "prediction")


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(scored_sessions(spark, data_dir), "label", "prediction")


def run_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_metrics(scored_sessions(spark, data_dir), "label", "score", 0.5)


def run_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_curves(scored_sessions(spark, data_dir), "label", "score")


def run_select_threshold(spark: SparkSession, data_dir: str, budget: float = 0.18) -> DataFrame:
    return select_threshold(run_threshold_curves(spark, data_dir), budget)


def run_threshold_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_costs_frame(run_threshold_curves(spark, data_dir), 1.0, 1.0)
