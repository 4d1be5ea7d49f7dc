"""Classification metrics from a table of labels and scores or predictions.

Scores are counted per distinct value (so ties are handled exactly and a
heavily repeated score is one row), then cumulated in descending order with
distributed running totals.  ROC AUC, average precision and the trapezoid
PR area are sums over those rows; no global window or collect is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.ranking import running_totals


def classification_report(df: DataFrame, label: str, prediction: str,
                          classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Per class, those of ``classes`` always included: support, predicted, correct, precision (0 when nothing is
    predicted), recall (null without support) and F1 (0 when P + R = 0).
    One pass: each row contributes to its label's and its prediction's class."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    rows = df.select(F.inline(F.array(
        F.struct(y.alias("c"), F.lit(1).alias("s"), F.lit(0).alias("p"), (y == p).cast("int").alias("k")),
        F.struct(p.alias("c"), F.lit(0).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("k")))))
    every = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(float(c)).alias("c"), F.lit(0).alias("s"), F.lit(0).alias("p"), F.lit(0).alias("k"))
        for c in classes])))
    rep = rows.unionByName(every).where(F.col("c").isNotNull()).groupBy("c").agg(
        F.sum("s").cast("bigint").alias("support"), F.sum("p").cast("bigint").alias("predicted"),
        F.sum("k").cast("bigint").alias("correct"))
    precision = F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), F.lit(0.0))
    recall = F.try_divide(F.col("correct"), F.col("support"))
    pr = F.col("precision") + F.col("recall")
    out = rep.select(F.col("c").cast("int").alias("label"), "support", "predicted", "correct",
                     precision.cast("double").alias("precision"), recall.cast("double").alias("recall"))
    return out.withColumn("f1", F.when(pr > 0, 2 * F.col("precision") * F.col("recall") / pr)
                          .otherwise(F.lit(0.0)))


def multiclass_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy, error and support-weighted precision, recall and F1."""
    rep = classification_report(df, label, prediction)
    agg = rep.agg(F.sum("support").alias("_n"), F.sum("correct").alias("_k"),
                  F.sum(F.col("support") * F.col("precision")).alias("_wp"),
                  F.sum(F.col("support") * F.coalesce(F.col("recall"), F.lit(0.0))).alias("_wr"),
                  F.sum(F.col("support") * F.col("f1")).alias("_wf"))
    acc = F.try_divide(F.col("_k"), F.col("_n"))
    return agg.select(acc.cast("double").alias("accuracy"), (1 - acc).cast("double").alias("error"),
                      F.try_divide(F.col("_wp"), F.col("_n")).cast("double").alias("weighted_precision"),
                      F.try_divide(F.col("_wr"), F.col("_n")).cast("double").alias("weighted_recall"),
                      F.try_divide(F.col("_wf"), F.col("_n")).cast("double").alias("weighted_f1"))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score: positives and negatives, with their running
    totals over scores from the highest down (``cum_pos``/``cum_neg``
    include the score itself)."""
    counted = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    ranked = running_totals(counted, [score], ["pos", "neg"], ascending=False)
    totals = counted.agg(F.sum("pos").alias("_npos"), F.sum("neg").alias("_nneg"))
    return ranked.crossJoin(F.broadcast(totals))


def threshold_curves(df: DataFrame, label: str, score: str) -> DataFrame:
    """For each distinct score t (predict positive when score >= t): tp, fp,
    tpr, fpr, fnr and precision; rates are null on a zero denominator."""
    c = score_counts(df, label, score)
    tpr = F.try_divide(F.col("cum_pos"), F.col("_npos"))
    return c.select(F.col(score).cast("double").alias("threshold"),
                    F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
                    tpr.cast("double").alias("tpr"),
                    F.try_divide(F.col("cum_neg"), F.col("_nneg")).cast("double").alias("fpr"),
                    (1 - tpr).cast("double").alias("fnr"),
                    F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
                    .cast("double").alias("precision"))


def binary_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5,
                   eps: float = 1e-15) -> DataFrame:
    """ROC AUC (ties count one half), average precision, trapezoid PR area
    (from the point recall 0, precision 1), clipped log loss, and class-1
    precision, recall and F1 when predicting score > threshold."""
    c = score_counts(df, label, score)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_all = prev_pos + F.col("cum_neg") - F.col("neg")
    prev_prec = F.when(prev_all == 0, F.lit(1.0)).otherwise(prev_pos / prev_all)
    curve = c.agg(
        F.sum(F.col("pos") * (F.col("_nneg") - F.col("cum_neg") + 0.5 * F.col("neg"))).alias("_auc"),
        F.sum(F.col("pos") * prec).alias("_ap"),
        F.sum(F.col("pos") * (prec + prev_prec) / 2.0).alias("_trap"),
        F.first("_npos").alias("_npos"), F.first("_nneg").alias("_nneg"))
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1 - eps))
    pred = F.col(score) > threshold
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.count_if(pred & (F.col(label) == 1)).alias("_tp"), F.count_if(pred).alias("_pp"),
        F.count_if(F.col(label) == 1).alias("_ap1"))
    out = curve.crossJoin(rows)
    precision = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp"), F.col("_ap1")), F.lit(0.0))
    res = out.select(
        F.try_divide(F.col("_auc"), F.col("_npos") * F.col("_nneg")).cast("double").alias("roc_auc"),
        F.try_divide(F.col("_ap"), F.col("_npos")).cast("double").alias("average_precision"),
        F.try_divide(F.col("_trap"), F.col("_npos")).cast("double").alias("pr_auc_trapezoid"),
        F.col("log_loss").cast("double"), precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"))
    return res.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                       2 * F.col("precision") * F.col("recall")
                                       / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))


def select_threshold(curves: DataFrame, budget: float = 0.18) -> DataFrame:
    """The highest threshold with fnr <= budget and the lowest with
    fpr <= budget (null when none qualifies), with the rates at each."""
    ok_fnr, ok_fpr = F.col("fnr") <= budget, F.col("fpr") <= budget
    agg = curves.agg(
        F.max_by(F.struct("threshold", "fnr"), F.when(ok_fnr, F.col("threshold"))).alias("a"),
        F.min_by(F.struct("threshold", "fpr"), F.when(ok_fpr, F.col("threshold"))).alias("b"),
        F.count_if(ok_fnr).alias("_na"), F.count_if(ok_fpr).alias("_nb"))
    return agg.select(F.when(F.col("_na") > 0, F.col("a.threshold")).alias("threshold_fnr"),
                      F.when(F.col("_na") > 0, F.col("a.fnr")).alias("fnr_at"),
                      F.when(F.col("_nb") > 0, F.col("b.threshold")).alias("threshold_fpr"),
                      F.when(F.col("_nb") > 0, F.col("b.fpr")).alias("fpr_at"))


def threshold_costs_frame(curves: DataFrame, fp_cost: float = 1.0, fn_cost: float = 1.0,
                   integral: bool = True) -> DataFrame:
    """Cost fp_cost x fp + fn_cost x fn at each threshold, with ``is_min`` on
    the lowest threshold of the smallest cost."""
    positives = curves.agg(F.max("tp").alias("_P"))
    withp = curves.crossJoin(F.broadcast(positives))
    cost = F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * (F.col("_P") - F.col("tp"))
    if integral:
        cost = cost.cast("bigint")
    costed = withp.select("threshold", cost.alias("cost"))
    least = costed.agg(F.min("cost").alias("_c"))
    best = costed.join(F.broadcast(least), F.col("cost") == F.col("_c")) \
        .agg(F.min("threshold").alias("_best"))
    return costed.crossJoin(F.broadcast(best)).select(
        "threshold", "cost", (F.col("threshold") == F.col("_best")).alias("is_min"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and the positive weight negatives / positives
    (null without positives), the same on every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    w = counts.agg(F.try_divide(F.sum(F.when(F.col(label) == 0, F.col("rows"))),
                                F.sum(F.when(F.col(label) == 1, F.col("rows")))).alias("pos_weight"))
    return counts.crossJoin(F.broadcast(w)).select(label, "rows", F.col("pos_weight").cast("double"))
