"""Exact threshold curves of scored, labelled rows: ROC, F-measure, AUC, best threshold.

Input is any table with grouping columns (possibly none), a 0/1 ``label`` and a ``score``. A row is
decided positive at threshold t when ``score >= t``, so tied scores move together. The
curves have one point per distinct score; counts per (group, score) are aggregated first
(map-side), and the descending running totals come from the distributed
``running_totals`` operator, so neither a large group nor many distinct scores ever sit in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelab.operators.ordering import running_totals


def score_counts(
    df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score"
) -> DataFrame:
    """Positives ``p`` and negatives ``n`` per (group, distinct score), over rows whose label
    and score are both present."""
    return (
        df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
        .groupBy(*group_cols, F.col(score).alias("threshold"))
        .agg(
            F.count(F.when(F.col(label) == 1.0, 1)).alias("p"),
            F.count(F.when(F.col(label) == 0.0, 1)).alias("n"),
        )
    )


def class_totals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Positives ``pos_total`` and negatives ``neg_total`` per group."""
    return counts.groupBy(*group_cols).agg(
        F.sum("p").cast("bigint").alias("pos_total"), F.sum("n").cast("bigint").alias("neg_total")
    )


def threshold_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per (group, threshold): ``tp`` and ``fp``, the positives and negatives scoring at or
    above the threshold, plus the group's ``pos_total`` and ``neg_total``."""
    cum = running_totals(
        counts, group_cols, [F.col("threshold").desc()], ["p", "n"], prefix="cum_"
    )
    return cum.select(
        *group_cols,
        "threshold",
        "p",
        "n",
        F.col("cum_p").cast("bigint").alias("tp"),
        F.col("cum_n").cast("bigint").alias("fp"),
        F.col("total_p").cast("bigint").alias("pos_total"),
        F.col("total_n").cast("bigint").alias("neg_total"),
    )


def roc_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One (threshold, fpr, tpr) point per group and distinct score, plus a starting point
    with a null threshold at (0, 0). fpr is null when the group has no negatives, tpr when
    it has no positives."""
    return roc_from_threshold_counts(threshold_counts(counts, group_cols), class_totals(counts, group_cols), group_cols)


def roc_from_threshold_counts(tc: DataFrame, totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``roc_curve`` from the outputs of ``threshold_counts`` and ``class_totals``."""
    points = tc.select(
        *group_cols,
        F.col("threshold").cast("double").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("neg_total")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("pos_total")).alias("tpr"),
    )
    start = totals.select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        F.try_divide(F.lit(0.0), F.col("neg_total")).alias("fpr"),
        F.try_divide(F.lit(0.0), F.col("pos_total")).alias("tpr"),
    )
    return points.unionByName(start)


def area_under_roc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact AUC per group: the probability that a random positive outscores a random
    negative, ties counting one half. Null when a class is absent.

    With ``fp`` the negatives at or above a score, each score contributes
    ``p * (N - fp + n / 2)`` pairs won; the sum over scores divided by ``P * N``.
    """
    return auc_from_threshold_counts(threshold_counts(counts, group_cols), group_cols)


def auc_from_threshold_counts(tc: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``area_under_roc`` from the output of ``threshold_counts``."""
    won = F.col("p") * (F.col("neg_total") - F.col("fp") + F.col("n") / 2.0)
    return tc.groupBy(*group_cols).agg(
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("negatives"),
        F.try_divide(F.sum(won), F.first("pos_total").cast("double") * F.first("neg_total")).alias("auc"),
    )


def f_measure_by_threshold(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 at every distinct score used as the threshold."""
    return f_measure_from_threshold_counts(threshold_counts(counts, group_cols), group_cols)


def f_measure_from_threshold_counts(tc: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``f_measure_by_threshold`` from the output of ``threshold_counts``."""
    tp = F.col("tp").cast("double")
    return tc.select(
        *group_cols,
        F.col("threshold").cast("double").alias("threshold"),
        "tp",
        "fp",
        F.try_divide(tp, F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(tp, F.col("pos_total")).alias("recall"),
        F.try_divide(2.0 * tp, F.col("tp") + F.col("fp") + F.col("pos_total")).alias("f1"),
        "pos_total",
        "neg_total",
    )


def best_threshold(f_measure: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: the maximal F1 and the highest threshold reaching it."""
    best = F.max(F.struct(F.col("f1"), F.col("threshold")))
    return (
        f_measure.where(F.col("f1").isNotNull())
        .groupBy(*group_cols)
        .agg(best.alias("_best"))
        .select(
            *group_cols,
            F.col("_best.threshold").alias("best_threshold"),
            F.col("_best.f1").alias("best_f1"),
        )
    )


def binned_area_under_roc(
    counts: DataFrame, group_cols: Sequence[str], bins: int = 1000, accuracy: int = 100000
) -> DataFrame:
    """AUC from a curve reduced to about ``bins`` points per group.

    Neighbouring distinct scores are grouped into bins bounded by approximate quantiles of
    the distinct scores; the area is the trapezoid area of the reduced curve from (0, 0) to
    (1, 1). Each group has at most ``bins`` reduced points, so the final ordered pass is
    bounded whatever the data size.
    """
    if not group_cols:
        raise ValueError("binned_area_under_roc needs at least one grouping column")
    probs = [i / bins for i in range(1, bins)]
    bounds = counts.groupBy(*group_cols).agg(
        F.percentile_approx("threshold", probs, accuracy).alias("_bounds")
    )
    binned = (
        counts.join(bounds, list(group_cols), "inner")
        .withColumn(
            "_bin", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("threshold")))
        )
        .groupBy(*group_cols, "_bin")
        .agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    )
    totals = class_totals(counts, group_cols)
    down = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc())
    cum = binned.select(
        *group_cols,
        F.sum("p").over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("tp"),
        F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, 0)).alias("fp"),
        F.col("p"),
        F.col("n"),
    )
    # Each bin's trapezoid: width n / N, mean height (tp before + tp after) / 2 / P.
    area = F.col("n") * (2 * F.col("tp") - F.col("p")) / 2.0
    return cum.join(totals, list(group_cols), "inner").groupBy(*group_cols).agg(
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("negatives"),
        F.try_divide(F.sum(area), F.first("pos_total").cast("double") * F.first("neg_total")).alias("auc"),
    )


def decide(score: str, threshold: float | str) -> "F.Column":
    """1.0 when the score is at or above the threshold, 0.0 below, null for a null score."""
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    return F.when(F.col(score).isNull(), F.lit(None).cast("double")).when(
        F.col(score) >= t, 1.0
    ).otherwise(0.0)
