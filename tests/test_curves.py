"""Exact curves against hand-worked examples and a brute-force pair count."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorelab.operators import curves

G = ["g"]


def _counts(spark, rows, partitions=3):
    df = spark.createDataFrame(rows, "g string, label double, score double").repartition(partitions)
    return curves.score_counts(df, G)


EXAMPLE = [("m", 1.0, 0.9), ("m", 1.0, 0.8), ("m", 0.0, 0.8), ("m", 1.0, 0.4), ("m", 0.0, 0.2), ("m", 0.0, 0.1)]


def test_worked_example(spark):
    counts = _counts(spark, EXAMPLE)
    auc = curves.area_under_roc(counts, G).first()
    assert (auc.positives, auc.negatives) == (3, 3)
    assert auc.auc == pytest.approx(5 / 6, abs=1e-12)
    fm = curves.f_measure_by_threshold(counts, G).orderBy(F.col("threshold").desc()).collect()
    assert [r.f1 for r in fm] == pytest.approx([1 / 2, 2 / 3, 6 / 7, 3 / 4, 2 / 3])
    best = curves.best_threshold(curves.f_measure_by_threshold(counts, G), G).first()
    assert best.best_threshold == 0.4 and best.best_f1 == pytest.approx(6 / 7)
    df = spark.createDataFrame(EXAMPLE, "g string, label double, score double")
    decided = df.select(curves.decide("score", 0.4).alias("d")).agg(F.sum("d")).first()[0]
    assert decided == 4


def test_roc_shape(spark):
    roc = curves.roc_curve(_counts(spark, EXAMPLE), G).collect()
    start = [r for r in roc if r.threshold is None]
    assert len(start) == 1 and (start[0].fpr, start[0].tpr) == (0.0, 0.0)
    pts = sorted((r for r in roc if r.threshold is not None), key=lambda r: -r.threshold)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))


def test_one_class_gives_null(spark):
    rows = [("m", 1.0, 0.3), ("m", 1.0, 0.7)]
    auc = curves.area_under_roc(_counts(spark, rows), G).first()
    assert auc.auc is None and auc.negatives == 0


def _brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1.0]
    neg = [s for _, y, s in rows if y == 0.0]
    won = sum(Fraction(1) if p > n else Fraction(1, 2) if p == n else 0 for p in pos for n in neg)
    return float(won / (len(pos) * len(neg)))


def test_auc_matches_brute_force_over_skewed_groups(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group with most rows and heavy ties, plus small groups.
    for _ in range(3000):
        y = float(rnd.random() < 0.4)
        rows.append(("hot", y, round(rnd.random() * 0.6 + 0.4 * y, 2)))
    for g in ["a", "b", "c"]:
        for _ in range(rnd.randint(5, 40)):
            y = float(rnd.random() < 0.5)
            rows.append((g, y, rnd.random()))
    rows.append(("a", None, 0.5))  # unlabelled rows are left out
    rows.append(("a", 1.0, None))
    for partitions in (1, 5):
        got = {r.g: r.auc for r in curves.area_under_roc(_counts(spark, rows, partitions), G).collect()}
        for g in ["hot", "a", "b", "c"]:
            clean = [r for r in rows if r[0] == g and r[1] is not None and r[2] is not None]
            assert got[g] == pytest.approx(_brute_auc(clean), abs=1e-12), g


def test_binned_auc_is_close(spark):
    rnd = random.Random(3)
    rows = [("m", float(y), rnd.random() * 0.5 + 0.5 * y) for y in (rnd.random() < 0.3 for _ in range(20000))]
    counts = _counts(spark, rows)
    exact = curves.area_under_roc(counts, G).first().auc
    binned = curves.binned_area_under_roc(counts, G).first().auc
    assert abs(exact - binned) < 0.005
