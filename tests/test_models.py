"""Model laws for the cancer, credit and factor workflows on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.operators import classify, curves
from scorelab.plans import cells, credit
from scorelab.session import read_table, work_root
from scorelab.sources import delivered_lines as dl


@pytest.fixture(scope="module")
def cancer(spark, sf01):
    return cells.fit_cancer_model(dl.cell_samples(read_table(spark, sf01, "cell_sample_lines")))


def test_logreg_laws(spark, cancer):
    rows = cancer.side("test").select("margin", "probability", "prediction").collect()
    for r in rows:
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.margin)), abs=1e-12)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    table = classify.logreg_coefficients(spark, cancer.model, schemas.CELL_MEASURES)
    coef = {r.term: r.coefficient for r in table.collect()}
    assert len(coef) == 10 and max(coef["size"], coef["shape"], coef["bnuc"]) > 0
    loss = cancer.model.summary.objectiveHistory
    assert 1 <= len(loss) <= 11 and all(b <= a + 1e-12 for a, b in zip(loss, loss[1:]))


def test_cancer_evaluation(spark, sf01):
    r = cells.cancer_risk_evaluation(spark, sf01).first()
    samples = dl.cell_samples(read_table(spark, sf01, "cell_sample_lines")).count()
    assert r.train_rows + r.test_rows == samples
    assert r.test_auc >= 0.95 and 0.0 <= r.best_threshold <= 1.0


def test_training_threshold_reproduces_best_f1(spark, cancer):
    fm = cells.training_f_measure(cancer)
    best = curves.best_threshold(fm, []).first()
    train = cancer.side("train")
    decided = train.select(
        F.count(F.when((F.col("probability") >= best.best_threshold) & (F.col("label") == 1.0), 1)).alias("tp"),
        F.count(F.when((F.col("probability") >= best.best_threshold) & (F.col("label") == 0.0), 1)).alias("fp"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("P"),
    ).first()
    assert 2 * decided.tp / (decided.tp + decided.fp + decided.P) == pytest.approx(best.best_f1, abs=1e-15)


def test_forest_laws(spark, sf01):
    run = credit.fit_credit_model(dl.credit_applications(read_table(spark, sf01, "credit_application_lines")))
    trees = run.model.trees
    assert len(trees) == 20 and all(t.depth <= 3 and t.numNodes % 2 == 1 and t.numNodes <= 15 for t in trees)
    for r in run.side("test").select("raw0", "raw1", "probability0", "probability1").collect():
        assert r.raw0 + r.raw1 == pytest.approx(20.0) and r.probability0 + r.probability1 == pytest.approx(1.0)
    nodes = classify.forest_nodes(spark, run.model, f"{work_root(spark)}/forest-test")
    assert nodes.count() == run.model.totalNumNodes
    assert nodes.where("is_leaf").count() == sum((t.numNodes + 1) // 2 for t in trees)
    scored = credit.credit_risk_scoring(spark, sf01)
    assert scored.select(F.min("auc")).first()[0] >= 0.75


def test_training_roc_area_equals_training_auc(spark, sf01):
    roc = cells.cell_training_roc(spark, sf01).collect()
    pts = sorted(((r.fpr, r.tpr) for r in roc), key=lambda p: (p[0], p[1]))
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    train_auc = cells.cancer_risk_evaluation(spark, sf01).first().train_auc
    assert area == pytest.approx(train_auc, abs=1e-9)


def test_importance_names_the_features_the_forest_uses(spark, sf01):
    rows = credit.credit_feature_importance(spark, sf01).collect()
    assert sorted(r.feature for r in rows) == sorted(schemas.CREDIT_FEATURES) and len({r.auc for r in rows}) == 1
    assert all(r.auc_drop == pytest.approx(r.auc - r.shuffled_auc) for r in rows)
    used = {r.feature for r in credit.credit_forest_nodes(spark, sf01).where("feature is not null").select("feature").distinct().collect()}
    unused = {name for k, name in enumerate(schemas.CREDIT_FEATURES) if k not in used}
    assert all(abs(r.auc_drop) < 1e-9 for r in rows if r.feature in unused)
    assert max(rows, key=lambda r: r.auc_drop).feature == "balance"
