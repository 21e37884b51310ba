"""The two risk workflows write their side tables next to their results."""

from __future__ import annotations

from scorelab.plans import cells, credit
from scorelab.session import read_table


def _same(left, right) -> bool:
    right = right.select(*left.columns)
    return left.exceptAll(right).count() == 0 == right.exceptAll(left).count()


def test_cancer_workflow_writes_samples_quarantine_loss_and_roc(spark, sf01, tmp_path):
    lines = read_table(spark, sf01, "cell_sample_lines")
    row = cells.evaluate_cancer_risk(spark, lines, str(tmp_path)).first()
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert read("samples").count() == row.train_rows + row.test_rows
    assert _same(read("quarantine"), cells.cell_sample_quarantine(spark, sf01))
    assert read("loss_history").count() > 1
    ends = read("training_roc").agg({"fpr": "max", "tpr": "max"}).first()
    assert tuple(ends) == (1.0, 1.0)


def test_credit_workflow_writes_applications_quarantine_and_profile(spark, sf01, tmp_path):
    lines = read_table(spark, sf01, "credit_application_lines")
    scored = credit.score_credit_risk(spark, lines, str(tmp_path))
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert 0 < scored.count() < read("applications").count()
    assert _same(read("quarantine"), credit.credit_application_quarantine(spark, sf01))
    assert read("class_profile").count() == 2
