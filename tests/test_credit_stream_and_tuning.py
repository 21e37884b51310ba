"""Applications scored as a stream over a restart, and the choice of forest settings."""

from __future__ import annotations

import random

import pytest

from scorelab.plans import credit
from scorelab.sources.delivered_lines import credit_applications
from scorelab.streaming.credit_stream import LINE_SCHEMA, run_credit_stream, score_applications


def _lines(spark, n, file_name):
    # Made-up applications whose balance code mostly tells the class; one line is corrupted.
    rnd = random.Random(n)
    rows = []
    for i in range(1, n + 1):
        good = int(rnd.random() < 0.6)
        fields = [good, rnd.choice([3, 4]) if good else rnd.choice([1, 2, 3])] + [rnd.randint(1, 4) for _ in range(19)]
        rows.append((file_name, i, ",".join(map(str, fields)) if i != 5 else "corrupted"))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_stream_resumes_and_equals_one_pass(spark, tmp_path):
    first, second = _lines(spark, 300, "a.csv"), _lines(spark, 200, "b.csv")
    model = credit.fit_credit_model(credit_applications(first)).model
    model.write().save(f"{tmp_path}/model")
    places = [f"{tmp_path}/{p}" for p in ("model", "scores", "checkpoint")]
    for seq, part in enumerate((first, second)):
        part.write.parquet(f"{tmp_path}/in/d{seq}")
        scored = run_credit_stream(spark, f"{tmp_path}/in/d*/*.parquet", *places, max_files_per_trigger=1 + seq)
    scored = run_credit_stream(spark, f"{tmp_path}/in/d*/*.parquet", *places)  # nothing new
    want = {(r.file_name, r.line_no): r for r in score_applications(model, first.union(second)).collect()}
    got = scored.collect()
    assert len(got) == len(want) == 498
    for r in got:
        assert r.probability == pytest.approx(want[r.file_name, r.line_no].probability, abs=1e-9)
        assert r.prediction == want[r.file_name, r.line_no].prediction


def test_best_setting_is_judged_on_unseen_rows(spark):
    rows = credit.model_rows(credit_applications(_lines(spark, 600, "a.csv")))
    found = credit.tune_forest(rows, trees=[3, 5], depths=[1, 2])
    best = [s for s in found if s[3]]
    assert len(found) == 4 and len(best) == 1
    assert best[0][2] == max(s[2] for s in found) and best[0][4] > 0.7
    assert all(s[4] is None for s in found if not s[3])
