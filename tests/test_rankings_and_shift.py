"""Score shift, ranking quality, similar films and score prediction on worked examples."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from scorelab.plans import films, scores


def test_shift_from_the_first_year(spark):
    at = lambda year, month: dt.datetime(year, month, 2, tzinfo=dt.timezone.utc)
    rows = [("m", at(2023, 3 + i), s) for i, s in enumerate((0.1, 0.2, 0.3, 0.4))]
    rows += [("m", at(2024, 1), 0.3), ("m", at(2024, 1), 0.4), ("m", at(2024, 2), 0.05), ("new", at(2024, 1), 0.5)]
    found = scores.distribution_shift(spark.createDataFrame(rows, "model string, scored_at timestamp, score double"))
    assert {tuple(r) for r in found.collect()} == {
        ("m", dt.date(2024, 1, 1), 4, 2, 0.5), ("m", dt.date(2024, 2, 1), 4, 1, 1.0),
    }


def test_scores_are_predicted_by_least_squares(spark):
    rnd = random.Random(3)
    columns = films.SCORE_PREDICTORS
    rows = []
    for film in range(300):
        x = [float(rnd.randint(0, 50)) for _ in columns]
        x[1] = 2 * x[0]  # depends on another column
        x[2] = 7.0  # says nothing
        rows.append((film, 3 + 0.05 * x[0] - 0.02 * x[5] + rnd.gauss(0, 0.1), *x))
    table = spark.createDataFrame(rows, ", ".join(["film_id long", "imdb_score double", *[f"{c} double" for c in columns]]))
    found = {r.film_id: r for r in films.predict_scores(table).collect()}
    data = np.array(rows)
    x, y, tests = np.c_[np.ones(300), data[:, 2:]], data[:, 1], sorted(found)
    train = [i for i in range(300) if i not in found]
    want = x[tests] @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    assert [found[i].predicted_score for i in tests] == pytest.approx(want.tolist(), abs=1e-6)
    assert found[tests[0]].rmse == pytest.approx(np.sqrt(np.mean((want - y[tests]) ** 2)))
    assert found[tests[0]].baseline_rmse == pytest.approx(np.sqrt(np.mean((y[train].mean() - y[tests]) ** 2)))
    assert films.predict_scores(table.limit(0)).count() == 0
