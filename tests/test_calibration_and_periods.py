"""Monotone calibration, periods of activity and odd numbers, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from scorelab.operators.calibration import calibrated_values, monotone_fit
from scorelab.operators.curves import score_counts
from scorelab.plans import ratings, scores
from scorelab.sources.catalog import catalog_from_csv
from scorelab.sources.delivered_lines import classify_cell_lines
from scorelab.sources.rating_store import RatingStore
from tests.oracle import assert_matches_sql


def pooled(rows):
    """The best non-decreasing fit, by merging neighbours that are out of order."""
    blocks = []
    for score, same in groupby(sorted(rows), key=lambda r: r[0]):
        labels = [label for _, label in same]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, at = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + at]
    return {score: total / n for total, n, at in blocks for score in at}


def test_fit_matches_pooling_however_it_is_split(spark):
    dice = random.Random(6)
    rows = {"a": [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.5, 1.0)]}
    rows["b"] = [(s / 500, float(dice.random() < s / 500)) for s in (dice.randrange(500) for _ in range(3000))]
    table = [(m, label, score) for m, found in rows.items() for score, label in found]
    table += [("a", None, 0.4), ("a", None, 0.0), ("a", None, 0.9), ("c", None, 0.4)]
    log = spark.createDataFrame(table, "model string, label double, score double")
    for size in (3, 50_000):
        steps = monotone_fit(score_counts(log, ["model"]), ["model"], size)
        got = {(r.model, r.score): r.calibrated for r in calibrated_values(log, steps, ["model"]).collect()}
        for model, found in rows.items():
            assert {s: got[model, s] for s, _ in found} == pytest.approx(pooled(found))
        assert [got["a", s] for s in (0.0, 0.4, 0.9)] == pytest.approx([0.0, 0.75, 1.0]) and got["c", 0.4] is None


def test_calibrated_scores_add_up_to_the_positives(spark, sf01):
    got = scores.calibrated_risk_scores(spark, sf01)
    labelled = scores.score_log_ingest(spark, sf01).where("label is not null and score is not null").select("score_id", "label")
    sums = got.join(labelled, "score_id").groupBy("model").agg(F.sum("calibrated"), F.sum("label")).collect()
    assert sums and all(r[1] == pytest.approx(r[2]) for r in sums)
    assert got.count() == got.select("score_id").distinct().count()


@pytest.mark.parametrize("parts", [1, 4])
def test_periods_join_up_when_events_come_late(spark, sf001, tmp_path, parts):
    log = spark.read.parquet(f"{sf001}/film_ratings.parquet")
    store = RatingStore(spark, f"{tmp_path}/store", ["active_periods"])
    for k in reversed(range(parts)):
        store.merge(log.where(F.pmod(F.xxhash64("rated_at"), F.lit(parts)) == k), k)
    store.merge(log.limit(50), 0 if parts == 1 else parts)
    if parts == 1:
        store.merge(log, 0)  # the first batch again, whole this time
    assert_matches_sql(store.active_periods(), ratings.ACTIVE_PERIODS_SQL, sf001)


def test_exactly_ninety_days_do_not_part_a_period(spark, tmp_path):
    first = dt.datetime(2024, 1, 1, 12)
    times = [first, first + dt.timedelta(days=90), first + dt.timedelta(days=180, microseconds=1)]
    store = RatingStore(spark, f"{tmp_path}/store")
    store.merge(spark.createDataFrame([(1, 2, 3.0, t, t, "web") for t in times], store.store.events().schema), 0)
    assert sorted(r.events for r in store.active_periods().collect()) == [1, 2]


def test_numbers_must_be_finite_and_end_the_field(spark):
    good = "1,5,1,1,1,2,1,3,1,1,4"
    lines = [good, good + "\u0085", good.replace("5", "9" * 400), good + ", "]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    assert [r.status for r in classify_cell_lines(table).orderBy("line_no").collect()] == ["valid"] + ["malformed"] * 3


def test_a_column_without_values_is_filled(spark, tmp_path):
    (tmp_path / "films.csv").write_text("film_id,movie_title,color,genres,gross,title_year,imdb_score\n1,A,,x|y,,2001,\n2,B,,x,,2002,\n")
    rows = catalog_from_csv(spark, str(tmp_path)).orderBy("film_id").collect()
    assert [(r.color, r.gross, r.imdb_score) for r in rows] == [(None, 0, 0.0)] * 2
