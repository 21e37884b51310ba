"""Calibration and rating drift on rows worked out by hand, and against their SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from scorelab.plans import ratings, scores
from tests.oracle import assert_matches_sql


def test_equal_scores_share_a_decile(spark):
    rows = [("m", 0.1, 0.0), ("m", 0.1, 1.0), ("m", 0.5, 0.0), ("m", 0.9, 1.0)]
    found = scores.calibration_by_bin(spark.createDataFrame(rows, "model string, score double, label double"))
    got = {r.decile: (r["rows"], r.mean_score, r.positive_rate) for r in found.collect()}
    assert got == {1: (2, pytest.approx(0.1), 0.5), 6: (1, 0.5, 0.0), 8: (1, 0.9, 1.0)}


def test_months_follow_utc(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    rows = [(7, 2.0, at(31, 23)), (7, 4.0, at(1, 0)), (7, 5.0, at(31, 23) + dt.timedelta(hours=1))]
    found = ratings.monthly_ratings(spark.createDataFrame(rows, "film_id long, rating double, rated_at timestamp"))
    got = {r.month: (r.events, r.mean_rating) for r in found.collect()}
    assert got == {dt.date(2024, 1, 1): (2, 3.0), dt.date(2024, 2, 1): (1, 5.0)}


def test_reports_match_their_sql(spark, sf01):
    assert_matches_sql(scores.score_calibration_by_bin(spark, sf01), scores.CALIBRATION_BY_BIN_SQL, sf01)
    assert_matches_sql(ratings.film_rating_drift_by_month(spark, sf01), ratings.DRIFT_BY_MONTH_SQL, sf01)
