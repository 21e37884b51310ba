"""Joins in time against plain loops, with ties, a hot key, nulls and empty tables."""

from __future__ import annotations

import math
import random

import pytest

from scorelab.operators.as_of import latest_before, totals_before
from scorelab.plans.ratings import forecast_errors


@pytest.fixture(scope="module")
def tables(spark):
    dice = random.Random(6)
    key = lambda: dice.choice([1, 1, 1, 1, 2, 3, None])
    rows = [(i, key(), dice.choice([None, *range(40)])) for i in range(900)]
    told = [(key(), dice.choice([None, *range(40)]), dice.randrange(9)) for _ in range(300)]
    return rows, told, spark.createDataFrame(rows, "id int, k int, at int").repartition(5), spark.createDataFrame(told, "k int, since int, v long")


def earlier(told, key, at):
    return [(s, v) for k, s, v in told if k == key and None not in (s, at) and s < at]


def test_totals_before_each_row(tables):
    rows, told, asking, telling = tables
    got = {r.id: (r.k, r["at"], r.total) for r in totals_before(asking, telling, ["k"], "at", "since", {"total": "v"}).collect()}
    assert got == {i: (k, at, sum(v for _, v in earlier(told, k, at))) for i, k, at in rows}
    assert totals_before(asking.limit(0), telling, ["k"], "at", "since", {"total": "v"}).count() == 0
    assert totals_before(asking, telling.limit(0), ["k"], "at", "since", {"total": "v"}).where("total = 0").count() == 900


def test_busy_keys_are_cut_into_slices_of_time(spark, tables):
    rows, told, asking, telling = tables
    for slice_rows in (20, 200, 10_000):
        found = totals_before(asking, telling, ["k"], "at", "since", {"total": "v"}, slice_rows)
        got = {r.id: (r.k, r["at"], r.total) for r in found.collect()}
        assert got == {i: (k, at, sum(v for _, v in earlier(told, k, at))) for i, k, at in rows}


def test_totals_shuffle_all_rows_once(tables):
    _, _, asking, telling = tables
    found = totals_before(asking, telling, ["k"], "at", "since", {"total": "v"})
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_latest_before_each_row(tables):
    rows, told, asking, telling = tables
    got = {r.id: r.latest and tuple(r.latest) for r in latest_before(asking, telling, ["k"], "at", "since").collect()}
    assert got == {i: max(earlier(told, k, at), default=None) for i, k, at in rows}
    assert latest_before(asking, telling.limit(0), ["k"], "at", "since").where("latest is null").count() == 900


def test_forecasts_use_only_what_had_arrived(spark):
    # The second rating arrives after the third was given.
    day = lambda d: f"timestamp'2024-01-{d:02} 00:00:00'"
    rows = [(1, 7, 4.0, day(1), day(2)), (2, 7, 1.0, day(3), day(9)), (1, 8, 5.0, day(5), day(5))]
    events = spark.sql("select * from values " + ", ".join(f"({v}L, {f}L, {r}D, {a}, {b})" for v, f, r, a, b in rows)
                       + " as t(viewer_id, film_id, rating, rated_at, ingested_at)")
    (year,) = forecast_errors(events).collect()
    assert (year.year, year.events) == (2024, 2)
    assert year.rmse == pytest.approx(math.sqrt((9 + 1) / 2)) == year.mean_rmse
