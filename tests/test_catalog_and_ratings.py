"""Catalog rules, CSV reading, rating validity and the idempotent rating store."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.plans import films
from scorelab.sources.catalog import catalog_films, clean_string, conform_columns, fill_numeric_nulls, scan_csv_inferred
from scorelab.sources.rating_store import RatingStore
from scorelab.sources.ratings import current_ratings, is_half_star, valid_events


def test_csv_reader_rules(spark):
    # A made-up two-row CSV export with a null token and blank padding.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("a,b,c\n x ,1,false\n,,y\n")
    rows = fill_numeric_nulls(scan_csv_inferred(spark, folder)).orderBy("b").collect()
    assert [tuple(r) for r in rows] == [(None, 0, "y"), ("x ", 1, None)]


def test_conform_columns_names_the_missing_one(spark):
    df = spark.createDataFrame([(1,)], "film_id bigint")
    with pytest.raises(ValueError, match="color"):
        conform_columns(df, [("film_id", "bigint"), ("color", "string")])


def test_conform_columns_names_the_one_of_a_wrong_type(spark):
    df = spark.createDataFrame([(1, "3", 5)], "film_id int, gross string, budget int")
    with pytest.raises(ValueError, match="gross is string, not bigint"):
        conform_columns(df, [("film_id", "bigint"), ("gross", "bigint"), ("budget", "bigint")])


def test_clean_string(spark):
    df = spark.createDataFrame([(" Black and White",), ("Title ",), ("false",), ("",), ("  ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_string(F.col("s"))).collect()]
    assert got == ["Black and White", "Title ", None, None, None, None]


def test_half_stars(spark):
    vals = [0.0, 0.5, 1.0, 2.25, 5.0, 5.5, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    assert [r[0] for r in df.select(is_half_star(F.col("r"))).collect()] == [
        False, True, True, False, True, False, False, False,
    ]


def _events(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        schemas.RATING_EVENT_COLUMNS, ["bigint", "bigint", "double", "timestamp", "timestamp", "string"]
    )))


T0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


def test_current_rating_newest_wins(spark):
    # Made-up rating events, including a repeat, a late older event and invalid ones.
    rows = [
        (1, 10, 3.0, _t(0), _t(0), "web"),
        (1, 10, 4.0, _t(5), _t(6), "web"),
        (1, 10, 2.0, _t(1), _t(900), "tv"),  # late but older: never replaces
        (1, 10, 4.0, _t(5), _t(6), "web"),  # the same delivery again
        (1, 10, 9.0, _t(50), _t(50), "web"),  # invalid rating
        (2, None, 3.0, _t(0), _t(0), "web"),  # no film
    ]
    cur = current_ratings(valid_events(_events(spark, rows))).collect()
    assert len(cur) == 1
    assert (cur[0].rating, cur[0].n_events) == (4.0, 3)


def test_rating_store_is_idempotent_and_order_free(spark):
    rows = [
        (1, 10, 3.0, _t(0), _t(0), "web"),
        (1, 10, 4.0, _t(5), _t(6), " Web"),
        (1, 11, 2.5, _t(1), _t(2), None),
        (2, 10, 1.0, _t(3), _t(3), "tv"),
        (1, 10, 2.0, _t(1), _t(900), "tv"),
    ]
    whole = sorted(tuple(r) for r in current_ratings(valid_events(_events(spark, rows))).collect())
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = RatingStore(spark, root)
    store.merge(_events(spark, rows[3:]), 0)
    store.merge(_events(spark, rows[:3] + [rows[4]]), 1)  # a repeated delivery across batches
    store.merge(_events(spark, rows[:3] + [rows[4]]), 1)  # the same batch merged again
    got = sorted(tuple(r) for r in store.current_ratings().collect())
    assert got == whole
    hourly = {(r.film_id, r.hour_start.hour): (r.events, r.rating_sum) for r in store.hourly_counts().collect()}
    assert sum(v[0] for v in hourly.values()) == 5


def test_rating_quarantine_partitions_the_log(spark, sf01):
    from scorelab.plans import ratings
    from scorelab.session import read_table

    raw = read_table(spark, sf01, "film_ratings")
    bad = ratings.film_ratings_quarantine(spark, sf01)
    assert bad.where("reason IS NULL").count() == 0
    assert raw.where(~(F.col("film_id").isNotNull() & is_half_star(F.col("rating")))).count() == bad.count()


def test_track_record_is_dealt_out_by_number_of_rows(spark, sf001, monkeypatch):
    catalog = catalog_films(spark.read.parquet(f"{sf001}/film_catalog.parquet"))
    # Means of the same scores, added up in another order.
    rounded = lambda table: {tuple(x if x is None else round(x, 9) for x in r) for r in table.collect()}
    want = rounded(films.track_record(catalog))
    monkeypatch.setattr(films, "SETS_PER_TASK", 20)
    found = films.track_record(catalog)
    plan = found._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(role#\d+, names#\d+, title_year#\d+, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(tasks) == 2 and min(tasks) > 8
    assert rounded(found) == want
