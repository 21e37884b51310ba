"""Partitioned writes with a hot day, and the rating store's order independence."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from scorelab.sources.event_store import EventStore
from scorelab.sources.rating_store import RATING_EVENT_SCHEMA, RatingStore
from scorelab.sources.sinks import write_table
from scorelab.streaming.rating_stream import run_rating_stream
from scorelab.streaming.score_stream import SCORE_LOG_SCHEMA, run_score_stream


def test_hot_partition_value_is_split_over_files(spark, tmp_path):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 9 + 1).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "1m")
    try:
        write_table(rows, f"{tmp_path}/t", ["day"])
    finally:
        spark.conf.set(advisory, before)
    assert len(glob.glob(f"{tmp_path}/t/day=0/*.parquet")) > 2
    assert spark.read.parquet(f"{tmp_path}/t").select("day", "v").exceptAll(rows).count() == 0


def test_store_counts_an_event_once_in_any_batch_order(spark, tmp_path):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    # Made-up events: viewer 1 rates film 7 twice; the first event arrives in both batches.
    first, late = (1, 7, 3.0, at(1), at(2), "web"), (1, 7, 4.5, at(3), at(4), "ios")
    batch = lambda *rows: spark.createDataFrame(rows, RATING_EVENT_SCHEMA)
    store = RatingStore(spark, f"{tmp_path}/s")
    assert store.current_ratings().count() == 0 == store.hourly_counts().count()
    store.merge(batch(first, late), 1)
    store.merge(batch(first), 0)
    store.merge(batch(first), 0)  # a replay
    row = store.current_ratings().first()
    assert (row.rating, row.n_events) == (4.5, 2)
    assert store.hourly_counts().agg(F.sum("events")).first()[0] == 2


def test_stream_updates_stored_tables_over_a_restart(spark, tmp_path):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    # Made-up deliveries: a repeat, a late event for an hour already counted, a newer rating.
    days = [
        [(1, 7, 3.0, at(1), at(2), "web")],
        [(1, 7, 3.0, at(1), at(2), "web"), (2, 7, 5.0, at(1), at(9), "ios")],
        [(1, 7, 4.5, at(3), at(9), "web")],
        [(3, 8, 2.0, at(4), at(9), "web")],
    ]
    places = f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/store", f"{tmp_path}/checkpoint"
    for n, rows in enumerate(days):
        spark.createDataFrame(rows, RATING_EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
        if n != 1:  # the second run finds two deliveries
            store = run_rating_stream(spark, *places, max_files_per_trigger=1)
    current = {(r.viewer_id, r.film_id): (r.rating, r.n_events) for r in store.current_ratings().collect()}
    assert current == {(1, 7): (4.5, 2), (2, 7): (5.0, 1), (3, 8): (2.0, 1)}
    assert sorted(r.events for r in store.hourly_counts().collect()) == [1, 1, 2]
    # The last delivery again: the tables stay as they are.
    store.merge(spark.createDataFrame(days[3], RATING_EVENT_SCHEMA), 3)
    assert {r.n_events for r in store.current_ratings().where("viewer_id = 3").collect()} == {1}


def test_stream_makes_its_tables_once_however_many_files_wait(spark, tmp_path, monkeypatch):
    made = []
    refresh = EventStore.refresh
    monkeypatch.setattr(EventStore, "refresh", lambda store: (made.append(store), refresh(store)))
    for n in range(3):
        at = dt.datetime(2024, 5, 1, n)
        spark.createDataFrame([(n, 7, 3.0, at, at, "web")], RATING_EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
    places = f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/store", f"{tmp_path}/checkpoint"
    store = run_rating_stream(spark, *places, max_files_per_trigger=1, tables=["current_ratings"])
    assert store.current_ratings().count() == 3 and len(made) == 1


def test_daily_auc_is_stored(spark, tmp_path):
    rows = [(i, " Risk", i, dt.datetime(2024, 5, 1, 3), float(i % 2), i % 2 * 0.5 + i / 100) for i in range(8)]
    places = f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/store", f"{tmp_path}/checkpoint"
    for part in range(2):
        spark.createDataFrame(rows[part * 4 :], SCORE_LOG_SCHEMA).write.parquet(f"{tmp_path}/in/{part}")
        run_score_stream(spark, *places)
    stored = spark.read.parquet(f"{tmp_path}/store/daily_auc").collect()
    assert [(r.model, r.positives, r.negatives, r.auc) for r in stored] == [("risk", 4, 4, 1.0)]
