"""Tables kept up to date from the rating log: the current rating of every (viewer, film)
pair, valid events per film and UTC hour, and viewers' periods of activity.

Each is an aggregate of the distinct valid events, so repeated deliveries count once and a
late event never replaces a newer rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.functions.time import utc_hour
from scorelab.operators.periods import active_periods
from scorelab.sources.event_store import EventStore
from scorelab.sources.ratings import current_ratings, is_valid_event, valid_events

RATING_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("viewer_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("device", T.StringType()),
    ]
)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Valid events and their rating sum per film and ``hour_start``, the UTC hour of rating."""
    return events.groupBy("film_id", "hour_start").agg(
        F.count(F.lit(1)).alias("events"), F.sum("rating").alias("rating_sum")
    )


TABLES = {
    "current_ratings": current_ratings,
    "hourly_counts": hourly_counts,
    "active_periods": lambda events: active_periods(events, "viewer_id", "rated_at"),
}


def table_keys() -> dict[str, dict[str, Column]]:
    """What each table groups its events by. Hours part the events of a film that everyone rates."""
    viewer, film = ({name: F.col(name)} for name in ("viewer_id", "film_id"))
    return {
        "current_ratings": viewer | film,
        "hourly_counts": film | {"hour_start": utc_hour(F.col("rated_at"))},
        "active_periods": viewer,
    }


class RatingStore:
    """The tables of :data:`TABLES`, or those named, at ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[str] = tuple(TABLES)):
        empty = valid_events(spark.createDataFrame([], RATING_EVENT_SCHEMA))
        self.store = EventStore(spark, root, empty, {name: TABLES[name] for name in tables}, table_keys())

    def merge(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw rating events (invalid ones are ignored)."""
        self.add(raw_batch, batch_id)
        self.refresh()

    def add(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of raw rating events; the tables follow with :meth:`refresh`. Repeated
        deliveries stay until then, as they may lie in different batches anyway."""
        self.store.add(raw_batch.where(is_valid_event()), batch_id)

    def refresh(self) -> None:
        """Bring the tables up to date with all batches."""
        self.store.refresh()

    def current_ratings(self) -> DataFrame:
        """(viewer_id, film_id, rating, rated_at, ingested_at, n_events)."""
        return self.store.table("current_ratings")

    def hourly_counts(self) -> DataFrame:
        """(film_id, hour_start, events, rating_sum)."""
        return self.store.table("hourly_counts")

    def active_periods(self) -> DataFrame:
        """(viewer_id, started_at, ended_at, events)."""
        return self.store.table("active_periods")
