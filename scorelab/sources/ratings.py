"""Rating events: validation, repeated deliveries, device names and current ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.functions.time import utc_date


def is_half_star(rating: Column) -> Column:
    """True for 0.5, 1.0, 1.5, ..., 5.0."""
    doubled = rating * 2.0
    return (
        rating.isNotNull()
        & (doubled == F.round(doubled))
        & (rating >= F.lit(schemas.RATING_MIN))
        & (rating <= F.lit(schemas.RATING_MAX))
    )


def is_valid_event(film_id: str = "film_id", rating: str = "rating") -> Column:
    """A rating event is valid when it names a film and carries a half-star rating."""
    return F.col(film_id).isNotNull() & is_half_star(F.col(rating))


def invalid_reason(film_id: str = "film_id", rating: str = "rating") -> Column:
    """Why an event is invalid, or null when it is valid."""
    film_id, rating = F.col(film_id), F.col(rating)
    return (
        F.when(film_id.isNull(), F.lit("missing film_id"))
        .when(rating.isNull(), F.lit("missing rating"))
        .when(~is_half_star(rating), F.format_string("rating %s is not a half star from 0.5 to 5.0", rating))
    )


def normalise_device(device: Column) -> Column:
    """Device names compared without surrounding blanks and case; null stays null."""
    return F.lower(F.trim(device))


def valid_events(raw: DataFrame) -> DataFrame:
    """Distinct valid events with their raw columns (rows identical in every column count
    once; re-ratings are separate events)."""
    return raw.select(*schemas.RATING_EVENT_COLUMNS).where(is_valid_event()).distinct()


def clean_events(raw: DataFrame) -> DataFrame:
    """Distinct valid events with the device normalised and the UTC rating date."""
    return valid_events(raw).select(
        "viewer_id",
        "film_id",
        "rating",
        "rated_at",
        "ingested_at",
        normalise_device(F.col("device")).alias("device"),
        utc_date(F.col("rated_at")).alias("rated_date"),
    )


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Invalid events with all their columns and the reason."""
    return raw.select(*schemas.RATING_EVENT_COLUMNS).where(~is_valid_event()).withColumn(
        "reason", invalid_reason()
    )


def counted_ratings(raw: DataFrame) -> DataFrame:
    """Events the recommender error counts: rating and film_id present, every delivery and
    re-rating kept (no validity or repeat rules)."""
    return raw.where(F.col("rating").isNotNull() & F.col("film_id").isNotNull()).select(
        "viewer_id", "film_id", "rated_at", "rating"
    )


# ---- current rating per pair -----------------------------------------------------------------

NEWEST = ["rated_at", "ingested_at", "rating"]


def current_ratings(events: DataFrame) -> DataFrame:
    """The current rating of every (viewer_id, film_id) from distinct valid events: the latest
    rated_at wins, then the latest ingested_at, then the higher rating. ``n_events`` counts the
    pair's events. Independent of event order."""
    newest = events.groupBy("viewer_id", "film_id").agg(
        F.max(F.struct(*NEWEST)).alias("newest"), F.count(F.lit(1)).alias("n_events")
    )
    return newest.select(
        "viewer_id",
        "film_id",
        F.col("newest.rating").alias("rating"),
        F.col("newest.rated_at").alias("rated_at"),
        F.col("newest.ingested_at").alias("ingested_at"),
        "n_events",
    )
