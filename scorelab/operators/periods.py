"""Periods of activity: events that follow each other closely, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def active_periods(events: DataFrame, key: str, time: str, gap_days: int = 90) -> DataFrame:
    """``key``, ``started_at``, ``ended_at`` and ``events`` of every period.

    A period goes on as long as each event follows the one before by at most ``gap_days`` days
    of 24 hours. Events of one stretch of that length always share a period, so they are first
    counted per stretch; a key then has a few rows for each year, and none is too large to be
    put in order. Events without a time take no part.
    """
    gap = gap_days * MICROS_PER_DAY
    at = F.unix_micros(time)
    stretches = (
        events.where(F.col(time).isNotNull())
        .groupBy(key, F.floor(at / gap).alias("stretch"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events"))
    )
    in_order = Window.partitionBy(key).orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = stretches.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
    return numbered.groupBy(key, "period").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"),
        F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("events").alias("events"),
    ).drop("period")
