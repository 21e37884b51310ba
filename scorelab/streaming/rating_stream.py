"""The rating log as a stream: current ratings, hourly counts and periods of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorelab.sources.rating_store import RATING_EVENT_SCHEMA, TABLES, RatingStore


def rating_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Rating events arriving as Parquet files under ``source`` (a folder or glob), oldest
    files first."""
    return (
        spark.readStream.schema(RATING_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def run_rating_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 16,
    tables: Sequence[str] = tuple(TABLES),
) -> RatingStore:
    """Consume every file currently under ``source`` into the ``tables`` at ``store_root`` and
    stop; the tables are made once, after the last file. A later call with the same ``checkpoint`` resumes where this one stopped."""
    store = RatingStore(spark, store_root, tables)
    query = (
        rating_event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: store.add(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.refresh()
    return store
