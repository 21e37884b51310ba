"""The score log as a stream: exact daily AUC per model.

The labelled scores of all batches are kept, each score_id once, and every batch brings the
table of daily figures up to date, so it is exact whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorelab.operators import curves
from scorelab.sources.event_store import EventStore
from scorelab.sources.score_log import labelled_scores

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)

DAY = ["model", "scored_date"]


def daily_auc(scores: DataFrame) -> DataFrame:
    """(model, scored_date, positives, negatives, auc) of clean labelled scores."""
    return curves.area_under_roc(curves.score_counts(scores, DAY), DAY)


class ScoreStore:
    """Daily figures per model from batches of the raw score log."""

    def __init__(self, spark: SparkSession, root: str):
        empty = labelled_scores(spark.createDataFrame([], SCORE_LOG_SCHEMA))
        self.store = EventStore(spark, root, empty, {"daily_auc": daily_auc})

    def merge(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw scores (those without label or score are left out)."""
        self.add(raw_batch, batch_id)
        self.store.refresh()

    def add(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of raw scores; the daily figures follow when the store is refreshed."""
        self.store.add(labelled_scores(raw_batch), batch_id)

    def daily_auc(self) -> DataFrame:
        """(model, scored_date, positives, negatives, auc) of all batches merged so far."""
        return self.store.table("daily_auc")


def score_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Score-log rows arriving as Parquet files under ``source``, oldest files first."""
    return (
        spark.readStream.schema(SCORE_LOG_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def run_score_stream(
    spark: SparkSession, source: str, store_root: str, checkpoint: str, max_files_per_trigger: int = 16
) -> ScoreStore:
    """Consume every file currently under ``source`` into the store and stop; a later call
    with the same ``checkpoint`` resumes where this one stopped."""
    store = ScoreStore(spark, store_root)
    query = (
        score_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: store.add(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.store.refresh()
    return store
