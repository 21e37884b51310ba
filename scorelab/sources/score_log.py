"""The model score log: one row per model score, labels joined in later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.functions.time import utc_date
from scorelab.sources.sinks import write_table


def normalise_model(name: Column) -> Column:
    """Model names compared without surrounding blanks and case."""
    return F.lower(F.trim(name))


RAW_COLUMNS = ["score_id", "model_name", "subject_id", "scored_at", "label", "score"]


def _one_per_score(log: DataFrame) -> DataFrame:
    # Rows sharing a score_id are the same delivery repeated, identical in every column,
    # so a hash distinct (combined map-side) keeps exactly one of them.
    return log.select(*RAW_COLUMNS).distinct()


def clean_scores(log: DataFrame) -> DataFrame:
    """One row per score_id (repeated deliveries are identical), model name normalised,
    with the UTC scoring date."""
    return _one_per_score(log).select(
        "score_id",
        normalise_model(F.col("model_name")).alias("model"),
        "subject_id",
        "scored_at",
        utc_date(F.col("scored_at")).alias("scored_date"),
        "label",
        "score",
    )


def labelled_scores(log: DataFrame) -> DataFrame:
    """Clean scores whose label and score are both known. The filter runs before the
    de-duplication (equivalent, as repeats are identical), so it reaches the scan."""
    known = log.where(F.col("label").isNotNull() & F.col("score").isNotNull())
    return clean_scores(known)


def write_scores(clean: DataFrame, path: str) -> None:
    """Write the clean score table partitioned by scoring date; a rerun replaces it."""
    write_table(clean, path, partition_by=["scored_date"])
