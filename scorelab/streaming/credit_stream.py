"""Credit applications scored as they arrive, by a forest fitted and saved beforehand."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from scorelab import schemas
from scorelab.operators import classify
from scorelab.sources import delivered_lines as dl

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def score_applications(model: RandomForestClassificationModel, lines: DataFrame) -> DataFrame:
    """file_name, line_no, probability of label 1.0 and prediction of every valid line. Works
    line by line, on tables and streams alike."""
    features = classify.assemble(dl.credit_applications(lines), schemas.CREDIT_FEATURES)
    scored = classify.forest_score(model, features.select(*dl.LINE_KEY, "features"))
    return scored.select(*dl.LINE_KEY, scored.probability1.alias("probability"), "prediction")


def run_credit_stream(
    spark: SparkSession, source: str, model_path: str, scores: str, checkpoint: str, max_files_per_trigger: int = 16
) -> DataFrame:
    """Score every line now under ``source`` (Parquet files, oldest first) with the forest
    saved at ``model_path``, and append the scores to the table ``scores``.

    A later call with the same ``checkpoint`` goes on where this one stopped. The table's log
    lists the files of finished batches only, so a batch cut short leaves no rows behind.
    """
    model = RandomForestClassificationModel.load(model_path)
    lines = (
        spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    )
    query = (
        score_applications(model, lines)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(scores)
    )
    query.awaitTermination()
    return spark.read.schema("file_name string, line_no bigint, probability double, prediction double").parquet(scores)
