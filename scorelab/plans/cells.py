"""The cancer-risk workflow over delivered cell-sample lines.

Lines are parsed by position (sentinel rows dropped, malformed lines quarantined), the
diagnosis is indexed by frequency over all rows, rows are split 70/30 by a hash of their
(file_name, line_no) key, and an elastic-net logistic regression is fitted on the training
side and judged by exact ROC, AUC and F1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.operators import classify, curves
from scorelab.operators.indexing import index_label, vocabulary
from scorelab.operators.profile import class_profile, describe_columns
from scorelab.operators.split import keyed_split, random_split
from scorelab.session import fresh_dir, read_table
from scorelab.sources import delivered_lines as dl
from scorelab.sources.sinks import write_table

TABLE = "cell_sample_lines"
KEY = dl.LINE_KEY


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.cell_samples(_lines(spark, data_dir))


def ingest_cell_samples(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines, write ``out_dir/samples`` and ``out_dir/quarantine``, and return both
    tables as written. A rerun over the same lines rewrites the same rows."""
    classified = dl.classify_cell_lines(lines)
    valid = classified.where(F.col("status") == "valid")
    clas = F.when(F.col("class_code") == F.lit(schemas.CELL_POSITIVE_CODE), 1.0).otherwise(0.0)
    typed = valid.select(*KEY, *schemas.CELL_FIELDS, clas.alias("clas"))
    write_table(typed, f"{out_dir}/samples")
    write_table(dl.quarantine(classified), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/samples"), spark.read.parquet(f"{out_dir}/quarantine")


def cell_sample_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cell samples, written with their quarantine table; returns the written samples."""
    samples, _ = ingest_cell_samples(spark, _lines(spark, data_dir), fresh_dir(spark, "cells"))
    return samples


def cell_sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed cell-sample lines with file, line number, raw text and the reason."""
    return dl.quarantine(dl.classify_cell_lines(_lines(spark, data_dir)))


def cell_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, sentinel rows, malformed and valid lines."""
    return dl.file_quality(dl.classify_cell_lines(_lines(spark, data_dir)))


def cell_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's nine measures as one array, with its binary diagnosis."""
    s = _samples(spark, data_dir)
    return s.select(*KEY, "clas", classify.feature_array(schemas.CELL_MEASURES).alias("features"))


def cell_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis value, its count and the label index the model trains on."""
    return vocabulary(_samples(spark, data_dir), "clas", count_col="rows", index_col="label")


def cell_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, unstratified 70/30 random split of the parsed samples."""
    s = random_split(_samples(spark, data_dir), schemas.TRAIN_SHARE, schemas.SPLIT_SEED)
    return s.select(*KEY, "side")


def cell_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure and of clas."""
    return describe_columns(_samples(spark, data_dir), [*schemas.CELL_MEASURES, "clas"])


def cell_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis: sample count and the mean of each measure."""
    means = {m: m for m in schemas.CELL_MEASURES}
    return class_profile(_samples(spark, data_dir), "clas", means, count_col="samples")


# ---- the model ------------------------------------------------------------------------------


@dataclass
class CancerRun:
    """A fitted cancer-risk model with its data: ``rows`` holds every parsed sample with
    label, features and side; ``scored`` adds margin, probability and prediction."""

    model: LogisticRegressionModel
    rows: DataFrame
    scored: DataFrame

    def side(self, side: str) -> DataFrame:
        return self.scored.where(F.col("side") == side)


def fit_cancer_model(samples: DataFrame) -> CancerRun:
    """Index the label over all rows, split by key, fit on the training side, score all."""
    labelled = index_label(samples, "clas")
    rows = classify.materialise(keyed_split(
        classify.assemble(labelled, schemas.CELL_MEASURES), KEY, seed=schemas.SPLIT_SEED,
        train_share=schemas.TRAIN_SHARE,
    ))
    model = classify.logreg_fit(rows.where(F.col("side") == "train"))
    scored = classify.logreg_score(model, rows)
    return CancerRun(model, rows, scored)


def _run(spark: SparkSession, data_dir: str) -> CancerRun:
    return fit_cancer_model(_samples(spark, data_dir))


def training_f_measure(run: CancerRun) -> DataFrame:
    """F1 at every distinct training probability."""
    counts = curves.score_counts(run.side("train"), [], "label", "probability")
    return curves.f_measure_by_threshold(counts, [])


def training_roc(run: CancerRun) -> DataFrame:
    """ROC curve over the rows the model was trained on."""
    counts = curves.score_counts(run.side("train"), [], "label", "probability")
    return curves.roc_curve(counts, []).select("threshold", "fpr", "tpr")


def cancer_risk_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancer-risk workflow from delivered lines to one row of results."""
    return evaluate_cancer_risk(spark, _lines(spark, data_dir), fresh_dir(spark, "cancer_risk"))


def evaluate_cancer_risk(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """One row: training and test sizes, training and held-out AUC, best F1 threshold.

    Writes ``samples``, ``quarantine``, ``loss_history`` and ``training_roc`` under
    ``out_dir`` and trains from the written samples.

    Both sides' curves come from one pass of running totals grouped by side; the AUCs and
    the training ROC and F1 curves are read off the same threshold counts. The three one-row
    results are stacked and folded into one row by an aggregate.
    """
    samples, _ = ingest_cell_samples(spark, lines, out_dir)
    run = fit_cancer_model(samples)
    write_table(classify.logreg_loss_history(spark, run.model), f"{out_dir}/loss_history")
    is_train = F.col("side") == "train"
    counts = classify.materialise(curves.score_counts(run.scored, ["side"], "label", "probability"))
    tc = classify.materialise(curves.threshold_counts(counts, ["side"]))
    roc = curves.roc_from_threshold_counts(tc.where(is_train), curves.class_totals(counts.where(is_train), []), [])
    write_table(roc.select("threshold", "fpr", "tpr"), f"{out_dir}/training_roc")
    auc = curves.auc_from_threshold_counts(tc, ["side"])
    best = curves.best_threshold(curves.f_measure_from_threshold_counts(tc.where(is_train), []), [])
    nothing = F.lit(None)
    parts = [
        run.scored.select(
            F.when(is_train, 1).alias("train_rows"),
            F.when(~is_train, 1).alias("test_rows"),
            nothing.cast("double").alias("train_auc"),
            nothing.cast("double").alias("test_auc"),
            nothing.cast("double").alias("best_threshold"),
        ),
        auc.select(
            nothing.cast("int").alias("train_rows"),
            nothing.cast("int").alias("test_rows"),
            F.when(is_train, F.col("auc")).alias("train_auc"),
            F.when(~is_train, F.col("auc")).alias("test_auc"),
            nothing.cast("double").alias("best_threshold"),
        ),
        best.select(
            nothing.cast("int").alias("train_rows"),
            nothing.cast("int").alias("test_rows"),
            nothing.cast("double").alias("train_auc"),
            nothing.cast("double").alias("test_auc"),
            "best_threshold",
        ),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(
        F.count("train_rows").alias("train_rows"),
        F.count("test_rows").alias("test_rows"),
        F.max("train_auc").alias("train_auc"),
        F.max("test_auc").alias("test_auc"),
        F.max("best_threshold").alias("best_threshold"),
    )


def cell_logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted cancer model, one row per feature plus the intercept."""
    return classify.logreg_coefficients(spark, _run(spark, data_dir).model, schemas.CELL_MEASURES)


def cell_logreg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out samples scored by the cancer model."""
    return _run(spark, data_dir).side("test").select(
        *KEY, "label", "margin", "probability", "prediction"
    )


def cell_logreg_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancer model's training objective per iteration."""
    return classify.logreg_loss_history(spark, _run(spark, data_dir).model)


def cell_training_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the cancer model on its own training rows."""
    return training_roc(_run(spark, data_dir))


def cell_training_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising training threshold and how many held-out rows it decides positive."""
    run = _run(spark, data_dir)
    best = curves.best_threshold(training_f_measure(run), []).first()
    threshold = F.lit(best.best_threshold).cast("double")
    return run.side("test").agg(
        F.count(F.when(F.col("probability") >= threshold, 1)).alias("test_positives")
    ).select(
        threshold.alias("best_threshold"),
        F.lit(best.best_f1).cast("double").alias("best_f1"),
        "test_positives",
    )


# ---- the same results stated in SQL (DuckDB, tables as views under their names) -------------

# Every line split on commas, fields stripped, tagged sentinel / valid / malformed.
_CELL_LINES = r"""
WITH f AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda x: trim(x, E' \t\r\n')) AS fs
  FROM cell_sample_lines
),
tagged AS (
  SELECT *,
         CASE WHEN len(fs) >= 7 AND fs[7] = '?' THEN 'sentinel'
              WHEN len(fs) >= 11
                   AND list_bool_and(list_transform(fs[2:], lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
              THEN 'valid' ELSE 'malformed' END AS status
  FROM f
),
samples AS (
  SELECT file_name, line_no, fs[1] AS sample_code,
         CAST(fs[2] AS DOUBLE) AS thickness, CAST(fs[3] AS DOUBLE) AS size, CAST(fs[4] AS DOUBLE) AS shape,
         CAST(fs[5] AS DOUBLE) AS madh, CAST(fs[6] AS DOUBLE) AS epsize, CAST(fs[7] AS DOUBLE) AS bnuc,
         CAST(fs[8] AS DOUBLE) AS bchrom, CAST(fs[9] AS DOUBLE) AS nNuc, CAST(fs[10] AS DOUBLE) AS mit,
         CAST(fs[11] AS DOUBLE) AS class_code,
         CASE WHEN CAST(fs[11] AS DOUBLE) = 4.0 THEN 1.0 ELSE 0.0 END::DOUBLE AS clas
  FROM tagged WHERE status = 'valid'
)
"""

CELL_SAMPLE_INGEST_SQL = _CELL_LINES + "SELECT * FROM samples"

CELL_FILE_QUALITY_SQL = _CELL_LINES + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE status = 'sentinel') AS sentinel,
       count(*) FILTER (WHERE status = 'malformed') AS malformed, count(*) FILTER (WHERE status = 'valid') AS valid
FROM tagged GROUP BY file_name
"""

CELL_FEATURE_VECTORS_SQL = _CELL_LINES + """
SELECT file_name, line_no, clas, [thickness, size, shape, madh, epsize, bnuc, bchrom, nNuc, mit] AS features
FROM samples
"""

CELL_LABEL_INDEX_SQL = _CELL_LINES + """
SELECT clas, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, CAST(clas AS VARCHAR)) - 1)::DOUBLE AS label
FROM samples GROUP BY clas
"""

CELL_COLUMN_SUMMARY_SQL = _CELL_LINES + """
SELECT name AS "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (UNPIVOT samples ON thickness, size, shape, madh, epsize, bnuc, bchrom, nNuc, mit, clas INTO NAME name VALUE v)
GROUP BY name
"""

CELL_CLASS_PROFILE_SQL = _CELL_LINES + """
SELECT clas, count(*) AS samples, avg(thickness) AS thickness, avg(size) AS size, avg(shape) AS shape,
       avg(madh) AS madh, avg(epsize) AS epsize, avg(bnuc) AS bnuc, avg(bchrom) AS bchrom,
       avg(nNuc) AS nNuc, avg(mit) AS mit
FROM samples GROUP BY clas
"""
