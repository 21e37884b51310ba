"""The credit-risk workflow over delivered credit-application lines.

Lines are parsed by position with 1-based codes made 0-based, malformed lines are
quarantined, creditability is indexed by frequency over all rows (so label 1.0 is the
rarer class), rows are split 70/30 by a hash of their key, and a 20-tree random forest is
fitted and judged by exact held-out AUC.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.operators import classify, curves
from scorelab.operators.indexing import index_label, vocabulary
from scorelab.operators.ordering import ordered_index
from scorelab.operators.profile import class_profile, describe_columns
from scorelab.operators.split import keyed_split
from scorelab.session import fresh_dir, read_table
from scorelab.sources import delivered_lines as dl
from scorelab.sources.sinks import write_table
from scorelab.sources.views import sql_over_view

TABLE = "credit_application_lines"
KEY = dl.LINE_KEY
PROFILE_MEANS = {"avgbalance": "balance", "avgamt": "amount", "avgdur": "duration"}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.credit_applications(_lines(spark, data_dir))


def ingest_credit_applications(
    spark: SparkSession, lines: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parse lines, write ``out_dir/applications`` and ``out_dir/quarantine``, and return
    both as written. A rerun over the same lines rewrites the same rows."""
    classified = dl.classify_credit_lines(lines)
    typed = dl.rebase_codes(
        classified.where(F.col("status") == "valid").select(*KEY, *schemas.CREDIT_FIELDS),
        schemas.CREDIT_ONE_BASED,
    )
    write_table(typed, f"{out_dir}/applications")
    write_table(dl.quarantine(classified), f"{out_dir}/quarantine")
    return (
        spark.read.parquet(f"{out_dir}/applications"),
        spark.read.parquet(f"{out_dir}/quarantine"),
    )


def credit_application_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed credit applications, written with their quarantine table."""
    apps, _ = ingest_credit_applications(spark, _lines(spark, data_dir), fresh_dir(spark, "credit"))
    return apps


def credit_application_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed credit-application lines with file, line number, raw text and the reason."""
    return dl.quarantine(dl.classify_credit_lines(_lines(spark, data_dir)))


def credit_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, malformed, valid, and valid lines repeating earlier text."""
    q = dl.file_quality(dl.classify_credit_lines(_lines(spark, data_dir)), repeated=True)
    return q.select("file_name", "lines", "malformed", "valid", "repeated")


def credit_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application's twenty features as one array, with its creditability."""
    a = _applications(spark, data_dir)
    return a.select(
        *KEY, "creditability", classify.feature_array(schemas.CREDIT_FEATURES).alias("features")
    )


def credit_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creditability value, its count and the label index (1.0 is the rarer class)."""
    return vocabulary(
        _applications(spark, data_dir), "creditability", count_col="rows", index_col="label"
    )


def credit_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 assignment of every application by a hash of its line key."""
    s = keyed_split(_applications(spark, data_dir), KEY, seed=schemas.SPLIT_SEED)
    return s.select(*KEY, "bucket", "side")


# How creditable and non-creditable applicants differ, over the view of parsed applications.
CLASS_PROFILE_QUERY = "SELECT creditability, {} FROM credit GROUP BY creditability".format(
    ", ".join(f"avg({column}) AS {name}" for name, column in PROFILE_MEANS.items())
)


def credit_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean balance, amount and duration per creditability class, as SQL over the
    ``credit`` view of parsed applications."""
    return sql_over_view(_applications(spark, data_dir), "credit", CLASS_PROFILE_QUERY)


def credit_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of all 21 parsed columns."""
    return describe_columns(_applications(spark, data_dir), schemas.CREDIT_FIELDS)


# ---- the model ------------------------------------------------------------------------------


@dataclass
class CreditRun:
    """A fitted forest, the class profile computed on the way, and every parsed
    application scored (``scored`` has label, side, raw votes, probabilities, prediction)."""

    model: RandomForestClassificationModel
    profile: DataFrame
    scored: DataFrame

    def side(self, side: str) -> DataFrame:
        return self.scored.where(F.col("side") == side)


def model_rows(applications: DataFrame) -> DataFrame:
    """The forest's input: label indexed over all rows, features, and each row's side."""
    labelled = index_label(applications, "creditability")
    return classify.materialise(keyed_split(
        classify.assemble(labelled, schemas.CREDIT_FEATURES), KEY, seed=schemas.SPLIT_SEED,
        train_share=schemas.TRAIN_SHARE,
    ))


def fit_credit_model(applications: DataFrame) -> CreditRun:
    """Profile by class, index the label over all rows, split by key, fit, score."""
    profile = class_profile(applications, "creditability", PROFILE_MEANS)
    rows = model_rows(applications)
    model = classify.forest_fit(rows.where(F.col("side") == "train"), seed=schemas.SPLIT_SEED)
    return CreditRun(model, profile, classify.forest_score(model, rows))


def _run(spark: SparkSession, data_dir: str) -> CreditRun:
    return fit_credit_model(_applications(spark, data_dir))


def credit_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit-risk workflow from delivered lines to scored held-out applications."""
    return score_credit_risk(spark, _lines(spark, data_dir), fresh_dir(spark, "credit_risk"))


def score_credit_risk(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Every held-out application with its label, probability, prediction and the held-out
    AUC (one number, computed first and attached to every row).

    Writes ``applications``, ``quarantine`` and ``class_profile`` under ``out_dir`` and
    trains from the written applications.
    """
    applications, _ = ingest_credit_applications(spark, lines, out_dir)
    run = fit_credit_model(applications)
    write_table(run.profile, f"{out_dir}/class_profile")
    test = run.side("test")
    counts = curves.score_counts(test, [], "label", "probability1")
    auc = curves.area_under_roc(counts, []).first().auc
    return test.select(
        *KEY,
        "creditability",
        "label",
        F.col("probability1").alias("probability"),
        "prediction",
        F.lit(auc).cast("double").alias("auc"),
    )


def credit_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of each of the forest's trees."""
    return classify.forest_trees(spark, _run(spark, data_dir).model)


def credit_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out applications with summed per-tree votes, probabilities and the class."""
    return _run(spark, data_dir).side("test").select(
        *KEY, "label", "raw0", "raw1", "probability0", "probability1", "prediction"
    )


def credit_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split and leaf of the fitted forest, one row per node."""
    model = _run(spark, data_dir).model
    return classify.forest_nodes(spark, model, fresh_dir(spark, "credit_forest"))


# ---- choosing the forest's settings ----------------------------------------------------------

TUNING_TREES = [20, 40]
TUNING_DEPTHS = [3, 6]
FOLDS = 3
FITS_AT_ONCE = 4


def tune_forest(
    rows: DataFrame, trees: Sequence[int] = TUNING_TREES, depths: Sequence[int] = TUNING_DEPTHS, folds: int = FOLDS
) -> list[tuple[int, int, float | None, bool, float | None]]:
    """Compare forests by cross-validation on the training side of ``rows``, then judge the
    best on the test side, which no choice has seen.

    One (trees, depth, cv_auc, best, test_auc) per setting. ``cv_auc`` is the mean over folds
    that hold both classes; ties go to fewer trees, then to the smaller depth.
    """
    train = rows.where(F.col("side") == "train").withColumn("fold", F.col("bucket") % folds)
    with classify.persisted(train.select("label", "features", "fold")) as train:

        def judge(case: tuple[tuple[int, int], int]) -> DataFrame:
            (n, depth), fold = case
            model = classify.forest_fit(train.where(F.col("fold") != fold), trees=n, depth=depth, seed=schemas.SPLIT_SEED)
            scored = classify.forest_score(model, train.where(F.col("fold") == fold))
            return scored.select(
                F.lit(n).alias("trees"), F.lit(depth).alias("depth"), "fold", "label", F.col("probability1").alias("score")
            )

        # Fits wait for their own small jobs much of the time, so some run side by side.
        train.count()
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            cases = product(product(trees, depths), range(folds))
            judged = list(pool.map(inheritable_thread_target(train.sparkSession)(judge), cases))
        setting = ["trees", "depth"]
        areas = curves.area_under_roc(
            curves.score_counts(reduce(DataFrame.unionByName, judged), [*setting, "fold"]), [*setting, "fold"]
        )
        found = {(r.trees, r.depth): r.auc for r in areas.groupBy(*setting).agg(F.avg("auc").alias("auc")).collect()}
        best = min(product(trees, depths), key=lambda s: (-(found.get(s) or 0.0), s))
        model = classify.forest_fit(train, trees=best[0], depth=best[1], seed=schemas.SPLIT_SEED)
    test = classify.forest_score(model, rows.where(F.col("side") == "test"))
    counts = curves.score_counts(test.select("label", F.col("probability1").alias("score")), [])
    unseen = curves.area_under_roc(counts, []).first()
    return [
        (*s, found.get(s), s == best, unseen.auc if unseen and s == best else None) for s in product(trees, depths)
    ]


def credit_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of four forest settings, and the best one's AUC on unseen rows."""
    settings = tune_forest(model_rows(_applications(spark, data_dir)))
    return spark.createDataFrame(settings, "trees int, depth int, cv_auc double, best boolean, test_auc double")


# ---- which features the forest relies on -------------------------------------------------------


def feature_importance(run: CreditRun) -> DataFrame:
    """Held-out AUC before and after each feature's values are dealt out anew.

    The test rows are put in a random order, and each gets a value from the row after it. One
    such neighbour serves all features, as only one of them is exchanged at a time.
    """
    names = schemas.CREDIT_FEATURES
    test = run.side("test")
    drawn = F.xxhash64(F.lit(schemas.SPLIT_SEED), *KEY)
    rows = classify.materialise(
        ordered_index(test.select(*KEY, "label", vector_to_array("features").alias("own")), [], [drawn, *KEY], "at")
    )
    n = rows.count()
    after = rows.select(((F.col("at") + n - 1) % n).alias("at"), F.col("own").alias("other"))
    exchanged = F.transform("own", lambda x, i: F.when(i == F.col("feature"), F.get("other", i)).otherwise(x))
    shuffled = rows.join(after, "at").select("label", "own", "other", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))).alias("feature"))
    shuffled = shuffled.select("label", "feature", array_to_vector(exchanged).alias("features"))
    areas = curves.area_under_roc(
        curves.score_counts(classify.forest_score(run.model, shuffled), ["feature"], "label", "probability1"), ["feature"]
    )
    whole = curves.area_under_roc(curves.score_counts(test, [], "label", "probability1"), []).first()
    auc = F.lit(whole and whole.auc).cast("double")
    every = test.sparkSession.createDataFrame(list(enumerate(names)), "feature int, name string")
    return every.join(areas, "feature", "left").select(
        F.col("name").alias("feature"), auc.alias("auc"), F.col("auc").alias("shuffled_auc"), (auc - F.col("auc")).alias("auc_drop")
    )


def credit_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss of held-out AUC when one applicant feature is shuffled."""
    return feature_importance(_run(spark, data_dir))


# ---- the same results stated in SQL (DuckDB, tables as views under their names) -------------

# Every line split on commas and stripped; valid lines bound to the 21 fields, with the
# 14 one-based codes made zero-based.
_CREDIT_LINES = r"""
WITH f AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda x: trim(x, E' \t\r\n')) AS fs
  FROM credit_application_lines
),
tagged AS (
  SELECT *,
         CASE WHEN len(fs) >= 21
                   AND list_bool_and(list_transform(fs, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
              THEN 'valid' ELSE 'malformed' END AS status
  FROM f
),
apps AS (
  SELECT file_name, line_no,
         CAST(fs[1] AS DOUBLE) AS creditability, CAST(fs[2] AS DOUBLE) - 1 AS balance,
         CAST(fs[3] AS DOUBLE) AS duration, CAST(fs[4] AS DOUBLE) AS history, CAST(fs[5] AS DOUBLE) AS purpose,
         CAST(fs[6] AS DOUBLE) AS amount, CAST(fs[7] AS DOUBLE) - 1 AS savings,
         CAST(fs[8] AS DOUBLE) - 1 AS employment, CAST(fs[9] AS DOUBLE) AS instPercent,
         CAST(fs[10] AS DOUBLE) - 1 AS sexMarried, CAST(fs[11] AS DOUBLE) - 1 AS guarantors,
         CAST(fs[12] AS DOUBLE) - 1 AS residenceDuration, CAST(fs[13] AS DOUBLE) - 1 AS assets,
         CAST(fs[14] AS DOUBLE) AS age, CAST(fs[15] AS DOUBLE) - 1 AS concCredit,
         CAST(fs[16] AS DOUBLE) - 1 AS apartment, CAST(fs[17] AS DOUBLE) - 1 AS credits,
         CAST(fs[18] AS DOUBLE) - 1 AS occupation, CAST(fs[19] AS DOUBLE) - 1 AS dependents,
         CAST(fs[20] AS DOUBLE) - 1 AS hasPhone, CAST(fs[21] AS DOUBLE) - 1 AS "foreign"
  FROM tagged WHERE status = 'valid'
)
"""

CREDIT_APPLICATION_INGEST_SQL = _CREDIT_LINES + "SELECT * FROM apps"

CREDIT_FILE_QUALITY_SQL = _CREDIT_LINES + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'valid' AND EXISTS (
           SELECT 1 FROM tagged e WHERE e.file_name = t.file_name AND e.line = t.line AND e.line_no < t.line_no
       )) AS repeated
FROM tagged t GROUP BY file_name
"""

CREDIT_FEATURE_VECTORS_SQL = _CREDIT_LINES + """
SELECT file_name, line_no, creditability,
       [balance, duration, history, purpose, amount, savings, employment, instPercent, sexMarried, guarantors,
        residenceDuration, assets, age, concCredit, apartment, credits, occupation, dependents, hasPhone,
        "foreign"] AS features
FROM apps
"""

CREDIT_LABEL_INDEX_SQL = _CREDIT_LINES + """
SELECT creditability, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, CAST(creditability AS VARCHAR)) - 1)::DOUBLE AS label
FROM apps GROUP BY creditability
"""

CREDIT_KEYED_SPLIT_SQL = _CREDIT_LINES + """
SELECT file_name, line_no, b::INTEGER AS bucket, CASE WHEN b < 7000 THEN 'train' ELSE 'test' END AS side
FROM (SELECT file_name, line_no,
             CAST(('0x' || substr(md5('5043:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS UBIGINT) % 10000 AS b
      FROM apps)
"""

CREDIT_CLASS_PROFILE_SQL = _CREDIT_LINES + """
SELECT creditability, avg(balance) AS avgbalance, avg(amount) AS avgamt, avg(duration) AS avgdur
FROM apps GROUP BY creditability
"""

CREDIT_COLUMN_SUMMARY_SQL = _CREDIT_LINES + """
SELECT name AS "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (UNPIVOT apps ON COLUMNS(* EXCLUDE (file_name, line_no)) INTO NAME name VALUE v)
GROUP BY name
"""
