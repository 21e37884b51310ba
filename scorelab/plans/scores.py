"""Monitoring of model scores: exact ROC, AUC and F-measure curves, thresholds, drift.

Every function reads the score log from ``data_dir``. Rows sharing a score_id are one
delivery repeated, model names are compared trimmed and lower-cased, and curves use only
rows with both a label and a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.functions.time import utc_month
from scorelab.operators import curves
from scorelab.operators.as_of import latest_before
from scorelab.operators.calibration import calibrated_values, monotone_fit
from scorelab.operators.classify import materialise
from scorelab.operators.ordering import running_totals
from scorelab.session import fresh_dir, read_table
from scorelab.sources.score_log import clean_scores, labelled_scores, write_scores

GROUP = ["model"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(read_table(spark, data_dir, "score_log"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.score_counts(_labelled(spark, data_dir), GROUP)


def score_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the score log and write it partitioned by scoring date; returns the written
    table."""
    out = fresh_dir(spark, "score_log")
    write_scores(clean_scores(read_table(spark, data_dir, "score_log")), out)
    return spark.read.parquet(out).select(
        "score_id", "model", "subject_id", "scored_at", "scored_date", "label", "score"
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of each model: one point per distinct score plus (0, 0)."""
    return curves.roc_curve(_counts(spark, data_dir), GROUP)


def score_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each model over all its labelled scores."""
    return curves.area_under_roc(_counts(spark, data_dir), GROUP)


def score_f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model at every distinct score."""
    fm = curves.f_measure_by_threshold(_counts(spark, data_dir), GROUP)
    return fm.select("model", "threshold", "tp", "fp", "precision", "recall", "f1")


def score_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the highest threshold with the maximal F1."""
    fm = curves.f_measure_by_threshold(_counts(spark, data_dir), GROUP)
    return curves.best_threshold(fm, GROUP)


def score_confusion_at_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of each model at its own F1-maximising threshold."""
    fm = curves.f_measure_by_threshold(_counts(spark, data_dir), GROUP)
    best = curves.best_threshold(fm, GROUP).select(
        F.col("model").alias("_best_model"), "best_threshold"
    )
    at_best = fm.join(
        best,
        (F.col("model") == F.col("_best_model")) & (F.col("threshold") == F.col("best_threshold")),
        "inner",
    )
    return at_best.select(
        "model",
        "best_threshold",
        "tp",
        "fp",
        (F.col("neg_total") - F.col("fp")).alias("tn"),
        (F.col("pos_total") - F.col("tp")).alias("fn"),
    )


def score_threshold_decisions(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Every logged score decided again at ``threshold`` (at or above is 1.0)."""
    clean = clean_scores(read_table(spark, data_dir, "score_log"))
    return clean.select(
        "score_id", "model", "score", "label", curves.decide("score", threshold).alias("decision")
    )


def score_binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model from a curve reduced to about a thousand bins."""
    return curves.binned_area_under_roc(_counts(spark, data_dir), GROUP)


QUANTILE_LEVELS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each model's scores (relative rank error about 1e-4)."""
    clean = clean_scores(read_table(spark, data_dir, "score_log")).where(
        F.col("score").isNotNull()
    )
    qs = clean.groupBy("model").agg(
        F.percentile_approx("score", QUANTILE_LEVELS, 10000).alias("_values")
    )
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    return qs.select(
        "model", F.inline(F.arrays_zip(levels.alias("q"), F.col("_values").alias("score_q")))
    )


def score_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per model and UTC calendar month of scoring."""
    rows = _labelled(spark, data_dir).withColumn("month", utc_month(F.col("scored_at")))
    return curves.area_under_roc(curves.score_counts(rows, ["model", "month"]), ["model", "month"])


def subject_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest score of every subject under every model, and how often it was scored."""
    clean = clean_scores(read_table(spark, data_dir, "score_log")).where(
        F.col("score").isNotNull()
    )
    latest = F.max(F.struct("scored_at", "score_id", "score"))
    return clean.groupBy("model", "subject_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("times_scored")
    ).select(
        "model",
        "subject_id",
        F.col("_latest.score_id").alias("score_id"),
        F.col("_latest.scored_at").alias("scored_at"),
        F.col("_latest.score").alias("score"),
        "times_scored",
    )


def calibration_by_bin(labelled: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and score bin: rows, mean score and observed positive rate.

    Bins divide each model's own rows by score. Equal scores share the bin of their first
    row, so ties can leave a bin empty. Positions come from running totals over distinct
    scores, so a model with most of the log is spread over tasks.
    """
    counts = curves.score_counts(labelled, GROUP).withColumn("rows", F.col("p") + F.col("n"))
    placed = running_totals(counts, GROUP, [F.col("threshold").asc()], ["rows"])
    below = F.col("cum_rows") - F.col("rows")
    decile = (1 + F.floor(bins * below / F.col("total_rows"))).cast("int")
    return placed.groupBy("model", decile.alias("decile")).agg(
        F.sum("rows").alias("rows"),
        (F.sum(F.col("threshold") * F.col("rows")) / F.sum("rows")).alias("mean_score"),
        (F.sum("p") / F.sum("rows")).alias("positive_rate"),
    )


def score_calibration_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed positive rate per model and score decile."""
    return calibration_by_bin(_labelled(spark, data_dir))


def distribution_shift(scores: DataFrame) -> DataFrame:
    """Per model and later month, how far its scores lie from those of the model's first year.

    ``scores`` has model, scored_at and a known score. The first UTC calendar year of a model
    is its baseline. ``shift`` is the largest difference between the shares of both sides at or
    below any score. Between two scores of a month only the baseline's share grows, so the
    largest difference lies at a score of the month or just before it.
    """
    month = utc_month(F.col("scored_at"))
    counts = scores.groupBy("model", month.alias("month"), "score").agg(F.count(F.lit(1)).alias("n"))
    first = counts.groupBy("model").agg(F.year(F.min("month")).alias("_first_year"))
    counts = counts.join(first, "model").withColumn("_base", F.year("month") == F.col("_first_year"))
    # One row for the baseline at each score, and one for each later month.
    at_score = counts.groupBy("model", "score", F.when(~F.col("_base"), F.col("month")).alias("month")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("_base"), F.col("n")).otherwise(0)).alias("base")
    )
    same = Window.partitionBy("model", "score")
    at_score = at_score.withColumn("_base_here", F.sum("base").over(same))
    # Nulls sort first: the baseline's row precedes the months' rows of its score.
    order = [F.col("score").asc(), F.col("month").asc_nulls_first()]
    later = running_totals(at_score, GROUP, order, ["base"]).where(F.col("month").isNotNull())
    placed = running_totals(
        later.withColumnRenamed("total_base", "baseline_rows"), ["model", "month"], [F.col("score").asc()], ["n"]
    )
    base_share = F.col("cum_base") / F.col("baseline_rows")
    base_before = (F.col("cum_base") - F.col("_base_here")) / F.col("baseline_rows")
    share = F.col("cum_n") / F.col("total_n")
    before = (F.col("cum_n") - F.col("n")) / F.col("total_n")
    return placed.groupBy("model", "month").agg(
        F.first("baseline_rows").cast("bigint").alias("baseline_rows"),
        F.first("total_n").cast("bigint").alias("rows"),
        F.max(F.greatest(F.abs(share - base_share), F.abs(before - base_before))).alias("shift"),
    )


def score_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's scores have moved from the model's first year."""
    known = read_table(spark, data_dir, "score_log").where(F.col("score").isNotNull())
    return distribution_shift(clean_scores(known).select("model", "scored_at", "score"))


def calibrated_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged score with the probability that its model's labels so far give it."""
    known = read_table(spark, data_dir, "score_log").where(F.col("score").isNotNull())
    scores = clean_scores(known).select("score_id", "model", "subject_id", "score", "label")
    steps = materialise(monotone_fit(curves.score_counts(scores, GROUP), GROUP))
    values = materialise(calibrated_values(scores, steps, GROUP))
    return scores.join(values, ["model", "score"]).select("score_id", "model", "subject_id", "score", "calibrated")


def compare_models(labelled: DataFrame) -> DataFrame:
    """Difference in AUC of every two models with a 95% interval.

    ``labelled`` has model, subject_id, label and score. Subjects, not rows, are taken as
    independent: what all rows of a subject add to both models' areas is summed before it is
    squared, so scoring the same people often doesn't make a difference look surer.
    """
    tc = materialise(curves.threshold_counts(curves.score_counts(labelled, GROUP), GROUP))
    areas = materialise(curves.auc_from_threshold_counts(tc, GROUP).where("auc is not null"))
    # The share of the other label's rows that a positive, or a negative, at a score beats.
    p, n = F.col("positives"), F.col("negatives")
    at_score = tc.join(areas, GROUP).select(
        "model",
        F.col("threshold").alias("score"),
        (((n - F.col("fp") + F.col("n") / 2) / n - F.col("auc")) / p).alias("of_positive"),
        (((F.col("tp") - F.col("p") / 2) / p - F.col("auc")) / n).alias("of_negative"),
    )
    influence = F.when(F.col("label") == 1.0, F.col("of_positive")).otherwise(F.col("of_negative"))
    subjects = materialise(
        labelled.join(at_score, ["model", "score"]).groupBy("subject_id", "model").agg(F.sum(influence).alias("i"))
    )
    alone = subjects.groupBy("model").agg(F.sum(F.col("i") * F.col("i")).alias("squares"))
    models = areas.join(alone, "model").select("model", "auc", "squares")
    a, b = (subjects.select("subject_id", F.col("model").alias(f"model_{x}"), F.col("i").alias(f"i_{x}")) for x in "ab")
    both = (
        a.join(b, "subject_id")
        .where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.sum(F.pow(F.col("i_a") - F.col("i_b"), 2)).alias("apart"),
            F.sum(F.col("i_a") * F.col("i_a") + F.col("i_b") * F.col("i_b")).alias("shared"),
        )
    )
    a, b = (models.select(*[F.col(c).alias(f"{c}_{x}") for c in models.columns]) for x in "ab")
    pairs = a.join(b, F.col("model_a") < F.col("model_b")).join(both, ["model_a", "model_b"], "left").na.fill(0.0)
    # Subjects scored by one of the two models only add their own squares.
    single = F.greatest(F.col("squares_a") + F.col("squares_b") - F.col("shared"), F.lit(0.0))
    compared = pairs.select(
        "model_a", "model_b", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("difference"),
        F.sqrt(F.col("apart") + single).alias("se"),
    )
    margin = 1.96 * F.col("se")
    return compared.withColumn("low", F.col("difference") - margin).withColumn("high", F.col("difference") + margin)


def model_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model ranks risks better than another, for every two models."""
    return compare_models(_labelled(spark, data_dir))


def changes_between_scorings(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """How a subject's score moves from one scoring to the next, per earlier and later model.

    ``scores`` has score_id, model, subject_id, scored_at and a known score. A score is compared
    with the subject's latest earlier one, whichever model gave it; of several at one time, that
    with the largest score_id. ``decisions_changed`` counts those that cross ``threshold``.
    """
    told = scores.select("subject_id", "scored_at", "score_id", "model", "score")
    pairs = latest_before(scores, told, ["subject_id"], "scored_at", "scored_at", "before").where("before is not null")
    change = F.col("score") - F.col("before.score")
    days = (F.unix_micros("scored_at") - F.unix_micros("before.scored_at")) / 86_400_000_000
    crossed = curves.decide("score", threshold) != curves.decide("before.score", threshold)
    return pairs.groupBy(F.col("before.model").alias("earlier_model"), "model").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(days).alias("mean_days"),
        F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.count_if(crossed).alias("decisions_changed"),
    )


def score_changes_between_scorings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How scores move when a subject is scored again, by the same model or by another."""
    known = read_table(spark, data_dir, "score_log").where(F.col("score").isNotNull())
    return changes_between_scorings(clean_scores(known).select("score_id", "model", "subject_id", "scored_at", "score"))


# ---- the same results stated in SQL (DuckDB, tables as views under their names) -------------

# One row per score_id with the normalised model name; the shared start of every query.
_CLEAN_SCORES = """
WITH clean AS (
  SELECT score_id, lower(trim(any_value(model_name))) AS model, any_value(subject_id) AS subject_id,
         any_value(scored_at) AS scored_at, any_value(label) AS label, any_value(score) AS score
  FROM score_log GROUP BY score_id
),
labelled AS (SELECT * FROM clean WHERE label IS NOT NULL AND score IS NOT NULL),
totals AS (
  SELECT model, count(*) FILTER (WHERE label = 1.0) AS P, count(*) FILTER (WHERE label = 0.0) AS N
  FROM labelled GROUP BY model
),
points AS (
  SELECT d.model, d.s AS threshold,
         (SELECT count(*) FROM labelled l WHERE l.model = d.model AND l.score >= d.s AND l.label = 1.0) AS tp,
         (SELECT count(*) FROM labelled l WHERE l.model = d.model AND l.score >= d.s AND l.label = 0.0) AS fp
  FROM (SELECT DISTINCT model, score AS s FROM labelled) d
)
"""

# Both shares at every score of the model.
DISTRIBUTION_SHIFT_SQL = """
WITH clean AS (
  SELECT lower(trim(any_value(model_name))) AS model, any_value(score) AS score,
         CAST(date_trunc('month', CAST(any_value(scored_at) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
  FROM score_log WHERE score IS NOT NULL GROUP BY score_id
),
tagged AS (SELECT *, year(month) = min(year(month)) OVER (PARTITION BY model) AS base FROM clean),
base AS (SELECT model, list(score) AS bs FROM tagged WHERE base GROUP BY model),
months AS (SELECT model, month, list(score) AS ms FROM tagged WHERE NOT base GROUP BY ALL),
points AS (SELECT DISTINCT model, score FROM tagged)
SELECT m.model, m.month, len(any_value(bs)) AS baseline_rows, len(any_value(ms)) AS rows,
       max(abs(len(list_filter(ms, lambda x: x <= p.score)) / len(ms)
               - len(list_filter(bs, lambda x: x <= p.score)) / len(bs))) AS shift
FROM months m JOIN base USING (model) JOIN points p USING (model) GROUP BY m.model, m.month
"""

ROC_CURVE_SQL = _CLEAN_SCORES + """
SELECT p.model, p.threshold, p.fp / nullif(t.N, 0)::DOUBLE AS fpr, p.tp / nullif(t.P, 0)::DOUBLE AS tpr
FROM points p JOIN totals t USING (model)
UNION ALL
SELECT model, NULL::DOUBLE, 0.0 / nullif(N, 0), 0.0 / nullif(P, 0) FROM totals
"""

# AUC as the Mann-Whitney statistic: pairs (positive, negative) won, ties counting half.
AUC_BY_MODEL_SQL = _CLEAN_SCORES + """
SELECT t.model, t.P::BIGINT AS positives, t.N::BIGINT AS negatives,
       (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
        FROM labelled a JOIN labelled b ON a.model = b.model
        WHERE a.model = t.model AND a.label = 1.0 AND b.label = 0.0) / nullif(t.P * t.N, 0)::DOUBLE AS auc
FROM totals t
"""

F_MEASURE_BY_THRESHOLD_SQL = _CLEAN_SCORES + """
SELECT p.model, p.threshold, p.tp::BIGINT AS tp, p.fp::BIGINT AS fp,
       p.tp / nullif(p.tp + p.fp, 0)::DOUBLE AS precision,
       p.tp / nullif(t.P, 0)::DOUBLE AS recall,
       2.0 * p.tp / nullif(p.tp + p.fp + t.P, 0) AS f1
FROM points p JOIN totals t USING (model)
"""

_F1 = F_MEASURE_BY_THRESHOLD_SQL.replace(_CLEAN_SCORES, "")

BEST_THRESHOLD_SQL = _CLEAN_SCORES + f"""
, fm AS ({_F1})
SELECT model, max(threshold) FILTER (WHERE f1 = best) AS best_threshold, max(best) AS best_f1
FROM (SELECT *, max(f1) OVER (PARTITION BY model) AS best FROM fm) GROUP BY model
"""

CONFUSION_AT_BEST_THRESHOLD_SQL = _CLEAN_SCORES + f"""
, fm AS ({_F1}),
best AS (
  SELECT model, max(threshold) FILTER (WHERE f1 = top) AS best_threshold
  FROM (SELECT *, max(f1) OVER (PARTITION BY model) AS top FROM fm) GROUP BY model
)
SELECT b.model, b.best_threshold,
       count(*) FILTER (WHERE l.score >= b.best_threshold AND l.label = 1.0) AS tp,
       count(*) FILTER (WHERE l.score >= b.best_threshold AND l.label = 0.0) AS fp,
       count(*) FILTER (WHERE l.score < b.best_threshold AND l.label = 0.0) AS tn,
       count(*) FILTER (WHERE l.score < b.best_threshold AND l.label = 1.0) AS fn
FROM best b JOIN labelled l USING (model) GROUP BY b.model, b.best_threshold
"""

THRESHOLD_DECISIONS_SQL = _CLEAN_SCORES + """
SELECT score_id, model, score, label,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS decision
FROM clean
"""

AUC_BY_MONTH_SQL = _CLEAN_SCORES + """
, m AS (SELECT *, CAST(date_trunc('month', CAST(scored_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month FROM labelled)
SELECT a.model, a.month,
       count(*) FILTER (WHERE a.label = 1.0)::BIGINT AS positives,
       count(*) FILTER (WHERE a.label = 0.0)::BIGINT AS negatives,
       (SELECT sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0.0 END)
        FROM m x JOIN m y ON x.model = y.model AND x.month = y.month
        WHERE x.model = a.model AND x.month = a.month AND x.label = 1.0 AND y.label = 0.0)
       / nullif(count(*) FILTER (WHERE a.label = 1.0) * count(*) FILTER (WHERE a.label = 0.0), 0)::DOUBLE AS auc
FROM m a GROUP BY a.model, a.month
"""

SUBJECT_LATEST_SCORE_SQL = _CLEAN_SCORES + """
SELECT model, subject_id,
       arg_max(score_id, (scored_at, score_id)) AS score_id,
       max(scored_at) AS scored_at,
       arg_max(score, (scored_at, score_id)) AS score,
       count(*) AS times_scored
FROM clean WHERE score IS NOT NULL GROUP BY model, subject_id
"""

SCORE_LOG_INGEST_SQL = _CLEAN_SCORES + """
SELECT score_id, model, subject_id, scored_at, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS scored_date,
       label, score
FROM clean
"""

DAILY_AUC_SQL = _CLEAN_SCORES + """
, d AS (SELECT *, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS scored_date FROM labelled)
SELECT a.model, a.scored_date,
       count(*) FILTER (WHERE a.label = 1.0)::BIGINT AS positives,
       count(*) FILTER (WHERE a.label = 0.0)::BIGINT AS negatives,
       (SELECT sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0.0 END)
        FROM d x JOIN d y ON x.model = y.model AND x.scored_date = y.scored_date
        WHERE x.model = a.model AND x.scored_date = a.scored_date AND x.label = 1.0 AND y.label = 0.0)
       / nullif(count(*) FILTER (WHERE a.label = 1.0) * count(*) FILTER (WHERE a.label = 0.0), 0)::DOUBLE AS auc
FROM d a GROUP BY a.model, a.scored_date
"""

CALIBRATION_BY_BIN_SQL = _CLEAN_SCORES + """
, placed AS (
  SELECT model, score, label,
         1 + (10 * (rank() OVER (PARTITION BY model ORDER BY score) - 1)) // count(*) OVER (PARTITION BY model) AS decile
  FROM labelled
)
SELECT model, decile::INT AS decile, count(*) AS rows, avg(score) AS mean_score, avg(label) AS positive_rate
FROM placed GROUP BY model, decile
"""

# Every row against its model's rows with the other label; subjects' influences squared.
AUC_COMPARISON_SQL = _CLEAN_SCORES + """,
valued AS (
  SELECT a.model, a.subject_id, a.label, avg(CASE WHEN a.score = b.score THEN 0.5 WHEN (a.score > b.score) = (a.label = 1.0) THEN 1.0 ELSE 0.0 END) AS v
  FROM labelled a JOIN labelled b ON a.model = b.model AND a.label = 1.0 - b.label GROUP BY a.score_id, a.model, a.subject_id, a.label
),
area AS (
  SELECT model, avg(v) FILTER (WHERE label = 1.0) AS auc, count(*) FILTER (WHERE label = 1.0) AS np, count(*) FILTER (WHERE label = 0.0) AS nn
  FROM valued GROUP BY model
),
influence AS (
  SELECT model, subject_id, sum((v - auc) / CASE WHEN label = 1.0 THEN np ELSE nn END) AS i
  FROM valued JOIN area USING (model) GROUP BY ALL
),
pairs AS (SELECT a.model AS model_a, b.model AS model_b, a.auc AS auc_a, b.auc AS auc_b FROM area a JOIN area b ON a.model < b.model),
errors AS (
  SELECT model_a, model_b, sqrt(sum(d * d)) AS se FROM (
    SELECT model_a, model_b, subject_id, sum(CASE WHEN model = model_a THEN i ELSE -i END) AS d
    FROM pairs JOIN influence ON model IN (model_a, model_b) GROUP BY ALL
  ) GROUP BY ALL
)
SELECT model_a, model_b, auc_a, auc_b, auc_a - auc_b AS difference, se,
       auc_a - auc_b - 1.96 * se AS low, auc_a - auc_b + 1.96 * se AS high
FROM pairs JOIN errors USING (model_a, model_b)
"""

CHANGES_BETWEEN_SCORINGS_SQL = _CLEAN_SCORES + """,
known AS (SELECT * FROM clean WHERE score IS NOT NULL),
pairs AS (
  SELECT a.score_id, any_value(a.model) AS model, any_value(a.score) AS score, any_value(a.scored_at) AS scored_at,
         arg_max({'model': b.model, 'score': b.score, 'at': b.scored_at}, (b.scored_at, b.score_id)) AS before
  FROM known a JOIN known b ON a.subject_id = b.subject_id AND b.scored_at < a.scored_at GROUP BY a.score_id
)
SELECT before.model AS earlier_model, model, count(*) AS pairs,
       avg((epoch_us(scored_at) - epoch_us(before.at)) / 86400000000.0) AS mean_days,
       avg(score - before.score) AS mean_change, avg(abs(score - before.score)) AS mean_abs_change,
       count(*) FILTER (WHERE (score >= 0.5) <> (before.score >= 0.5)) AS decisions_changed
FROM pairs GROUP BY 1, 2
"""
