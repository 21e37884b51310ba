"""Reports over the film-rating event log.

Events are valid when they name a film and carry a half-star rating from 0.5 to 5.0;
rows identical in every column are one delivery repeated and count once. The log is
skewed (one film draws about a tenth of all events): every per-film or per-viewer report
is a single aggregation that combines map-side, and exact distinct counts are planned by
Spark as a two-level aggregation keyed first by (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.functions.time import hours_between, utc_date, utc_month
from scorelab.operators.as_of import totals_before
from scorelab.operators.classify import materialise
from scorelab.operators.split import keyed_split
from scorelab.session import fresh_dir, read_table
from scorelab.sources.catalog import distinct_films, with_genre_tokens
from scorelab.sources.rating_store import RatingStore
from scorelab.sources.ratings import clean_events, current_ratings, quarantined_events, valid_events
from scorelab.sources.sinks import write_table

TABLE = "film_ratings"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(_raw(spark, data_dir))


def ingest_ratings(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean ratings table partitioned by rated_date to ``out_dir/ratings`` and
    the invalid events with a reason to ``out_dir/quarantine``; return both as written. A
    rerun replaces both, so no event is ever stored twice."""
    write_table(clean_events(raw), f"{out_dir}/ratings", partition_by=["rated_date"])
    write_table(quarantined_events(raw), f"{out_dir}/quarantine")
    ratings = spark.read.parquet(f"{out_dir}/ratings").select(
        "viewer_id", "film_id", "rating", "rated_at", "ingested_at", "device", "rated_date"
    )
    return ratings, spark.read.parquet(f"{out_dir}/quarantine")


def film_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ratings table, written partitioned by rating date."""
    ratings, _ = ingest_ratings(spark, _raw(spark, data_dir), fresh_dir(spark, "ratings"))
    return ratings


def film_ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rating events with all their columns and the reason they were rejected."""
    return quarantined_events(_raw(spark, data_dir))


def film_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every (viewer, film) pair, merged into a stored table."""
    store = RatingStore(spark, fresh_dir(spark, "rating_store"), ["current_ratings"])
    store.merge(_raw(spark, data_dir), 0)
    return store.current_ratings()


def late_arrival_report(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per UTC ingestion day: valid events, those arriving more than ``late_hours`` after
    they were given, and the longest delay in hours."""
    e = _events(spark, data_dir).withColumn("_delay", hours_between(F.col("ingested_at"), F.col("rated_at")))
    return e.groupBy(utc_date(F.col("ingested_at")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_delay") > late_hours, 1)).alias("late"),
        F.max("_delay").alias("max_delay_hours"),
    )


# Films whose sketches of viewers, some 13 KB each, one task holds.
FILMS_PER_TASK = 4_000


def approx_viewers(events: DataFrame, films_per_task: int = FILMS_PER_TASK) -> DataFrame:
    """``approx_viewers`` per film. Each film's events meet in one task before they are counted, as
    otherwise every task would hold a sketch for nearly every film."""
    events = events.where(F.col("film_id").isNotNull()).select("film_id", "viewer_id")
    films = events.agg(F.approx_count_distinct("film_id")).first()[0]
    return events.repartition(films // films_per_task + 1, "film_id").groupBy("film_id").agg(
        F.approx_count_distinct("viewer_id", 0.01).cast("bigint").alias("approx_viewers")
    )


def distinct_viewers_per_film_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per film over all events naming a film (HyperLogLog++,
    relative standard error 1%)."""
    return approx_viewers(_raw(spark, data_dir))


def film_rating_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: exact event count and an approximate median rating (rank error 1e-4)."""
    return _events(spark, data_dir).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("rating", 0.5, 10000).alias("median_rating"),
    )


def daily_ratings_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC rating day and normalised device: events, distinct viewers, mean rating."""
    return _events(spark, data_dir).groupBy("rated_date", "device").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("viewer_id").alias("viewers"),
        F.avg("rating").alias("mean_rating"),
    )


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: events, distinct viewers, mean rating, first and last rating time."""
    return _events(spark, data_dir).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("viewer_id").alias("viewers"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def film_rating_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and UTC month of rating: events and their mean rating."""
    return monthly_ratings(_events(spark, data_dir))


def monthly_ratings(events: DataFrame) -> DataFrame:
    """``events`` and ``mean_rating`` per film and UTC month; months without events have no row."""
    return events.groupBy("film_id", utc_month(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("rating").alias("mean_rating")
    )


def viewer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: events, distinct films, mean rating, devices used and active period."""
    return _events(spark, data_dir).groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("film_id").alias("films"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("device").alias("devices"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary genre of the catalog: current rated pairs, films, viewers, mean rating."""
    current = current_ratings(valid_events(_raw(spark, data_dir)))
    genres = with_genre_tokens(distinct_films(read_table(spark, data_dir, "film_catalog"))).select(
        "film_id", "primary_genre"
    )
    joined = current.join(genres, "film_id", "inner")
    return joined.groupBy("primary_genre").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("film_id").alias("films"),
        F.countDistinct("viewer_id").alias("viewers"),
        F.avg("rating").alias("mean_rating"),
    )


def current_pairs_split(raw: DataFrame) -> DataFrame:
    """Current ratings with a reproducible 70/30 side from a hash of (viewer_id, film_id)."""
    current = current_ratings(valid_events(raw))
    return keyed_split(current, ["viewer_id", "film_id"], seed=schemas.SPLIT_SEED)


def ratings_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current (viewer, film) rating assigned to training or test by key."""
    return current_pairs_split(_raw(spark, data_dir)).select(
        "viewer_id", "film_id", "rating", "bucket", "side"
    )


# ---- what was known when a rating was given ---------------------------------------------------


def with_history(rows: DataFrame, events: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """``rows`` with ``<name>_ratings`` and ``<name>_mean`` of the ``events`` that share ``keys`` and
    had arrived before ``rated_at``."""
    told = events.select(*keys, "ingested_at", "rating", F.lit(1).cast("long").alias("one"))
    sums = {f"{name}_ratings": "one", f"{name}_sum": "rating"}
    rows = totals_before(rows, told, keys, "rated_at", "ingested_at", sums)
    return rows.withColumn(f"{name}_mean", F.try_divide(f"{name}_sum", f"{name}_ratings")).drop(f"{name}_sum")


def known_history(events: DataFrame, sides: dict[str, list[str]]) -> DataFrame:
    """Each of the valid ``events`` with the ratings that had arrived before it was given.

    ``sides`` maps a name to the columns that an earlier rating must share; each adds
    ``<name>_ratings``, their number, and ``<name>_mean``, null where there are none. Late events
    count from their arrival on, so a model trained on these columns sees nothing of the future.
    """
    rows = events.select("viewer_id", "film_id", "rated_at", "rating")
    for name, keys in sides.items():
        rows = with_history(rows, events, name, keys)
    return rows


def rating_known_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of the film's and the viewer's earlier ratings, as known at each rating."""
    return known_history(materialise(valid_events(_raw(spark, data_dir))), {"film": ["film_id"], "viewer": ["viewer_id"]})


def forecast_errors(events: DataFrame, weight: float = 5.0) -> DataFrame:
    """Per UTC year: ``events``, ``rmse`` of a forecast from what was known at each rating, and
    ``mean_rmse``, that of the mean of all ratings known.

    The forecast is that mean, plus how far the film's and the viewer's means lie from it, both
    drawn in as if ``weight`` further ratings had been average. Ratings given before any other
    had arrived have no forecast and don't count.
    """
    known = with_history(events.select("viewer_id", "film_id", "rated_at", "rating"), events, "all", [])
    known = known.where("all_ratings > 0").drop("all_ratings").withColumn("forecast", F.col("all_mean"))
    for side in ("film", "viewer"):
        n = F.col(f"{side}_ratings")
        drawn_in = F.coalesce((F.col(f"{side}_mean") - F.col("all_mean")) * n / (n + weight), F.lit(0.0))
        # What is settled goes, as each side sorts all rows anew.
        known = with_history(known, events, side, [f"{side}_id"]).withColumn("forecast", F.col("forecast") + drawn_in)
        known = known.drop(f"{side}_id", f"{side}_ratings", f"{side}_mean")
    error = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("rating"), F.lit(2))))
    return known.groupBy(F.year(utc_date(F.col("rated_at"))).alias("year")).agg(
        F.count(F.lit(1)).alias("events"), error(F.col("forecast")).alias("rmse"), error(F.col("all_mean")).alias("mean_rmse")
    )


def rating_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per year of a forecast from the film's and the viewer's known means: the mark that a
    trained recommender has to beat."""
    return forecast_errors(materialise(valid_events(_raw(spark, data_dir))))


# ---- the same results stated in SQL (DuckDB, tables as views under their names) -------------

# Distinct valid events: a film, and a half-star rating from 0.5 to 5.0.
_VALID_EVENTS = """
WITH valid AS (
  SELECT DISTINCT viewer_id, film_id, rating, rated_at, ingested_at, device FROM film_ratings
  WHERE film_id IS NOT NULL AND rating IS NOT NULL AND rating * 2 = round(rating * 2)
        AND rating >= 0.5 AND rating <= 5.0
),
events AS (
  SELECT viewer_id, film_id, rating, rated_at, ingested_at, lower(trim(device)) AS device,
         CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS rated_date
  FROM valid
),
current AS (
  SELECT viewer_id, film_id,
         arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
         max(rated_at) AS rated_at,
         arg_max(ingested_at, (rated_at, ingested_at, rating)) AS ingested_at,
         count(*) AS n_events
  FROM valid GROUP BY viewer_id, film_id
)
"""

RATINGS_INGEST_SQL = _VALID_EVENTS + "SELECT * FROM events"

RATINGS_UPSERT_SQL = _VALID_EVENTS + "SELECT * FROM current"

HOURLY_COUNTS_SQL = _VALID_EVENTS + """
SELECT film_id, to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS hour_start,
       count(*) AS events, sum(rating) AS rating_sum
FROM valid GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = _VALID_EVENTS + """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000) AS late,
       max(epoch_us(ingested_at) - epoch_us(rated_at)) / 3600000000.0 AS max_delay_hours
FROM events GROUP BY 1
"""

DAILY_BY_DEVICE_SQL = _VALID_EVENTS + """
SELECT rated_date, device, count(*) AS events, count(DISTINCT viewer_id) AS viewers, avg(rating) AS mean_rating
FROM events GROUP BY rated_date, device
"""

FILM_SUMMARY_SQL = _VALID_EVENTS + """
SELECT film_id, count(*) AS events, count(DISTINCT viewer_id) AS viewers, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM events GROUP BY film_id
"""

DRIFT_BY_MONTH_SQL = _VALID_EVENTS + """
SELECT film_id, CAST(date_trunc('month', CAST(rated_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS events, avg(rating) AS mean_rating
FROM events GROUP BY 1, 2
"""

VIEWER_SUMMARY_SQL = _VALID_EVENTS + """
SELECT viewer_id, count(*) AS events, count(DISTINCT film_id) AS films, avg(rating) AS mean_rating,
       count(DISTINCT device) AS devices, min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM events GROUP BY viewer_id
"""

GENRE_SUMMARY_SQL = _VALID_EVENTS + r""",
genres AS (
  SELECT film_id, string_split(regexp_replace(any_value(genres), '\|+$', ''), '|')[1] AS primary_genre
  FROM film_catalog GROUP BY film_id
)
SELECT g.primary_genre, count(*) AS pairs, count(DISTINCT c.film_id) AS films,
       count(DISTINCT c.viewer_id) AS viewers, avg(c.rating) AS mean_rating
FROM current c JOIN genres g USING (film_id) GROUP BY g.primary_genre
"""

KEYED_SPLIT_SQL = _VALID_EVENTS + """
SELECT viewer_id, film_id, rating, b::INTEGER AS bucket, CASE WHEN b < 7000 THEN 'train' ELSE 'test' END AS side
FROM (SELECT *, CAST(('0x' || substr(md5('5043:' || CAST(viewer_id AS VARCHAR) || ':' || CAST(film_id AS VARCHAR)), 1, 8))
                     AS UBIGINT) % 10000 AS b FROM current)
"""

ACTIVE_PERIODS_SQL = _VALID_EVENTS + """,
placed AS (
  SELECT viewer_id, rated_at,
         CASE WHEN epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) <= 90 * 86400000000 THEN 0 ELSE 1 END AS begins
  FROM valid WINDOW w AS (PARTITION BY viewer_id ORDER BY rated_at)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY viewer_id ORDER BY rated_at) AS period FROM placed)
SELECT viewer_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS events
FROM numbered GROUP BY viewer_id, period
"""

KNOWN_HISTORY_SQL = _VALID_EVENTS + """,
numbered AS (SELECT *, row_number() OVER () AS id FROM events),
film AS (
  SELECT a.id, count(*) AS n, avg(b.rating) AS mean FROM numbered a
  JOIN numbered b ON a.film_id = b.film_id AND b.ingested_at < a.rated_at GROUP BY a.id
),
viewer AS (
  SELECT a.id, count(*) AS n, avg(b.rating) AS mean FROM numbered a
  JOIN numbered b ON a.viewer_id = b.viewer_id AND b.ingested_at < a.rated_at GROUP BY a.id
)
SELECT viewer_id, film_id, rated_at, rating, coalesce(f.n, 0) AS film_ratings, f.mean AS film_mean,
       coalesce(v.n, 0) AS viewer_ratings, v.mean AS viewer_mean
FROM numbered LEFT JOIN film f USING (id) LEFT JOIN viewer v USING (id)
"""
