"""The film-feature workflow and catalog reports over the film catalog export.

The workflow indexes eleven catalog columns in sequence (each stage drops rows null in
its column before the next counts), re-indexes the title index as a gap-free label over
the surviving rows and outputs label, score, takings and year per record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.functions.vectors import features_to_array
from scorelab.operators.classify import assemble, linear_fit, materialise
from scorelab.operators.indexing import attach_indexes, chained_vocabularies, vocabulary
from scorelab.operators.profile import describe_columns
from scorelab.operators.split import keyed_split
from scorelab.session import fresh_dir, read_table
from scorelab.sources.catalog import catalog_films, clean_catalog, distinct_films, with_genre_tokens
from scorelab.sources.sinks import data_envelope, write_json_lines, write_table

TABLE = "film_catalog"
TITLE_STAGE = schemas.FILM_INDEX_STAGES.index("movie_title")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def film_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog keyed by film_id, written and read back."""
    out = fresh_dir(spark, "film_catalog")
    films = catalog_films(_raw(spark, data_dir))
    write_table(films.repartition("film_id").sortWithinPartitions("film_id"), out)
    return spark.read.parquet(out)


def film_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and secondary genre of every film, from genres as stored."""
    films = with_genre_tokens(distinct_films(_raw(spark, data_dir)))
    return films.select("film_id", "genres", "primary_genre", "secondary_genre")


# ---- chained indexing -----------------------------------------------------------------------


def _non_null(cols: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def film_column_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven vocabularies of the chained indexing: value, count and index."""
    return chained_vocabularies(clean_catalog(_raw(spark, data_dir)), schemas.FILM_INDEX_STAGES)


def film_indexed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record surviving all eleven stages, with its index in each indexed column."""
    clean = clean_catalog(_raw(spark, data_dir)).select("film_id", *schemas.FILM_INDEX_STAGES)
    # Written once, so that eleven lookups neither count again nor guess the size.
    out = fresh_dir(spark, "film_vocabularies")
    vocabularies = chained_vocabularies(clean, schemas.FILM_INDEX_STAGES)
    write_table(vocabularies, out)
    indexed = attach_indexes(clean, spark.read.schema(vocabularies.schema).parquet(out), schemas.FILM_INDEX_STAGES)
    return indexed.select("film_id", *[f"{c}_indexed" for c in schemas.FILM_INDEX_STAGES])


def indexed_titles(clean: DataFrame) -> DataFrame:
    """Records surviving all eleven stages with ``title_idx``, the movie_title index.

    Only the title vocabulary reaches the output, so only it is counted (over records
    surviving the stages up to the title); the other stages act as null filters.
    """
    stages = schemas.FILM_INDEX_STAGES
    title_vocab = vocabulary(
        clean.where(_non_null(stages[: TITLE_STAGE + 1])), "movie_title", "count", "title_idx"
    )
    survivors = clean.where(_non_null(stages))
    return survivors.join(title_vocab.select("movie_title", "title_idx"), "movie_title", "inner")


def title_reindex(titled: DataFrame) -> DataFrame:
    """The gap-free label: title_idx re-indexed by frequency over the surviving rows, ties
    by the text of title_idx as a double."""
    return vocabulary(titled, "title_idx", count_col="rows", index_col="label")


def film_title_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """title_idx, its count among surviving rows and its gap-free label."""
    return title_reindex(indexed_titles(clean_catalog(_raw(spark, data_dir))))


def feature_rows(clean: DataFrame) -> DataFrame:
    """One row per surviving record: film_id, label, imdb_score, gross, title_year."""
    titled = indexed_titles(clean)
    labels = title_reindex(titled).select("title_idx", "label")
    return titled.join(labels, "title_idx", "inner").select(
        "film_id",
        "label",
        F.col("imdb_score").cast("double"),
        F.col("gross").cast("double"),
        F.col("title_year").cast("double"),
    )


def film_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film workflow's output rows: label, score, takings and year per record."""
    return feature_rows(clean_catalog(_raw(spark, data_dir)))


def result_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows as the service's JSON records ``{"data": [label, imdb_score,
    gross, title_year]}``, written as JSON-lines files. Returns (film_id, json)."""
    rows = feature_rows(clean_catalog(_raw(spark, data_dir)))
    # The four values go through an ML vector, as the model input does; vectors with
    # mostly zeros are stored sparse, and the conversion writes every value out.
    assembled = assemble(rows, ["label", "imdb_score", "gross", "title_year"], out="_features")
    records = assembled.select(
        "film_id", data_envelope(features_to_array(F.col("_features"))).alias("json")
    )
    out = fresh_dir(spark, "film_features_json")
    # Compute once into a table, then export the JSON lines from it.
    write_table(records, f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    write_json_lines(written, "json", f"{out}/json")
    return written


# ---- score prediction ------------------------------------------------------------------------

SCORE_PREDICTORS = [c for c in schemas.FILM_NUMERIC_COLUMNS if c != "imdb_score"]


def predict_scores(films: DataFrame) -> DataFrame:
    """Predict imdb_score of held-out films by least squares on the other numeric columns.

    ``films`` has one row per film_id without nulls in numeric columns; a hash of film_id puts
    70% of them on the training side. Returns film_id, imdb_score and predicted_score of the
    others, with the error over all of them (``rmse``) and that of always predicting the
    training mean (``baseline_rmse``) on every row. Without training films there is no
    function to predict with, so the result is empty.
    """
    rows = keyed_split(
        assemble(films.select("film_id", "imdb_score", *SCORE_PREDICTORS), SCORE_PREDICTORS),
        ["film_id"], seed=schemas.SPLIT_SEED, train_share=schemas.TRAIN_SHARE,
    ).select("film_id", "imdb_score", "features", "side")
    rows = materialise(rows)
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    mean = train.agg(F.avg("imdb_score")).first()[0]
    if mean is None:
        nothing = F.lit(None).cast("double")
        return test.limit(0).select(
            "film_id", "imdb_score", *[nothing.alias(c) for c in ("predicted_score", "rmse", "baseline_rmse")]
        )
    model = linear_fit(train, label="imdb_score")
    predicted = model.transform(test).select("film_id", "imdb_score", F.col("prediction").alias("predicted_score"))
    errors = predicted.agg(
        F.sqrt(F.avg((F.col("predicted_score") - F.col("imdb_score")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("imdb_score")) ** 2)).alias("baseline_rmse"),
    ).first()
    return predicted.withColumns({c: F.lit(errors[c]).cast("double") for c in ("rmse", "baseline_rmse")})


def film_score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted scores of held-out catalog films, with the error of the prediction."""
    return predict_scores(catalog_films(_raw(spark, data_dir)))


# ---- catalog reports ------------------------------------------------------------------------


def film_preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` catalog records' title and score: an unordered limit."""
    return _raw(spark, data_dir).select("movie_title", "imdb_score").limit(n)


def top_films_by_score(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest-scored films, ties by title then film_id, with their rank."""
    films = distinct_films(_raw(spark, data_dir)).select("film_id", "movie_title", "imdb_score")
    order = [F.col("imdb_score").desc(), F.col("movie_title").asc(), F.col("film_id").asc()]
    top = films.orderBy(*order).limit(n)
    # The window runs over the n kept rows only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "film_id",
        "movie_title",
        "imdb_score",
    )


def film_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, mean, sample standard deviation, min and max of each numeric catalog
    column, over one record per film and values as stored."""
    films = distinct_films(_raw(spark, data_dir))
    return describe_columns(films, schemas.FILM_NUMERIC_COLUMNS)


def film_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: films, mean score, mean takings and mean budget."""
    films = distinct_films(_raw(spark, data_dir)).where(F.col("title_year").isNotNull())
    return films.groupBy("title_year").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("imdb_score").alias("avg_score"),
        F.avg("gross").alias("avg_gross"),
        F.avg("budget").alias("avg_budget"),
    )


# Blanks and no-break spaces around a title.
_TITLE_EDGES = "^[ \\t\\u00a0]+|[ \\t\\u00a0]+$"


def duplicate_title_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles (trimmed of blanks and no-break spaces) held by two or more films."""
    films = distinct_films(_raw(spark, data_dir)).select(
        "film_id", F.regexp_replace("movie_title", _TITLE_EDGES, "").alias("title"), "title_year"
    )
    return (
        films.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.min("title_year").alias("first_year"),
            F.max("title_year").alias("last_year"),
        )
        .where(F.col("films") >= 2)
    )


# ---- what was known before a film's release ---------------------------------------------------

ACTORS = ["actor_1_name", "actor_2_name", "actor_3_name"]
# Films' sets of names that one task puts in order.
SETS_PER_TASK = 500_000


def track_record(films: DataFrame) -> DataFrame:
    """Per film, the number and mean score of the earlier films of its director, and of those
    that share an actor with it.

    Earlier films are counted per set of names and year, so a busy name is a few rows. With the
    actors x and y, the films of x and those of y count the films of both twice; so the sets of
    one and of three names are added and those of two taken away.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform(F.array(*ACTORS), lambda n: F.trim(n)), lambda n: n != "")))
    one = F.transform("cast", lambda n: F.array(n))
    two = F.flatten(F.transform("cast", lambda a: F.transform(F.filter("cast", lambda b: b > a), lambda b: F.array(a, b))))
    three = F.filter(F.array("cast"), lambda c: F.size(c) == 3)
    director = F.filter(F.array(F.array(F.trim("director_name"))), lambda n: n[0] != "")
    sets = films.where("title_year <> 0").withColumn("cast", names).select(
        "film_id", "title_year", "imdb_score",
        F.explode(F.array(
            F.struct(F.lit("director").alias("role"), director.alias("sets")),
            F.struct(F.lit("cast").alias("role"), F.concat(one, two, three).alias("sets")),
        )).alias("s"),
    ).select("film_id", "title_year", "imdb_score", "s.role", F.explode("s.sets").alias("names"))
    sets = materialise(sets)
    before = Window.partitionBy("role", "names").orderBy("title_year").rangeBetween(Window.unboundedPreceding, -1)
    years = sets.groupBy("role", "names", "title_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("imdb_score").alias("total")
    )
    years = years.select("role", "names", "title_year", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    sign = F.when(F.size("names") == 2, -1).otherwise(1)
    # By number of rows: names shrink so much in a shuffle that its bytes say little about memory.
    tasks, key = sets.count() // SETS_PER_TASK + 1, ["role", "names", "title_year"]
    found = sets.repartition(tasks, *key).join(years.where("n > 0").repartition(tasks, *key), key).groupBy("film_id").agg(*[
        F.sum(F.when(F.col("role") == role, sign * F.col(c))).alias(f"{role}_{c}") for role in ("director", "cast") for c in ("n", "total")
    ])
    return films.select("film_id").join(found, "film_id", "left").select("film_id", *[
        column
        for role in ("director", "cast")
        for column in (
            F.coalesce(F.col(f"{role}_n"), F.lit(0)).cast("long").alias(f"{role}_films"),
            F.try_divide(F.col(f"{role}_total"), F.col(f"{role}_n")).alias(f"{role}_score"),
        )
    ])


def film_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the earlier films of each film's director and cast scored."""
    return track_record(catalog_films(_raw(spark, data_dir)))


# ---- the same results stated in SQL (DuckDB, tables as views under their names) -------------

_DISTINCT_FILMS = """
WITH films AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id) AS _k FROM film_catalog) WHERE _k = 1)
"""

# Genre tokens: trailing separators removed, then a literal split on '|'.
GENRE_TOKENS_SQL = _DISTINCT_FILMS + r"""
SELECT film_id, genres,
       string_split(regexp_replace(genres, '\|+$', ''), '|')[1] AS primary_genre,
       CASE WHEN genres IS NULL THEN NULL
            ELSE coalesce(string_split(regexp_replace(genres, '\|+$', ''), '|')[2], 'None') END AS secondary_genre
FROM films
"""

# The catalog's string and numeric rules, applied to every record (repeats kept).
_CLEAN_RECORDS = """
clean AS (
  SELECT film_id,
         nullif(nullif(ltrim(color, ' '), ''), 'false') AS color,
         nullif(nullif(ltrim(director_name, ' '), ''), 'false') AS director_name,
         coalesce(num_critic_for_reviews, 0) AS num_critic_for_reviews,
         coalesce(duration, 0) AS duration,
         coalesce(director_facebook_likes, 0) AS director_facebook_likes,
         coalesce(actor_3_facebook_likes, 0) AS actor_3_facebook_likes,
         nullif(nullif(ltrim(actor_2_name, ' '), ''), 'false') AS actor_2_name,
         coalesce(actor_1_facebook_likes, 0) AS actor_1_facebook_likes,
         coalesce(gross, 0) AS gross,
         nullif(nullif(ltrim(genres, ' '), ''), 'false') AS genres,
         nullif(nullif(ltrim(actor_1_name, ' '), ''), 'false') AS actor_1_name,
         nullif(nullif(ltrim(movie_title, ' '), ''), 'false') AS movie_title,
         coalesce(num_voted_users, 0) AS num_voted_users,
         coalesce(cast_total_facebook_likes, 0) AS cast_total_facebook_likes,
         nullif(nullif(ltrim(actor_3_name, ' '), ''), 'false') AS actor_3_name,
         coalesce(facenumber_in_poster, 0) AS facenumber_in_poster,
         nullif(nullif(ltrim(plot_keywords, ' '), ''), 'false') AS plot_keywords,
         nullif(nullif(ltrim(movie_imdb_link, ' '), ''), 'false') AS movie_imdb_link,
         coalesce(num_user_for_reviews, 0) AS num_user_for_reviews,
         nullif(nullif(ltrim(language, ' '), ''), 'false') AS language,
         nullif(nullif(ltrim(country, ' '), ''), 'false') AS country,
         nullif(nullif(ltrim(content_rating, ' '), ''), 'false') AS content_rating,
         coalesce(budget, 0) AS budget,
         coalesce(title_year, 0) AS title_year,
         coalesce(actor_2_facebook_likes, 0) AS actor_2_facebook_likes,
         CASE WHEN imdb_score IS NULL OR isnan(imdb_score) THEN 0.0 ELSE imdb_score END AS imdb_score,
         CASE WHEN aspect_ratio IS NULL OR isnan(aspect_ratio) THEN 0.0 ELSE aspect_ratio END AS aspect_ratio,
         coalesce(movie_facebook_likes, 0) AS movie_facebook_likes
  FROM src
)
"""

CATALOG_INGEST_SQL = _DISTINCT_FILMS + ", src AS (SELECT * FROM films), " + _CLEAN_RECORDS + r"""
SELECT *,
       string_split(regexp_replace(genres, '\|+$', ''), '|')[1] AS primary_genre,
       CASE WHEN genres IS NULL THEN NULL
            ELSE coalesce(string_split(regexp_replace(genres, '\|+$', ''), '|')[2], 'None') END AS secondary_genre
FROM clean
"""

_STAGES = schemas.FILM_INDEX_STAGES


def _vocab_union() -> str:
    parts = []
    for k, c in enumerate(_STAGES):
        alive = " AND ".join(f"{s} IS NOT NULL" for s in _STAGES[: k + 1])
        parts.append(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM clean WHERE {alive}")
    return "\nUNION ALL\n".join(parts)


COLUMN_VOCABULARIES_SQL = "WITH src AS (SELECT * FROM film_catalog), " + _CLEAN_RECORDS + f"""
SELECT "column", value, count(*) AS count,
       (row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) - 1)::DOUBLE AS idx
FROM ({_vocab_union()}) GROUP BY "column", value
"""

_SURVIVORS = " AND ".join(f"{s} IS NOT NULL" for s in _STAGES)

# Each surviving record with the position of its value in every column's vocabulary.
INDEXED_ROWS_SQL = f"""
WITH vocabularies AS ({COLUMN_VOCABULARIES_SQL}), src AS (SELECT * FROM film_catalog), {_CLEAN_RECORDS}
SELECT c.film_id, {', '.join(f'v{k}.idx AS {s}_indexed' for k, s in enumerate(_STAGES))}
FROM clean c
{' '.join(f"""JOIN vocabularies v{k} ON v{k}."column" = '{s}' AND v{k}.value = CAST(c.{s} AS VARCHAR)""" for k, s in enumerate(_STAGES))}
WHERE {_SURVIVORS}
"""

_TITLE_ALIVE = " AND ".join(f"{s} IS NOT NULL" for s in _STAGES[: _STAGES.index("movie_title") + 1])

_TITLED = "WITH src AS (SELECT * FROM film_catalog), " + _CLEAN_RECORDS + f""",
title_vocab AS (
  SELECT movie_title, (row_number() OVER (ORDER BY count(*) DESC, movie_title) - 1)::DOUBLE AS title_idx
  FROM clean WHERE {_TITLE_ALIVE} GROUP BY movie_title
),
titled AS (SELECT c.*, v.title_idx FROM clean c JOIN title_vocab v USING (movie_title) WHERE {_SURVIVORS}),
reindex AS (
  SELECT title_idx, count(*) AS rows,
         (row_number() OVER (ORDER BY count(*) DESC, CAST(title_idx AS VARCHAR)) - 1)::DOUBLE AS label
  FROM titled GROUP BY title_idx
)
"""

TITLE_REINDEX_SQL = _TITLED + "SELECT title_idx, rows, label FROM reindex"

FEATURE_VECTORS_SQL = _TITLED + """
SELECT t.film_id, r.label, CAST(t.imdb_score AS DOUBLE) AS imdb_score, CAST(t.gross AS DOUBLE) AS gross,
       CAST(t.title_year AS DOUBLE) AS title_year
FROM titled t JOIN reindex r USING (title_idx)
"""

_NUMERIC = [
    "num_critic_for_reviews", "duration", "director_facebook_likes", "actor_3_facebook_likes",
    "actor_1_facebook_likes", "gross", "num_voted_users", "cast_total_facebook_likes",
    "facenumber_in_poster", "num_user_for_reviews", "budget", "title_year",
    "actor_2_facebook_likes", "imdb_score", "aspect_ratio", "movie_facebook_likes",
]

COLUMN_SUMMARY_SQL = _DISTINCT_FILMS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM films"
    for c in _NUMERIC
)

YEAR_PROFILE_SQL = _DISTINCT_FILMS + """
SELECT title_year, count(*) AS films, avg(imdb_score) AS avg_score, avg(gross) AS avg_gross, avg(budget) AS avg_budget
FROM films WHERE title_year IS NOT NULL GROUP BY title_year
"""

DUPLICATE_TITLES_SQL = _DISTINCT_FILMS + """
SELECT trim(movie_title, ' ' || chr(9) || chr(160)) AS title, count(*) AS films,
       min(title_year) AS first_year, max(title_year) AS last_year
FROM films GROUP BY 1 HAVING count(*) >= 2
"""

TOP_FILMS_BY_SCORE_SQL = _DISTINCT_FILMS + """
SELECT CAST(row_number() OVER (ORDER BY imdb_score DESC, movie_title, film_id) AS INTEGER) AS rank,
       film_id, movie_title, imdb_score
FROM films ORDER BY imdb_score DESC, movie_title, film_id LIMIT 20
"""

# Every film beside all earlier ones with its director or one of its actors.
TRACK_RECORD_SQL = """
WITH raw AS (SELECT DISTINCT ON (film_id) * FROM film_catalog),
named AS (
  SELECT film_id, coalesce(title_year, 0) AS y, coalesce(imdb_score, 0) AS s,
         nullif(nullif(trim(director_name, ' '), ''), 'false') AS d,
         list_filter(list_transform([actor_1_name, actor_2_name, actor_3_name], lambda n: nullif(trim(n, ' '), 'false')), lambda n: n <> '') AS c
  FROM raw
)
SELECT a.film_id,
       count(b.film_id) FILTER (WHERE a.d = b.d) AS director_films, avg(b.s) FILTER (WHERE a.d = b.d) AS director_score,
       count(b.film_id) FILTER (WHERE list_has_any(a.c, b.c)) AS cast_films, avg(b.s) FILTER (WHERE list_has_any(a.c, b.c)) AS cast_score
FROM named a LEFT JOIN named b ON b.y < a.y AND b.y <> 0 AND (a.d = b.d OR list_has_any(a.c, b.c))
GROUP BY a.film_id
"""
