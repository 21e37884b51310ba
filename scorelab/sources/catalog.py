"""The film catalog export: binding, null tokens, blank rules and zero-filled numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.functions.text import first_token, second_token


# Column types that each declared type can take without loss.
ACCEPTED_TYPES = {
    "string": {"string"},
    "int": {"tinyint", "smallint", "int"},
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "double": {"tinyint", "smallint", "int", "float", "double"},
}


def conform_columns(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Fail, naming the columns, when declared (name, type) columns are missing or have a
    type that the declared one cannot take; otherwise pass ``df`` through unchanged. Only the
    schema is read."""
    present = dict(df.dtypes)
    missing = [c for c, _ in declared if c not in present]
    if missing:
        raise ValueError(f"film catalog is missing declared column(s): {', '.join(missing)}")
    wrong = [f"{c} is {present[c]}, not {t}" for c, t in declared if present[c] not in ACCEPTED_TYPES[t]]
    if wrong:
        raise ValueError(f"film catalog has column(s) of an incompatible type: {'; '.join(wrong)}")
    return df


def clean_string(col: F.Column, null_token: str = schemas.FILM_NULL_TOKEN) -> F.Column:
    """Leading blanks removed (trailing blanks and no-break spaces kept); then an empty
    string or the null token becomes null."""
    s = F.ltrim(col)
    return F.when((s == F.lit("")) | (s == F.lit(null_token)), F.lit(None).cast("string")).otherwise(s)


def zero_fill(col: F.Column, dtype: str) -> F.Column:
    """Null (and NaN for doubles) become 0 of the column's type."""
    if dtype == "double":
        return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0))
    return F.coalesce(col, F.lit(0).cast(dtype))


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Catalog records with the string and numeric rules applied, repeated records kept.
    Columns: film_id and the 28 catalog columns in declared order."""
    conform_columns(raw, [("film_id", "bigint"), *schemas.FILM_COLUMNS])
    cols = [F.col("film_id")]
    for c, t in schemas.FILM_COLUMNS:
        if t == "string":
            cols.append(clean_string(F.col(c)).alias(c))
        else:
            cols.append(zero_fill(F.col(c).cast(t), t).alias(c))
    return raw.select(*cols)


def with_genre_tokens(df: DataFrame, genres: str = "genres") -> DataFrame:
    """Add primary_genre and secondary_genre from the pipe-separated genre list."""
    return df.withColumn("primary_genre", first_token(F.col(genres))).withColumn(
        "secondary_genre", second_token(F.col(genres))
    )


def distinct_films(raw: DataFrame) -> DataFrame:
    """One record per film_id (records exported twice are identical)."""
    return raw.dropDuplicates(["film_id"])


def catalog_films(raw: DataFrame) -> DataFrame:
    """The clean catalog keyed by film: one row per film_id, rules applied, genre tokens
    added."""
    return with_genre_tokens(clean_catalog(distinct_films(raw)))


# ---- CSV exports ----------------------------------------------------------------------------

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "true",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": schemas.FILM_NULL_TOKEN,
}


def scan_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV with a header and inferred types; leading blanks of unquoted values are
    removed, trailing blanks kept, and an empty field or the text ``false`` reads as null."""
    return spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(path)


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null and NaN in every numeric column; string nulls stay."""
    return df.na.fill(value)


def catalog_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog as the service receives it, a CSV export with a header: read with type
    inference and the reader's null and blank rules, numeric nulls zero-filled, and the
    columns the film workflow reads cast to their declared types."""
    # Filled after the casts: a column without any value is inferred as text.
    return fill_numeric_nulls(
        scan_csv_inferred(spark, path).select(
            F.col("film_id").cast("bigint"),
            F.col("movie_title").cast("string"),
            F.col("color").cast("string"),
            F.col("genres").cast("string"),
            F.col("gross").cast("bigint"),
            F.col("title_year").cast("int"),
            F.col("imdb_score").cast("double"),
        )
    )
