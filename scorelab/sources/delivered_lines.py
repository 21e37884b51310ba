"""Headerless comma-separated lines delivered as files, parsed by position.

Input is a table of raw lines ``(file_name, line_no, line)``. Each line is split on commas
(no quoting), every field is stripped, and fields are bound to a declared positional
layout. Numbers are validated before any cast, so a bad value never raises inside a job:
it sends its line to quarantine with a reason instead.

Every line gets a ``status``: ``valid``, ``sentinel`` (cell samples whose bare-nuclei field
is ``?``, dropped from every output) or ``malformed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab import schemas
from scorelab.functions.text import is_decimal_number, strip_fields

LINE_KEY = ["file_name", "line_no"]


def _first_bad_field(fields: Column, first_numeric: int) -> Column:
    """Index of the first field at or after ``first_numeric`` that is not a decimal number."""
    flagged = F.transform(
        fields, lambda f, i: F.when((i >= first_numeric) & ~is_decimal_number(f), i)
    )
    return F.array_min(F.filter(flagged, lambda i: i.isNotNull()))


def classify_lines(
    lines: DataFrame,
    names: Sequence[str],
    first_numeric: int,
    sentinel_field: int | None = None,
    sentinel: str = "?",
) -> DataFrame:
    """Tag every raw line with ``status`` and ``reason`` and bind its fields to ``names``.

    ``names[i]`` is the name of field ``i``. Fields from ``first_numeric`` on must be finite
    decimal numbers (extra trailing fields too, though they are not kept); bound numeric
    fields are doubles, null unless the line is valid. Fields before ``first_numeric`` are
    kept as stripped text.
    """
    width = len(names)
    fields = F.col("_fields")
    n = F.size(fields)
    bad = F.col("_bad")
    is_sentinel = (
        F.get(fields, sentinel_field) == F.lit(sentinel)
        if sentinel_field is not None
        else F.lit(False)
    )
    status = (
        F.when(is_sentinel, F.lit("sentinel"))
        .when((n >= width) & bad.isNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
    reason = (
        F.when(is_sentinel, F.lit(None).cast("string"))
        .when(
            n < width,
            F.format_string(f"expected at least {width} fields, found %d", n),
        )
        .when(
            bad.isNotNull(),
            F.format_string("field %d is not a number: '%s'", bad, F.get(fields, bad)),
        )
    )
    valid = status == F.lit("valid")
    bound = []
    for i, name in enumerate(names):
        raw = F.get(fields, i)
        if i >= first_numeric:
            bound.append(F.when(valid, raw.try_cast("double")).alias(name))
        else:
            bound.append(F.when(valid, raw).alias(name))
    return (
        lines.select(*LINE_KEY, "line", strip_fields(F.col("line")).alias("_fields"))
        .withColumn("_bad", _first_bad_field(fields, first_numeric))
        .select(*LINE_KEY, "line", status.alias("status"), reason.alias("reason"), *bound)
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Malformed lines with their raw text and the reason they were rejected."""
    return classified.where(F.col("status") == "malformed").select(
        *LINE_KEY, "line", "reason"
    )


# ---- cell samples ---------------------------------------------------------------------------


def classify_cell_lines(lines: DataFrame) -> DataFrame:
    """Cell-sample lines tagged valid / sentinel / malformed, fields bound by position."""
    return classify_lines(
        lines, schemas.CELL_FIELDS, first_numeric=1, sentinel_field=schemas.CELL_SENTINEL_FIELD
    )


def cell_samples(lines: DataFrame) -> DataFrame:
    """Typed cell samples: one row per valid line, sentinel rows dropped, repeats kept.

    ``clas`` is 1.0 for the malignant class code 4 and 0.0 for every other code.
    """
    c = classify_cell_lines(lines).where(F.col("status") == "valid")
    clas = F.when(F.col("class_code") == F.lit(schemas.CELL_POSITIVE_CODE), 1.0).otherwise(0.0)
    return c.select(*LINE_KEY, *schemas.CELL_FIELDS, clas.alias("clas"))


# ---- credit applications --------------------------------------------------------------------


def classify_credit_lines(lines: DataFrame) -> DataFrame:
    """Credit-application lines tagged valid / malformed, all 21 fields numeric."""
    return classify_lines(lines, schemas.CREDIT_FIELDS, first_numeric=0)


def rebase_codes(df: DataFrame, cols: Sequence[str], offset: float = 1.0) -> DataFrame:
    """Subtract ``offset`` from each of ``cols`` (1-based codes made 0-based)."""
    return df.withColumns({c: F.col(c) - F.lit(offset) for c in cols})


def credit_applications(lines: DataFrame) -> DataFrame:
    """Typed credit applications: one row per valid line, the 14 one-based codes rebased."""
    c = classify_credit_lines(lines).where(F.col("status") == "valid")
    return rebase_codes(c.select(*LINE_KEY, *schemas.CREDIT_FIELDS), schemas.CREDIT_ONE_BASED)


# ---- delivery quality -----------------------------------------------------------------------


def file_quality(classified: DataFrame, repeated: bool = False) -> DataFrame:
    """Per delivered file: lines, sentinel, malformed and valid counts.

    With ``repeated``, also counts valid lines whose raw text equals an earlier line of the
    same file (all but the first occurrence of each text).
    """
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "sentinel", 1)).alias("sentinel"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
    )
    if not repeated:
        return counts
    # Group by (file, text) first: the shuffle key is the text, so a large file spreads
    # over many tasks; the per-file sum then combines map-side.
    dup = (
        classified.where(F.col("status") == "valid")
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("file_name")
        .agg(F.sum(F.col("copies") - 1).alias("repeated"))
    )
    return counts.join(dup, "file_name", "left").withColumn(
        "repeated", F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint")
    )
