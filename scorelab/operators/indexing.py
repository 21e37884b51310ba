"""Frequency indexing of category values, kept as DataFrames.

A value's index is its position when the values are ordered by descending count, ties by
ascending text (code-point order), starting at 0: the most frequent value is 0.0. Values
are compared as text, so numbers index by their decimal text (``10.0`` sorts before
``2.0``). Vocabularies stay distributed: positions come from ``ordered_index`` and rows
meet their index through a join, so no vocabulary is ever gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.operators.ordering import ordered_index


def vocabulary(df: DataFrame, col: str, count_col: str = "rows", index_col: str = "label") -> DataFrame:
    """One row per distinct non-null value of ``col``: its count and its frequency index."""
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .withColumn("_text", F.col(col).cast("string"))
    )
    ranked = ordered_index(
        counts, [], [F.col(count_col).desc(), F.col("_text").asc()], out_col=index_col
    )
    return ranked.select(col, count_col, index_col)


def index_label(df: DataFrame, col: str, index_col: str = "label") -> DataFrame:
    """Attach the frequency index of a label with few values, without a join. Order and ties
    are those of :func:`vocabulary`; rows with a null label are dropped."""
    indexer = StringIndexer(
        inputCol=col, outputCol=index_col, handleInvalid="skip", stringOrderType="frequencyDesc"
    )
    return indexer.fit(df).transform(df)


def attach_indexes(df: DataFrame, vocabularies: DataFrame, stages: Sequence[str], suffix: str = "_indexed") -> DataFrame:
    """Rows of ``df`` non-null in all ``stages``, with ``<column><suffix>`` for each stage,
    looked up in ``vocabularies`` (column, value, idx).

    Each lookup is a join on the value's text. Spark broadcasts a vocabulary that it measures
    as small, and splits the partitions of frequent values of a larger one.
    """
    for c in stages:
        words = vocabularies.where(F.col("column") == c).select(
            F.col("value").alias("_value"), F.col("idx").alias(c + suffix)
        )
        df = df.join(words, F.col(c).cast("string") == F.col("_value"), "inner").drop("_value")
    return df


def chained_vocabularies(
    df: DataFrame, stages: Sequence[str], count_col: str = "count", index_col: str = "idx"
) -> DataFrame:
    """Vocabularies of a chain of indexers in which every stage drops rows null in its
    column before the next stage counts.

    Column k's vocabulary counts only rows non-null in columns 1..k. All stages are counted
    in one pass: each row emits a (column, value) pair per stage it survives, then a single
    aggregation and a single distributed ranking per column give every vocabulary.
    Returns (column, value, count, idx); values are the columns' text.
    """
    pairs = []
    alive = F.lit(True)
    for c in stages:
        alive = alive & F.col(c).isNotNull()
        pairs.append(
            F.when(alive, F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
        )
    emitted = df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("_p"))
    counts = emitted.groupBy(F.col("_p.column").alias("column"), F.col("_p.value").alias("value")).agg(
        F.count(F.lit(1)).alias(count_col)
    )
    return ordered_index(
        counts, ["column"], [F.col(count_col).desc(), F.col("value").asc()], out_col=index_col
    ).select("column", "value", count_col, index_col)
