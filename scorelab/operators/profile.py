"""Column profiles: per-class means and descriptive statistics.

Both are single aggregations that combine map-side, so one pass over the data whatever
its size; the wide one-row result of ``describe_columns`` is turned into rows with
``inline`` rather than by collecting it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_profile(
    df: DataFrame,
    label: str,
    means: Mapping[str, str],
    count_col: str | None = None,
) -> DataFrame:
    """Per value of ``label``: the mean of each column, named by ``means`` (output name ->
    input column); with ``count_col``, also the row count."""
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [F.avg(src).alias(out) for out, src in means.items()]
    return df.groupBy(label).agg(*aggs)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n (non-null values), mean, sample standard deviation (null below
    two values), min and max, all as doubles."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))
