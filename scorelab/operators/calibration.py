"""Calibration: the non-decreasing function of a score that fits its labels best.

The fitted values follow from a picture: plot running positives against running rows, in score
order. The slopes of the curve's greatest convex minorant, its lower hull, are the values. A
point that lies above a line between two others is never a corner of the hull. So blocks of
neighbouring scores first drop such points among themselves, in parallel; what is left of all
blocks is hulled again in blocks of blocks, until one pass over the few corners of a group
remains. A group with most rows is thus spread over tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelab.operators.classify import materialise
from scorelab.operators.ordering import running_totals

#: Points that one task hulls at once.
BLOCK_POINTS = 50_000


def lower_hull(x: Sequence[int], y: Sequence[int]) -> list[int]:
    """Positions of the lower hull's corners; ``x`` rises strictly. Whole numbers are compared
    exactly, and points on a straight line between corners are left out."""
    hull: list[int] = []
    for k in range(len(x)):
        while len(hull) > 1:
            i, j = hull[-2], hull[-1]
            if (y[j] - y[i]) * (x[k] - x[j]) < (y[k] - y[j]) * (x[j] - x[i]):
                break
            hull.pop()
        hull.append(k)
    return hull


def _corners(points: DataFrame, group_cols: Sequence[str], rows_per_block: int) -> DataFrame:
    """The points that are corners of their own block's hull."""
    block = F.floor(F.col("place") / rows_per_block)
    kind = points.schema

    def hull(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("x")
        return frame.iloc[lower_hull(frame["x"].tolist(), frame["y"].tolist())]

    return points.withColumn("_block", block).groupBy(*group_cols, "_block").applyInPandas(
        lambda frame: hull(frame)[kind.names], kind
    )


def monotone_fit(counts: DataFrame, group_cols: Sequence[str], block_points: int = BLOCK_POINTS) -> DataFrame:
    """``counts`` (``threshold`` with its positives ``p`` and negatives ``n``, one row per group
    and score) as steps: per group ``step`` (from 1), ``low`` and ``high``, the step's first and
    last score, and ``value``, the least-squares non-decreasing fit there.

    Groups are told apart by ``group_cols``; an empty table gives no steps.
    """
    group_cols = list(group_cols)
    rows = counts.where("p + n > 0").select(*group_cols, "threshold", "p", (F.col("p") + F.col("n")).alias("w"))
    ranked = running_totals(
        rows.withColumn("one", F.lit(1).cast("long")), group_cols, [F.col("threshold").asc()], ["p", "w", "one"]
    )
    placed = materialise(
        ranked.select(
            *group_cols,
            "threshold",
            F.col("cum_w").cast("long").alias("x"),
            F.col("cum_p").cast("long").alias("y"),
            F.col("cum_one").cast("long").alias("place"),
        )
    )
    # The origin belongs to the curve; it stands before the first score.
    origin = placed.where("place = 1").select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), *[F.lit(0).cast("long").alias(c) for c in ("x", "y", "place")]
    )
    points = placed.unionByName(origin)
    widest = placed.agg(F.max("place")).first()[0] or 0
    size = block_points
    while True:
        points = materialise(_corners(points, group_cols, size))
        if size > widest:
            break
        # Positions stay, so blocks of blocks cover whole earlier ones. Hulls are short: the
        # corners of n points with whole coordinates number about the cube root of n squared.
        size *= 64
    # Between two corners every score has the same value: the slope.
    order = Window.partitionBy(*group_cols).orderBy("x")
    steps = points.select(
        *group_cols,
        F.lag("place").over(order).alias("before"),
        ((F.col("y") - F.lag("y").over(order)) / (F.col("x") - F.lag("x").over(order))).alias("value"),
        F.col("threshold").alias("high"),
    ).where("before is not null")
    first = placed.select(*group_cols, (F.col("place") - 1).alias("before"), F.col("threshold").alias("low"))
    steps = steps.join(first, [*group_cols, "before"])
    order = Window.partitionBy(*group_cols).orderBy("low")
    return steps.select(*group_cols, F.row_number().over(order).cast("long").alias("step"), "low", "high", "value")


def calibrated_values(scores: DataFrame, steps: DataFrame, group_cols: Sequence[str], score: str = "score") -> DataFrame:
    """Each group's distinct scores with ``calibrated``, the fitted function there.

    It is flat on a step and runs straight from one to the next; below the first and above the
    last it keeps their values. Null where the group has no steps. The number of steps begun
    at a score is a running total, so no group has to fit in one task.
    """
    group_cols = list(group_cols)
    begun = steps.select(*group_cols, F.col("low").alias(score), F.lit(1).cast("long").alias("begun"))
    asked = scores.select(*group_cols, score).distinct().join(begun, [*group_cols, score], "left").na.fill(0, ["begun"])
    placed = running_totals(asked, group_cols, [F.col(score).asc()], ["begun"])
    placed = placed.withColumn("step", F.greatest("cum_begun", F.lit(1)).cast("long"))
    order = Window.partitionBy(*group_cols).orderBy("step")
    steps = steps.withColumn("next_low", F.lead("low").over(order)).withColumn("next_value", F.lead("value").over(order))
    share = (F.col(score) - F.col("high")) / (F.col("next_low") - F.col("high"))
    between = F.col("value") + share * (F.col("next_value") - F.col("value"))
    value = F.when((F.col(score) > F.col("high")) & F.col("next_low").isNotNull(), between).otherwise(F.col("value"))
    return placed.join(steps, [*group_cols, "step"], "left").select(*group_cols, score, value.alias("calibrated"))
