"""Joins in time: what was known just before each row's moment.

Rows that ask and rows that tell are laid in one order by key and time, and running folds carry
what was told to those who ask. A key with much of the log is cut into slices of time or ranges
of rows, so a busy film or subject is spread over many tasks, and no row meets more than its own
answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelab.operators.classify import materialise
from scorelab.operators.ordering import running_largest

_AT, _TOLD, _SLICE = "_at", "_told", "_slice"
# Rows of the busiest key in one slice of time, on average.
SLICE_ROWS = 250_000


def _timeline(rows: DataFrame, told: DataFrame, keys: Sequence[str], at: str, since: str, values: Sequence[str]) -> DataFrame:
    """``rows`` and the ``values`` of ``told`` under each other, with their times."""
    asking = rows.withColumn(_AT, F.col(at)).withColumn(_TOLD, F.lit(False))
    telling = told.where(F.col(since).isNotNull()).select(*keys, F.col(since).alias(_AT), *values, F.lit(True).alias(_TOLD))
    return asking.unionByName(telling, allowMissingColumns=True)


def _in_time() -> list[Column]:
    # At equal times those who ask come first: only what was told earlier counts.
    return [F.col(_AT).asc_nulls_first(), F.col(_TOLD).asc()]


def _seconds() -> Column:
    return F.col(_AT).cast("timestamp").cast("double")


def _slice_seconds(line: DataFrame, keys: Sequence[str], slice_rows: int) -> float:
    """How long slices must be for the busiest key to have ``slice_rows`` in one; 0 where no key
    needs more than one slice. Outlying times make slices of their own."""
    busiest = line.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    if busiest <= slice_rows:
        return 0.0
    low, high = line.agg(F.percentile_approx(_seconds(), [0.05, 0.95])).first()[0] or (0.0, 0.0)
    return (high - low) / 0.9 * slice_rows / busiest


def totals_before(
    rows: DataFrame, told: DataFrame, keys: Sequence[str], at: str, since: str, values: dict[str, str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """``rows`` with sums over the rows of ``told`` with the same keys and a ``since`` earlier
    than ``at``. ``values`` maps each new column to the numeric column of ``told`` it sums.

    0 where there are none, also for a null ``at``. Null keys count as equal. All rows are shuffled
    once, by key and slice of time; each slice begins with the totals of those before it.
    """
    told = told.select(*keys, since, *[F.col(column).alias(name) for name, column in values.items()])
    line = materialise(_timeline(rows, told, keys, at, since, list(values)).na.fill(0, list(values)))
    blocks, seconds = list(keys), _slice_seconds(line, keys, slice_rows)
    if seconds:
        blocks.append(_SLICE)
        line = line.withColumn(_SLICE, F.floor(_seconds() / seconds))
        earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        carried = line.groupBy(*blocks).agg(*[F.sum(name).alias(name) for name in values]).select(
            *blocks, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in values], F.lit(True).alias(_TOLD)
        )
        # Without a time, and so first in their slices.
        line = line.unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*blocks).orderBy(*_in_time()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = line.select(*rows.columns, _TOLD, *[F.sum(name).over(so_far).alias(name) for name in values])
    return placed.where(~F.col(_TOLD)).drop(_TOLD)


def latest_before(
    rows: DataFrame, told: DataFrame, keys: Sequence[str], at: str, since: str, name: str = "latest"
) -> DataFrame:
    """``rows`` with ``name``, a struct of the row of ``told`` that has the same keys and the
    latest ``since`` earlier than ``at``; null where there is none, also for a null ``at``.

    The struct has ``since`` and then the other columns of ``told``; of rows with one time, the
    largest by these counts. Null keys count as equal.
    """
    rest = [c for c in told.columns if c not in (*keys, since)]
    told = told.select(*keys, since, F.struct(since, *rest).alias(name))
    placed = running_largest(_timeline(rows, told, keys, at, since, [name]), keys, _in_time(), [name])
    return placed.where(~F.col(_TOLD)).select(*rows.columns, F.col(f"top_{name}").alias(name))
