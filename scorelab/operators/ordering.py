"""Running totals and positions in a global order, without a single-task window.

A window ordered over a whole group runs in one task, and a large or skewed group (one
model owning half of a score log, or the one vocabulary of all titles) would then sit on
one executor. Instead:

1. range-partition the rows by (group, order): Spark samples the keys, so a hot group is
   split over several contiguous partitions;
2. inside each (partition, group) block, take a windowed running sum (blocks are bounded
   by the partition size);
3. from the small table of block totals, compute each block's offset: the sum of the
   totals of the earlier partitions of its group;
4. add the offset back with a join on (partition, group); that table has at most
   partitions x groups-per-partition rows, so adaptive execution broadcasts it.

The block numbers are written once with a reliable checkpoint before the two branches
(running sums, block totals) read them: range boundaries come from sampling, and a
recomputation after a lost executor or without exchange reuse could sample differently,
so both branches must see the same stored block of every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelab.session import work_root

_PART = "_range_part"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[
        c for c in right.columns if c not in keys
    ])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, "inner")
    return out.drop(*[f"_r_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the inclusive running sum of ``v`` within
    its group, in the order given by ``order`` (sort expressions), and ``total_ + v``,
    the sum over the whole group. ``group_cols`` may be empty (one group).

    ``order`` must be a total order within each group (aggregate ties first), otherwise
    tied rows get an arbitrary split of the sum.
    """
    return _running(df, group_cols, order, values, prefix, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b)


def running_largest(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str = "top_",
) -> DataFrame:
    """Like :func:`running_totals` with the largest value so far in place of the sum. Nulls are
    passed over; structs compare by their fields in order."""
    return _running(df, group_cols, order, values, prefix, F.max, F.greatest)


def _running(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str,
    fold: Callable[[str], Column],
    add: Callable[[Column, Column], Column],
) -> DataFrame:
    """Folds of all rows so far: ``add`` joins the fold of earlier blocks to that of the own."""
    group_cols = list(group_cols)
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    work_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*sort_exprs)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    block = Window.partitionBy(_PART, *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        "*", *[fold(v).over(block).alias(f"_local_{v}") for v in values]
    )
    totals = ranged.groupBy(_PART, *group_cols).agg(
        *[fold(v).alias(f"_total_{v}") for v in values]
    )
    # The block-totals table has one row per (block, group): at most partitions x groups
    # rows, so windows over it are cheap even when there is a single group.
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        _PART,
        *group_cols,
        *[fold(f"_total_{v}").over(earlier).alias(f"_offset_{v}") for v in values],
        *[fold(f"_total_{v}").over(whole).alias(f"_grand_{v}") for v in values],
    )
    joined = _null_safe_join(local, offsets, [_PART, *group_cols])
    return joined.select(
        *df.columns,
        *[add(F.col(f"_offset_{v}"), F.col(f"_local_{v}")).alias(prefix + v) for v in values],
        *[F.col(f"_grand_{v}").alias(f"total_{v}") for v in values],
    )


def ordered_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out_col: str = "idx",
) -> DataFrame:
    """Add ``out_col``: the 0-based position (as a double) of each row within its group in
    the given total order. Distributed; no group is gathered into one task."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, group_cols, order, ["_one"], prefix="_pos")
    return ranked.withColumn(out_col, (F.col("_pos_one") - 1).cast("double")).drop(
        "_one", "_pos_one", "total__one"
    )
