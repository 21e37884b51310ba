"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ArrowUDFType, arrow_udf
from pyspark.sql.types import StructType

from scorelab.session import fresh_dir


#: Rows are written in groups of this size. A task holds one group in memory, when it writes as
#: well as when it reads.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared work root and read it back.

    Cuts the lineage: work before this point is not repeated when an executor is lost, and
    the table's true size is known to the planner.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that sorts and merges shuffled rows, however small it looks.

    Numbers take a fraction of the space in a Parquet file that they take in memory. A table
    chosen for broadcast by its file's size can thus fill the driver and every executor.
    """
    return df.hint("merge")


def with_computed(
    df: DataFrame,
    added: str,
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` (default: all) of ``df`` plus those that Python computes.

    ``added`` declares the new columns. ``start`` runs once in each task and returns the
    function that makes them for a batch. The kept columns pass through as Arrow data, so
    their types and values stay exact.
    """
    kept = list(df.columns if keep is None else keep)
    names = kept + list(StructType.fromDDL(added).names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(columns + compute(batch), names)

    kinds = dict(df.dtypes)
    return df.mapInArrow(run, ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), added]))


def python_column(start: Callable[[], Callable[..., pa.Array]], kind: str, *inputs: str | Column) -> Column:
    """A column that Python computes from ``inputs``. Unlike :func:`with_computed`, only they
    are sent to Python, and only the result comes back.

    ``start`` runs once in each task and returns the function of the inputs' Arrow arrays.
    """

    def run(batches: Iterator) -> Iterator[pa.Array]:
        compute = start()
        for columns in batches:
            yield compute(*columns) if isinstance(columns, tuple) else compute(columns)

    return arrow_udf(run, kind, ArrowUDFType.SCALAR_ITER)(*inputs)


def values(batch: pa.RecordBatch, column: str) -> Iterator:
    """A column's values as Python objects, made one at a time."""
    return (x.as_py() for x in batch.column(batch.schema.get_field_index(column)))
