"""Writers for clean tables, quarantine tables and exported records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing whatever a previous run wrote at ``path``.

    With ``partition_by``, rows are first rebalanced on the partition columns: small
    partition values get one file each, and adaptive execution splits a value too large for
    one task over several tasks and files.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, json_col: str, path: str) -> None:
    """Write one JSON record per row (the text in ``json_col``) as JSON-lines files."""
    df.select(F.col(json_col).alias("value")).write.mode("overwrite").text(path)


def data_envelope(values: F.Column) -> F.Column:
    """The service's response record: a JSON object whose only key, ``data``, holds the
    value."""
    return F.to_json(F.struct(values.alias("data")))
