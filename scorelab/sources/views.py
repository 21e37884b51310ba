"""SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` under ``name`` (replacing any earlier registration, so a workflow
    can run again in the same session) and run ``query`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
