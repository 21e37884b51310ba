"""Train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.functions.keys import keyed_bucket, keyed_side


def keyed_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = 5043,
    train_share: float = 0.7,
    buckets: int = 10000,
) -> DataFrame:
    """Add ``bucket`` and ``side`` from a hash of the row key: reproducible, independent
    of partitioning and row order, and computed row by row (no shuffle)."""
    bucket = keyed_bucket([F.col(k) for k in key_cols], seed=seed, buckets=buckets)
    return df.withColumn("bucket", bucket).withColumn(
        "side", keyed_side(F.col("bucket"), train_share, buckets)
    )


def random_split(df: DataFrame, train_share: float = 0.7, seed: int = 5043) -> DataFrame:
    """Add ``side``: an unstratified seeded Bernoulli draw per row, as a weighted random
    split does. Each row gets exactly one side in a single projection; membership depends
    on partitioning, sizes do not."""
    return df.withColumn(
        "side",
        F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")),
    )
