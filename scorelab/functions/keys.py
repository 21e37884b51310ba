"""Reproducible key-based splitting.

A row's side depends only on the text of its key, never on partitioning or row order:
the first 8 hexadecimal digits of MD5('<seed>:' + key parts joined by ':') are read as an
unsigned 32-bit integer and taken modulo ``buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_bucket(parts: Sequence[Column], seed: int = 5043, buckets: int = 10000) -> Column:
    """Bucket in [0, buckets) from the MD5 of ``'<seed>:' || part1 || ':' || part2 ...``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def keyed_side(bucket: Column, train_share: float = 0.7, buckets: int = 10000) -> Column:
    """'train' when the bucket falls below ``train_share`` of the buckets, else 'test'."""
    cut = int(round(train_share * buckets))
    return F.when(bucket < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
