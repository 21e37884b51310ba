"""Delivered text files as a table of numbered lines.

Spark cuts large files into splits that separate tasks read. A line's number in its file is
its position in its split plus the lines of the file's earlier splits, which a small table
of split totals gives. So numbers hold however files are cut or ordered.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.session import work_root

SPLIT = ["file_name", "_start"]


def read_delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``: ``file_name`` (the path below ``root``),
    ``line_no`` from 1, and ``line`` without its end. A line feed, a carriage return or both
    together end a line; empty lines and blanks stay.

    The lines are checkpointed once, so that totals and positions come from one reading.
    """
    below = urlparse(root).path.rstrip("/") + "/"
    # Spark gives the path percent-encoded, with plus signs as they are.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    work_root(spark)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.substring(path, F.locate(below, path) + F.lit(len(below)), F.length(path)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_at"),
            F.col("value").alias("line"),
        )
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy(*SPLIT)
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(splits, SPLIT).select("file_name", number.alias("line_no"), "line")
