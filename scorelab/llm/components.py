"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import by_shuffle, staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links``
    (columns a and b, any order, repeats allowed).

    Alternates two steps until nothing changes. First every node's larger neighbours are
    linked to its smallest neighbour, then every node and its smaller neighbours are. Links
    never leave the cluster, and a node with very many links is only ever aggregated or
    joined, not gathered. An empty table gives an empty one.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.where("b > a")
            .join(by_shuffle(least), "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        )
        # Nodes without a larger neighbour keep their links through the smaller ones' view.
        large = staged(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(by_shuffle(least), "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.a", "l.b")
            .where("a <> b")
        )
        links = staged(small.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
