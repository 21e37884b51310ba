"""Nearest vectors by how they order a set of pivots.

Vectors of near directions see the pivots in a similar order. In each shard of the vectors, every vector is
posted in the files of its nearest pivots with the place each pivot has for it. A query reads
the files of its own nearest pivots, ranks the vectors found by the footrule distance between
the two orders, and compares itself with the best by inner product. As a long vector can have
the larger product without the nearer direction, the distance counts as the cosine that it
stands for, times the vector's length. The shards' answers are then merged.

Equal vectors of a shard are indexed once, so that many copies of one vector cannot crowd out
other candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
PREFIX = 96
SHARD_ROWS = 20_000
#: Of each shard's distinct vectors, the part compared exactly. In a full shard of unclustered
#: vectors, the hardest case, a fifth holds some 96% of the true neighbours, a tenth only 90%.
SHARE = 0.2
LEAST_SHARDS = 16
QUERY_ROWS = 4096
_FOUND = "query_id long, vec_id long, score double"


class PermutationIndex:
    """An index of ``vectors``; ``prefix`` nearest pivots represent each of them."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int = PREFIX) -> None:
        self.pivots, self.prefix, self.size = pivots, min(prefix, len(pivots)), len(vectors)
        self.length = np.linalg.norm(vectors, axis=1)
        self.directions = vectors / self.length[:, None]
        self.cosine: tuple[float, float] | None = None
        order = self.nearest_pivots(vectors)
        rows = np.repeat(np.arange(self.size), self.prefix)
        places = np.tile(np.arange(self.prefix, dtype=np.int32), self.size)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.rows, self.places = np.split(rows[by_pivot], ends), np.split(places[by_pivot], ends)

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def footrule(self, nearest: np.ndarray) -> np.ndarray:
        """Each vector's footrule distance to a query's order of pivots, less a constant; a
        pivot missing from a vector's own list stands behind its end."""
        distance = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(nearest.tolist()):
            gap = np.abs(self.places[pivot] - place) - (self.prefix - place)
            distance[self.rows[pivot]] += gap
        return distance

    def fit_cosine(self, tried: int = 40) -> tuple[float, float]:
        """The line from distance to cosine, two standard deviations above the mean, so that a
        long vector with some chance to be near is compared."""
        chosen = np.arange(0, self.size, max(1, self.size // tried))
        orders = self.nearest_pivots(self.directions[chosen])
        distance = np.concatenate([np.delete(self.footrule(o), i) for i, o in zip(chosen, orders)]).astype(float)
        cosine = np.concatenate([np.delete(self.directions @ self.directions[i], i) for i in chosen])
        spread = distance.var()
        slope = ((distance - distance.mean()) * cosine).mean() / spread if spread else 0.0
        level = cosine.mean() - slope * distance.mean()
        return slope, level + 2 * (cosine - level - slope * distance).std()

    def candidates(self, nearest: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors that may have the largest inner products with a query, by the
        footrule distance of its order of pivots to theirs."""
        if count >= self.size:
            return np.arange(self.size)
        self.cosine = self.cosine or self.fit_cosine()
        slope, level = self.cosine
        return np.argpartition(-self.length * (level + slope * self.footrule(nearest)), count)[:count]


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    lists = table[column].combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def search_shard(
    queries: pa.Table, vectors: pa.Table, pivots: np.ndarray, nearest: int, share: float
) -> pa.Table:
    """The ``nearest`` vectors of one shard for each query, by inner product, ties by id."""
    empty = pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], ["query_id", "vec_id", "score"])
    if not queries.num_rows or not vectors.num_rows:
        return empty
    vectors = vectors.sort_by("vec_id")
    ids, data = vectors["vec_id"].to_numpy(), _matrix(vectors, "embedding")
    distinct, of = np.unique(data, axis=0, return_inverse=True)
    # The smallest ids of each distinct vector; one more than asked for, as a query skips itself.
    by_vector = np.argsort(of.ravel(), kind="stable")
    starts = np.searchsorted(of.ravel()[by_vector], np.arange(len(distinct) + 1))
    asked_ids, asked = queries["vec_id"].to_numpy(), _matrix(queries, "embedding")
    index = order = None
    if len(pivots) and pivots.shape[1] == data.shape[1]:
        index = PermutationIndex(distinct, pivots)
        order = index.nearest_pivots(asked)
    count = max(int(share * len(distinct)), 8 * nearest)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for k, (query, vector) in enumerate(zip(asked_ids, asked)):
        near = index.candidates(order[k], count) if index else np.arange(len(distinct))
        scores = (distinct[near] * vector).sum(axis=1)
        if len(near) > nearest + 1:
            least = np.partition(scores, -nearest - 1)[-nearest - 1]
            near, scores = near[scores >= least], scores[scores >= least]
        members = [by_vector[starts[v] : min(starts[v + 1], starts[v] + nearest + 1)] for v in near]
        found = ids[np.concatenate(members)]
        scores = np.repeat(scores, [len(m) for m in members])
        other = found != query
        found, scores = found[other], scores[other]
        best = np.lexsort((found, -scores))[:nearest]
        out.append((np.full(len(best), query), found[best], scores[best]))
    return pa.table([np.concatenate(c) for c in zip(*out)], ["query_id", "vec_id", "score"])


def usable(embedding: str = "embedding") -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, nearest: int = 20, share: float = SHARE
) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that is a query, its ``nearest`` other
    rows by inner product: query_id, rank (from 1), vec_id and score.

    Every usable row is indexed; others take no part. ``share`` of each shard's distinct
    vectors are compared exactly: more of them find more of the true neighbours. Vectors only
    meet those of their own length. Rows with equal ids count as one vector's query.
    """
    rows = vectors.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    total, asked = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards = max(LEAST_SHARDS, -(-total // SHARD_ROWS))
    blocks = max(1, -(-asked // QUERY_ROWS))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).toPandas()
    width = sample["embedding"].map(len).mode().max() if len(sample) else 0
    same = [e for e in sample["embedding"] if len(e) == width]
    pivots = np.unique(np.array(same, np.float64).reshape(-1, int(width or 1)), axis=0)
    pivots = pivots[np.random.default_rng(7).permutation(len(pivots))[:PIVOTS]]
    # Only a pivot's direction counts: a long one would be near to everything.
    pivots = pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    length = F.size("embedding").alias("length")
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    held = rows.select("vec_id", "embedding", length, part(shards, 1).alias("shard"), spread(blocks).alias("block"))
    queries = rows.where(is_query).dropDuplicates(["vec_id"]).select(
        "vec_id", "embedding", length, spread(shards).alias("shard"), part(blocks, 2).alias("block")
    )
    cell = ["length", "shard", "block"]
    found = (
        queries.groupBy(*cell)
        .cogroup(held.groupBy(*cell))
        .applyInArrow(lambda q, v: search_shard(q, v, pivots, nearest, share), _FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
