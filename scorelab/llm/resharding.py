"""Move a table from its old shards to new ones while moving as few bytes as possible.

1. Every document belongs to a block of its old shard, chosen by a hash. Only the block
   sizes reach the driver: their number follows from the block size, not from the rows.
2. A minimum-cost flow from old shard sizes to new capacities says how many bytes go from
   each old shard to each new one. Staying costs nothing, a move costs its bytes.
3. Blocks are dealt out to fill those flows, largest first, and small blocks then even
   out what whole blocks left over.
4. Shards whose content changes are rewritten; the others are read where they are.

``plan_resharding(docs, "old_shard", 16).write(path)`` does all four.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

BLOCK_BYTES = 128 << 20
LEAST_BLOCKS = 8192
BUNDLES_PER_SHARD = 64


def minimum_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Bytes to send from old shard i to new shard j, by successive shortest paths.

    Shard i keeps its data for nothing when i names a new shard too; every other transfer
    costs one per byte. The capacities must hold all supplies together.
    """
    n, m = len(supplies), len(capacities)
    if sum(supplies) > sum(capacities):
        raise ValueError("the new shards cannot hold the old ones")
    source, sink = n + m, n + m + 1
    graph: list[list[list[int]]] = [[] for _ in range(n + m + 2)]

    def edge(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append([b, room, cost, len(graph[b])])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for i, size in enumerate(supplies):
        edge(source, i, size, 0)
        for j in range(m):
            edge(i, n + j, size, int(i != j))
    for j, room in enumerate(capacities):
        edge(n + j, sink, room, 0)
    potential = [0] * len(graph)
    left = sum(supplies)
    while left:
        distance = [float("inf")] * len(graph)
        distance[source] = 0
        came: dict[int, tuple[int, int]] = {}
        queue: list[tuple[float, int]] = [(0, source)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > distance[a]:
                continue
            for k, (b, room, cost, _) in enumerate(graph[a]):
                reach = d + cost + potential[a] - potential[b]
                if room and reach < distance[b]:
                    distance[b], came[b] = reach, (a, k)
                    heapq.heappush(queue, (reach, b))
        for a, d in enumerate(distance):
            if d < float("inf"):
                potential[a] += int(d)
        path, at = [], sink
        while at != source:
            a, k = came[at]
            path.append(graph[a][k])
            at = a
        amount = min(left, *(e[1] for e in path))
        for e in path:
            e[1] -= amount
            graph[e[0]][e[3]][1] += amount
        left -= amount
    flow = {}
    for i in range(n):
        for b, _, cost, back in graph[i]:
            if n <= b < n + m and cost >= 0 and (sent := graph[b][back][1]):
                flow[i, b - n] = sent
    return flow


def deal_blocks(
    blocks: Sequence[tuple[int, int, int]],
    flow: dict[tuple[int, int], int],
    capacities: Sequence[int],
) -> dict[tuple[int, int], int]:
    """The new shard of each block; ``blocks`` holds (old shard, block, bytes).

    The largest blocks go first, each to the destination of its old shard's flow with the
    most room left. Then blocks move from the fullest to the emptiest shard for as long as
    that brings the two closer together.
    """
    room, due = list(capacities), dict(flow)
    targets = defaultdict(list)
    for i, j in flow:
        targets[i].append(j)
    placed: dict[tuple[int, int], int] = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        open_to = [j for j in targets[old] if due[old, j] > 0 and room[j] > 0]
        if open_to:
            j = max(open_to, key=lambda j: (min(due[old, j], room[j]), j == old, -j))
            due[old, j] -= size
        else:
            j = max(range(len(room)), key=lambda j: (room[j], -j))
        room[j] -= size
        placed[old, block] = j
    inside = [[] for _ in room]
    for old, block, size in blocks:
        inside[placed[old, block]].append((size, old, block))
    for _ in range(64 * len(room)):
        full = min(range(len(room)), key=lambda j: room[j])
        empty = max(range(len(room)), key=lambda j: room[j])
        gap = room[empty] - room[full]
        fitting = [b for b in inside[full] if 0 < b[0] < gap]
        if not fitting:
            break
        best = min(fitting, key=lambda b: (abs(gap - 2 * b[0]), b))
        inside[full].remove(best)
        inside[empty].append(best)
        room[full] += best[0]
        room[empty] -= best[0]
        placed[best[1], best[2]] = empty
    return placed


@dataclass
class Resharding:
    """The planned layout: ``moves`` has a row per block with its new shard."""

    docs: DataFrame
    shards: int
    moves: DataFrame
    changed: list[int]
    moved_bytes: int

    def _placed(self) -> DataFrame:
        return self.docs.join(F.broadcast(self.moves), ["_old", "_block"])

    def write(self, path: str) -> DataFrame:
        """Rewrite the shards that gain or lose a block as ``path/shard=N`` and return the
        whole new layout, the documents with ``shard``. Unchanged shards stay in their old
        files. ``_bundle`` and ``_first`` serve :meth:`slots`."""
        spark = self.docs.sparkSession
        columns = [c for c in self.docs.columns if c not in ("_old", "_block")]
        placed = self._placed().select(*columns, "shard", "_bundle", "_first")
        if self.changed:
            moved = placed.where(F.col("shard").isin(self.changed))
            moved.repartition("_bundle").write.partitionBy("shard").parquet(path)
            schema = moved.drop("shard").schema.add("shard", IntegerType())
            rows = spark.read.schema(schema).parquet(path).select(*placed.columns)
            if len(self.changed) < self.shards:
                rows = rows.unionByName(placed.where(~F.col("shard").isin(self.changed)))
        else:
            rows = placed
        return rows

    def slots(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``slot``, which numbers each shard's rows from 0 without gaps. Every bundle of
        blocks is numbered by itself and starts where the one before it ends. Select the
        columns needed first: they are shuffled."""
        place = Window.partitionBy("_bundle").orderBy(*order)
        slot = F.col("_first") + F.row_number().over(place) - 1
        return rows.withColumn("slot", slot.cast("long")).drop("_bundle", "_first")


def plan_resharding(
    docs: DataFrame,
    old_shard: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Resharding:
    """Plan ``shards`` new shards of nearly equal size for ``docs``.

    ``old_shard`` names an integer column with each row's present shard (null counts as
    shard 0). A document's size is the UTF-8 length of its text plus one, so null and empty
    texts weigh one byte. Repeated rows are moved like any others. An empty table gives an
    empty layout. Columns called ``shard`` and ``slot`` are replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    sized = docs.withColumn("_old", F.coalesce(F.col(old_shard), F.lit(0)).cast("int")).drop(
        "shard", "slot"
    )
    total, old = sized.select(F.sum(size), F.max("_old")).first()
    old_shards = (old or 0) + 1
    per_old = -(-max(LEAST_BLOCKS, (total or 0) // BLOCK_BYTES) // old_shards)
    sized = sized.withColumn(
        "_block", F.pmod(F.xxhash64(id_col, size), F.lit(per_old)).cast("int")
    )
    found = sized.groupBy("_old", "_block").agg(F.sum(size), F.count("*")).collect()
    supplies = [0] * old_shards
    for r in found:
        supplies[r[0]] += r[2]
    total = total or 0
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    flow = minimum_cost_flow(supplies, capacities)
    placed = deal_blocks([(r[0], r[1], r[2]) for r in found], flow, capacities)
    # Each shard is numbered in bundles of blocks: the counts give every bundle its start.
    dealt, rows = [0] * shards, defaultdict(int)
    bundles, moved, changed = {}, 0, set()
    per_shard = max(BUNDLES_PER_SHARD, -(-total // shards // BLOCK_BYTES))
    for r in sorted(found):
        shard = placed[r[0], r[1]]
        bundles[r[0], r[1]] = shard * per_shard + dealt[shard] % per_shard
        dealt[shard] += 1
        rows[bundles[r[0], r[1]]] += r[3]
        if shard != r[0]:
            moved += r[2]
            changed |= {shard, r[0]}
    first, at = {}, [0] * shards
    for bundle in sorted(rows):
        first[bundle] = at[bundle // per_shard]
        at[bundle // per_shard] += rows[bundle]
    moves = docs.sparkSession.createDataFrame(
        [(r[0], r[1], placed[r[0], r[1]], b := bundles[r[0], r[1]], first[b]) for r in found],
        "_old int, _block int, shard int, _bundle int, _first long",
    )
    return Resharding(
        sized, shards, moves, sorted(j for j in changed if j < shards), moved
    )
