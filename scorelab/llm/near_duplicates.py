"""Near-duplicate documents: similarity sketches, banding and exact verification.

1. Every text becomes its set of word shingles and a sketch of it. Documents with equal sets
   form a class, which its smallest id stands for from here on.
2. Sketches are cut into bands. Classes that share a band fall into one cluster; no link can
   lead out of it but with a negligible chance.
3. Links are confirmed on the full sets. A small cluster is one block, in which each set is
   compared with the others until it is connected. In a large one, blocks first compare a
   part of the cluster with its most typical members, which connects nearly all. Blocks of
   the classes still apart and parts of the cluster then settle the rest.

A block has a fixed number of texts, so neither a group of thousands of copies nor one of
thousands of variants gathers in a task, and no list of all its pairs ever exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.llm.components import connected_components
from scorelab.llm.shingles import (
    band_keys,
    jaccard_reached,
    mix,
    shingle_set,
    similarity_sketches,
)
from scorelab.llm.staging import by_shuffle, staged, values, with_computed

BAND_ROWS = 4
SMALL_CLUSTER = 64
TYPICAL_MEMBERS = 16
PART, APART = 128, 64
#: How far below the threshold a sketch's estimate may lie: over five standard deviations.
SKETCH_SLACK = 0.2
_SKETCHED = "n_shingles long, set_key binary, bands array<long>, trace binary"


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """doc_id with the size and a digest of its text's set, the band keys of the set's sketch
    and the sketch's low bytes."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, digests, bands, traces = [], [], [], []
        held: list[np.ndarray] = []

        def flush() -> None:
            sketches = similarity_sketches([s for s in held if len(s)])
            keys = iter(band_keys(sketches, BAND_ROWS).view(np.int64))
            lows = iter((sketches & np.uint64(255)).astype(np.uint8))
            for s in held:
                sizes.append(len(s))
                digests.append(np.array([mix(s).sum(), mix(~s).sum()], np.uint64).tobytes() if len(s) else None)
                bands.append(next(keys) if len(s) else [])
                traces.append(next(lows).tobytes() if len(s) else None)
            held.clear()

        waiting = 0
        for text in values(batch, "text"):
            held.append(shingle_set(text, width))
            waiting += len(held[-1])
            if waiting > 500_000 or len(held) >= 2000:
                flush()
                waiting = 0
        flush()
        return [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())),
            pa.array(traces, pa.binary()),
        ]

    return with_computed(docs.select("doc_id", "text"), _SKETCHED, lambda: compute, ["doc_id"])


def _confirm(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds links in blocks. Rows come sorted by block, a block's heads first. Each row is
    compared with the heads; in a block without heads, with all rows before it. Rows already
    connected are not compared again."""
    least = percent / 100 - SKETCH_SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            found: list[tuple[int, int]] = []
            columns = [values(batch, c) for c in ("block", "head", "id", "group", "trace", "text")]
            for name, head, doc, group, trace, text in zip(*columns):
                if name != block:
                    block, ids, groups, sets, headed = name, [], [], [], False
                    traces, parent = np.zeros((0, 0), np.uint8), {}

                def root(x: int) -> int:
                    while parent.get(x, x) != x:
                        parent[x] = x = parent.get(parent[x], parent[x])
                    return x

                headed |= head
                mine, low = shingle_set(text, width), np.frombuffer(trace, np.uint8)
                if not head and ids:
                    alike = (traces[: len(ids)] == low).mean(axis=1)
                    for k in np.argsort(-alike, kind="stable").tolist():
                        if alike[k] < least:
                            break
                        if root(groups[k]) != root(group) and jaccard_reached(sets[k], mine, percent):
                            parent[root(group)] = root(groups[k])
                            found.append((ids[k], doc))
                if head or not headed:
                    if len(traces) == len(ids):
                        traces = np.concatenate((traces.reshape(-1, len(low)), np.zeros((max(16, len(ids)), len(low)), np.uint8)))
                    traces[len(ids)] = low
                    ids.append(doc)
                    groups.append(group)
                    sets.append(mine)
            a, b = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links(blocks: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links of the classes in ``blocks`` (block, head, id, group)."""
    rows = blocks.join(by_shuffle(texts), "id").repartition("block")
    rows = rows.sortWithinPartitions("block", F.desc("head"), F.desc("weight"), "id")
    rows = rows.select("block", "head", "id", "group", "trace", "text")
    return rows.mapInArrow(_confirm(width, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` per cent
    between their sets of ``width``-word shingles.

    ``docs`` has ``doc_id`` and ``text``. Returns doc_id, ``n_shingles`` and ``component_id``,
    the smallest id that links reach. A text shorter than a shingle is one shingle. Null,
    empty and blank texts have no shingles and link to nothing. Rows without an id form no
    groups; repeated rows are in the same one.
    """
    sketched = staged(sketch_texts(docs, width), "sketches")
    classes = (
        sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    )
    member_of = staged(
        sketched.select("doc_id", "n_shingles", "set_key").join(by_shuffle(classes), "set_key", "left").drop("set_key"),
        "classes",
    )
    heads = member_of.where("doc_id = class_id").select("doc_id").distinct()
    heads = sketched.join(by_shuffle(heads), "doc_id").dropDuplicates(["doc_id"])
    bands = heads.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    bands = staged(bands.join(by_shuffle(shared), "band"), "bands")
    # The more bands a class shares, and with the more others, the more typical it is.
    typical = staged(bands.groupBy("id").agg(F.sum("size").alias("weight")), "typical")
    centres = bands.groupBy("band").agg(F.min("id").alias("b"))
    clusters = connected_components(bands.join(by_shuffle(centres), "band").select(F.col("id").alias("a"), "b"))
    clusters = clusters.withColumnsRenamed({"node": "id", "component": "cluster"})
    # Only large clusters need their size, and these are few.
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size")).where(F.col("size") > SMALL_CLUSTER)
    clusters = clusters.join(by_shuffle(typical), "id").join(sizes, "cluster", "left")
    clusters = staged(clusters.na.fill(SMALL_CLUSTER, ["size"]), "clusters")
    traces = heads.select(F.col("doc_id").alias("id"), "trace")
    texts = clusters.select("id", "weight").join(by_shuffle(traces), "id").join(
        by_shuffle(docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")), "id"
    )
    texts = staged(texts.dropDuplicates(["id"]), "cluster_texts")

    def part(column: str, rows: int, of: str = "size") -> F.Column:
        return F.pmod(F.xxhash64(column, F.lit(3)), F.ceil(F.col(of) / rows))

    def block(*parts: F.Column | str) -> F.Column:
        return F.concat_ws("/", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts])

    one = F.lit(False).alias("head"), "id", F.col("id").alias("group")
    small = clusters.where(F.col("size") <= SMALL_CLUSTER).select(block("cluster").alias("block"), *one)
    large = clusters.where(F.col("size") > SMALL_CLUSTER)
    slot = F.pmod(F.xxhash64("id", F.lit(4)), F.lit(TYPICAL_MEMBERS))
    pivots = (
        large.groupBy("cluster", "size", slot.alias("slot"))
        .agg(F.max(F.struct("weight", "id")).alias("top"))
        .select("cluster", "size", F.col("top.id").alias("id"))
    )
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / SMALL_CLUSTER) - 1))
    pivots = pivots.select("cluster", "id", every_part.alias("part")).select(
        block("cluster", "part").alias("block"), F.lit(True).alias("head"), "id", F.col("id").alias("group")
    )
    parts = large.select(block("cluster", part("id", SMALL_CLUSTER)).alias("block"), *one)
    links = staged(_links(small.unionByName(pivots).unionByName(parts), texts, width, percent), "links")
    found = connected_components(links)
    if large.limit(1).count():
        rest = _links(_apart(large, found, part, block), texts, width, percent)
        found = connected_components(links.unionByName(rest))
    groups = member_of.join(by_shuffle(found.withColumnRenamed("node", "class_id")), "class_id", "left")
    return groups.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def _apart(large: DataFrame, found: DataFrame, part: Callable, block: Callable) -> DataFrame:
    """Blocks that compare the classes outside their cluster's largest group with the whole
    cluster."""
    members = large.join(by_shuffle(found.withColumnRenamed("node", "id")), "id", "left").select(
        "cluster", "size", "id", F.coalesce("component", "id").alias("group")
    )
    members = staged(members, "members")
    groups = members.groupBy("cluster", "group").agg(F.count("*").alias("n"))
    main = groups.groupBy("cluster").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all"))
    main = main.select("cluster", F.col("top.group").alias("main"), (F.col("all") - F.col("top.n")).alias("outside"))
    members = members.join(main, "cluster").where("outside > 0")

    def every(size: str, rows: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / rows) - 1))

    heads = members.where(F.col("group") != F.col("main")).select(
        "cluster", part("id", APART, "outside").alias("i"), every("size", PART).alias("j"), "id", "group"
    )
    others = members.select(
        "cluster", every("outside", APART).alias("i"), part("id", PART).alias("j"), "id", "group"
    )
    shape = lambda rows, head: rows.select(block("cluster", "i", "j").alias("block"), F.lit(head).alias("head"), "id", "group")
    return shape(heads, True).unionByName(shape(others, False))
