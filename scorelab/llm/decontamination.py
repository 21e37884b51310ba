"""Find and remove passages of test items in training documents.

A window is ten consecutive words of an item. Each batch of documents is a shard with an
FM-index of its own, in which all windows are searched at once; the places where they occur
merge into the word ranges to remove. Only words that some item uses can be part of a match,
so the index holds the stretches of such words that are long enough for a window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import python_column, staged
from scorelab.llm.word_index import WordIndex

WINDOW = 10
BLOCK_BYTES = 8 << 20
#: Lower-cased UTF-8: letters a-z, digits and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = "n_words long, hits array<array<int>>, item_ids array<long>"


@dataclass(frozen=True)
class Windows:
    """The windows of some items: ``phrases`` in word numbers (from 1, -1 fills up on the
    left) and the items of each."""

    words: dict[bytes, int]
    phrases: np.ndarray
    items: list[tuple[int, ...]]

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]], length: int = WINDOW) -> Windows:
        words: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, text in items:
            ids = [words.setdefault(w, len(words) + 1) for w in _WORD.findall((text or "").encode().lower())]
            for k in range(max(len(ids) - length, 0) + 1 if ids else 0):
                owners[tuple(ids[k : k + length])].add(item)
        rows = [[-1] * (length - len(w)) + list(w) for w in owners]
        known = [tuple(sorted(i for i in found if i is not None)) for found in owners.values()]
        return cls(words, np.array(rows, np.int64).reshape(-1, length), known)

    def find(self, texts: list[bytes]) -> tuple[list[int], dict[int, list[tuple[int, int]]], dict[int, set[int]]]:
        """For each text its number of words; by text, the word ranges hit (merged, end
        excluded) and the items found."""
        sizes, stretches, starts = [], [], []
        lengths = (self.phrases >= 0).sum(axis=1)
        shortest = int(lengths.min()) if len(lengths) else 0
        for k, text in enumerate(texts):
            found = _WORD.findall(text)
            sizes.append(len(found))
            if not shortest or len(found) < shortest:
                continue
            get = self.words.get
            ids = np.fromiter((get(w, 0) for w in found), np.int64, len(found))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if b - a >= shortest:
                    starts.append((k, a, b - a + 1))
                    stretches.append(np.append(ids[a:b], 0))
        if not stretches:
            return sizes, {}, {}
        index = WordIndex(np.concatenate(stretches))
        low, high = index.search(self.phrases)
        times = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(times)), times)
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
        at = index.locate(rows)
        offsets = np.cumsum([0] + [s[2] for s in starts])
        stretch = np.searchsorted(offsets, at, side="right") - 1
        spans, items = defaultdict(list), defaultdict(set)
        for w, s, p in zip(which.tolist(), stretch.tolist(), at.tolist()):
            text, begin, _ = starts[s]
            begin += p - int(offsets[s])
            spans[text].append((begin, begin + int(lengths[w])))
            items[text].update(self.items[w])
        return sizes, {k: merged(v) for k, v in spans.items()}, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def window_blocks(benchmark: DataFrame, length: int = WINDOW) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about ``BLOCK_BYTES`` of text, so that what each
    task receives has a bound whatever the number of items."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        rows = benchmark.where(part == k).select("item_id", "text").collect()
        yield Windows.of([tuple(r) for r in rows], length)


def _search(windows: Windows) -> Column:
    """What :meth:`Windows.find` gives for each text, as one struct."""

    def find(texts: pa.Array) -> pa.Array:
        sizes, spans, items = windows.find([(x.as_py() or "").encode().lower() for x in texts])
        every = range(len(sizes))
        found = [
            pa.array(sizes, pa.int64()),
            pa.array([spans.get(k, []) for k in every], pa.list_(pa.list_(pa.int32()))),
            pa.array([sorted(items.get(k, ())) for k in every], pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(found, ["n_words", "hits", "item_ids"])

    return python_column(lambda: find, _FOUND, "text")


def joined_ranges(ranges: Column | str) -> Column:
    """Word ranges in order, with those that touch or overlap made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.array(F.get(last, 0), F.greatest(F.get(last, 1), F.get(span, 1)))
        touches = F.get(span, 0) <= F.get(last, 1)
        return F.when(touches, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<array<int>>"), add)


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], length: int = WINDOW) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``n_words``, ``hits`` (word ranges [from, to) inside
    any window's occurrence) and ``item_ids`` (items with occurring windows, sorted).

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. An item shorter than a
    window is one window by itself. Null and empty texts have no words and no hits; an item
    without an id is found but not listed.

    A large benchmark comes in blocks. Each has a pass over the texts of its own, which writes
    down the rows it hits, so a task never holds more than one block.
    """
    blocks = window_blocks(benchmark, length)
    windows, following = next(blocks), next(blocks, None)
    if following is None:
        found = docs.withColumn("_found", _search(windows))
        return found.select(*keep, "_found.n_words", "_found.hits", "_found.item_ids")
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "searched")
    first = staged(rows.select("_row", _search(windows).alias("f")).select("_row", "f.*"), "leaks")
    hits = first.where(F.size("hits") > 0)
    while following is not None:
        more = rows.select("_row", _search(following).alias("f")).select("_row", "f.*").where(F.size("hits") > 0)
        hits = hits.unionByName(staged(more, "leaks"))
        following = next(blocks, None)
    # A row has at most one entry per block.
    merged_hits = hits.groupBy("_row").agg(
        joined_ranges(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    found = first.select("_row", "n_words").join(merged_hits, "_row", "left").select(
        "_row",
        "n_words",
        F.coalesce("hits", F.array().cast("array<array<int>>")).alias("hits"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
    )
    return rows.join(found, "_row").select(*keep, "n_words", "hits", "item_ids")


def hit_words(hits: str = "hits") -> Column:
    """The number of words in a list of word ranges."""
    size = lambda total, span: total + span[1] - span[0]
    return F.aggregate(hits, F.lit(0), size).cast("long")


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what separated their words goes too."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for a, b in spans:
        kept.append(data[at : words[a][0]])
        at = words[b - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` with every word range that matches a window cut out of its text. All rows and
    columns stay; texts without a match, null ones included, stay as they are.

    All windows are searched in the whole text before anything is cut, so that a cut neither
    hides nor makes a match.
    """

    def cut_all(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([t.as_py() and cut(t.as_py(), s.as_py()) for t, s in zip(texts, hits)], pa.string())

    # Numbered names keep the documents' own columns apart from those of the search.
    names = {c: f"_{k}" for k, c in enumerate(docs.columns) if c != "text"}
    found = find_leaks(docs.withColumnsRenamed(names), benchmark, [*names.values(), "text"], length)
    # Only texts with a match go to Python and back.
    hit = F.size("hits") > 0
    found = found.withColumn("_cut", python_column(lambda: cut_all, "string", F.when(hit, F.col("text")), "hits"))
    found = found.withColumn("text", F.when(hit, F.col("_cut")).otherwise(F.col("text")))
    return found.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))
