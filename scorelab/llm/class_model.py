"""A class-based bigram language model in the manner of Brown et al.

Words fall into classes. A text's probability is the product, over its words and a closing
end token, of the chance that the word's class follows the one before it and the chance of
the word within its class. Exchange clustering forms the classes, in two steps. First the most
frequent words, and groups of all others by their endings, move one after another to the class
that raises the likelihood of the training bigrams most, until few still move. Then Spark
counts the classes beside every word, and each word with enough occurrences moves to its own
best class. Words that are unseen or too rare keep the class of their ending.

Counts cover the whole training corpus and stay distributed. The most frequent words, whose
number has a bound, travel to the scoring tasks; counts of the rest are joined on the word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import staged, values, with_computed

COMMON_WORDS = 200_000
UNIT_WORDS = 767
ENDINGS = 256
CLASSES = 48
#: Occurrences from which on a word has a class of its own.
EVIDENCE = 3
SMOOTHING = 0.5
#: The end token; no word is empty.
END = b""


def words_of(text: str | None) -> list[bytes]:
    """The text's words, A-Z in lower case, split at ASCII white space."""
    return (text or "").encode().lower().split()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        words = list(counts)
        for k in range(0, len(words), 100_000):
            some = words[k : k + 100_000]
            yield pa.record_batch(
                [
                    pa.array(some, pa.binary()).cast(pa.string()),
                    pa.array(map(ending, some), pa.int32()),
                    pa.array([counts[w] for w in some], pa.int64()),
                ],
                ["word", "ending", "n"],
            )
        counts.clear()

    for batch in batches:
        for text in values(batch, "text"):
            counts.update(words_of(text))
            counts[END] += 1
            if len(counts) > 400_000:
                yield from rows()
    yield from rows()


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, its ``ending`` group and its count ``n`` over all of ``docs``; the end token
    is the empty word."""
    partial = docs.select("text").mapInArrow(_count_words, "word string, ending int, n long")
    return partial.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = COMMON_WORDS) -> dict[bytes, int]:
    """All words above the lowest count that at most ``most`` words reach."""
    levels = counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator()
    total, least = 0, None
    for n, words in levels:
        total += words
        if total > most:
            break
        least = n
    if least is None:
        return {}
    rows = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    return dict(zip(rows["word"].cast(pa.binary()).to_pylist(), rows["n"].to_pylist()))


def unit_of(common: dict[bytes, int]) -> dict[bytes, int]:
    """The words that are clustered by themselves, numbered after the ending groups and the
    end token's unit."""
    ranked = sorted(common, key=lambda w: (-common[w], w))
    return {w: ENDINGS + 1 + k for k, w in enumerate([w for w in ranked if w != END][:UNIT_WORDS])}


class Numbers(dict):
    """Numbers of words; a word that is not listed has the number of its ending."""

    def __init__(self, listed: dict[bytes, int], of_ending: list[int]) -> None:
        super().__init__(listed)
        self.of_ending = of_ending

    def __missing__(self, word: bytes) -> int:
        return self.of_ending[zlib.crc32(word[-3:]) % ENDINGS]


def _sequences(batches: Iterator[pa.RecordBatch], ids: dict[bytes, int], of_ending: list[int], end: int) -> Iterator[np.ndarray]:
    """The texts' words as :class:`Numbers`, some 500,000 at once. Texts begin and end with
    ``end``."""
    number = Numbers(ids, of_ending).__getitem__
    row = [end]
    for batch in batches:
        for text in values(batch, "text"):
            row.extend(map(number, words_of(text)))
            row.append(end)
            if len(row) > 500_000:
                yield np.array(row)
                row = [end]
    yield np.array(row)


def count_bigrams(docs: DataFrame, ids: dict[bytes, int], of_ending: list[int], end: int, size: int) -> np.ndarray:
    """How often each number follows each other one. The result has one cell for each pair of
    the ``size`` numbers, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * size, np.int64)
        for row in _sequences(batches, ids, of_ending, end):
            seen += np.bincount(row[:-1] * size + row[1:], minlength=size * size)
        pairs = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(pairs), pa.array(seen[pairs])], ["pair", "n"])

    counted = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    table = np.zeros(size * size)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(size, size)


def count_neighbours(
    docs: DataFrame, words: dict[bytes, int], home: np.ndarray, of_ending: np.ndarray, first: int
) -> DataFrame:
    """For each of ``words`` from number ``first`` on, how often each class precedes and follows
    it: ``word``, its number, and ``beside``, a list of (class, n), with following classes
    counted from CLASSES on."""
    # Words and endings are numbered together, so that one table gives every token's class.
    classes = np.concatenate([home, of_ending, [0]])
    endings, end = list(range(len(home), len(home) + ENDINGS)), len(home) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(home) * 2 * CLASSES, np.int32)
        for row in _sequences(batches, words, endings, end):
            own = np.flatnonzero((row >= first) & (row < len(home)))
            slots = row[own] * (2 * CLASSES)
            slots = np.concatenate([slots + classes[row[own - 1]], slots + CLASSES + classes[row[own + 1]]])
            found, n = np.unique(slots, return_counts=True)
            seen[found] += n.astype(np.int32)
        found = np.flatnonzero(seen)
        for k in range(0, len(found), 500_000):
            some = found[k : k + 500_000]
            yield pa.record_batch([pa.array(some), pa.array(seen[some], pa.int64())], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    word = F.floor(F.col("slot") / (2 * CLASSES)).alias("word")
    beside = F.struct((F.col("slot") % (2 * CLASSES)).cast("int").alias("class"), "n")
    return counted.groupBy(word).agg(F.collect_list(beside).alias("beside"))


def best_classes(neighbours: DataFrame, between: np.ndarray) -> pa.Table:
    """``word`` and the class in which the likelihood of its own bigrams is largest, given the
    bigrams ``between`` classes. Tasks see one small table and as many words as there are."""
    size = np.log(between.sum(axis=0) + 1)
    follows, precedes = np.log(between + SMOOTHING), np.log(between.T + SMOOTHING)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            pairs = lists.flatten()
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            table = np.zeros((len(batch), 2 * CLASSES))
            table[owner, pairs.field("class").to_numpy()] = pairs.field("n").to_numpy()
            before, after = table[:, :CLASSES], table[:, CLASSES:]
            value = after @ follows.T + before @ precedes.T - (before.sum(axis=1) + after.sum(axis=1))[:, None] * size
            value[:, 0] = -np.inf
            yield pa.record_batch([batch.column(0), pa.array(value.argmax(axis=1), pa.int32())], ["word", "class"])

    return neighbours.mapInArrow(move, "word long, class int").toArrow()


def _gain(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, passes: int = 12) -> np.ndarray:
    """The class of each unit. Class 0 holds the end unit alone.

    Starting from classes dealt by frequency, each unit in turn joins the class for which the
    sum of n log n over class bigrams, less twice that over class totals, is largest.
    """
    units = len(bigrams)
    totals = bigrams.sum(axis=0)
    order = [u for u in np.argsort(-totals, kind="stable") if u != ENDINGS]
    label = np.zeros(units, np.int64)
    for k, u in enumerate(order):
        label[u] = 1 + k % (classes - 1)
    member = np.eye(classes)[label]
    between = member.T @ bigrams @ member
    size = member.T @ totals
    for _ in range(passes):
        moved = 0
        for u in order:
            if not totals[u]:
                continue
            own = bigrams[u, u]
            after = np.bincount(label, bigrams[u], classes)
            before = np.bincount(label, bigrams[:, u], classes)
            old = label[u]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            size[old] -= totals[u]
            # What each class's row, column and total would gain with the unit in it.
            rows = (_gain(between + after) - _gain(between)).sum(axis=1)
            columns = (_gain(between + before[:, None]) - _gain(between)).sum(axis=0)
            corner = np.diag(between)
            both = _gain(corner + after + before + own) - _gain(corner)
            apart = _gain(corner + after) + _gain(corner + before) - 2 * _gain(corner)
            value = rows + columns + both - apart - 2 * (_gain(size + totals[u]) - _gain(size))
            value[0] = -np.inf
            best = int(np.argmax(value))
            if value[best] <= value[old] + 1e-9:
                best = old
            moved += best != old
            label[u] = best
            between[best] += after
            between[:, best] += before
            between[best, best] += own
            size[best] += totals[u]
        if moved * 200 < units:
            break
    return label


@dataclass
class ClassModel:
    """``home`` gives the class of each word that has one of its own, ``of_ending`` that of all
    others; ``moves`` holds log10 chances between classes, ``spread`` log10 of each class's
    smoothed size, ``counts`` all word counts. ``clustered`` is the share of the training
    tokens whose words have a class of their own."""

    counts: DataFrame
    common: dict[bytes, int]
    home: dict[bytes, int]
    of_ending: np.ndarray
    moves: np.ndarray
    spread: np.ndarray
    tokens: int
    vocabulary: int
    clustered: float


def fit_class_model(docs: DataFrame, evidence: int = EVIDENCE) -> ClassModel:
    """Learn the classes and all counts from the whole of ``docs`` (column ``text``).

    Of the most frequent words, at most ``COMMON_WORDS``, those that occur ``evidence`` times
    have a class of their own; the first ``UNIT_WORDS`` always do."""
    docs = docs.select("text")
    counts = staged(count_words(docs), "word_counts")
    common = common_words(counts)
    units = unit_of(common)
    bigrams = count_bigrams(docs, units, list(range(ENDINGS)), ENDINGS, ENDINGS + 1 + UNIT_WORDS)
    label = exchange(bigrams)
    of_ending = label[:ENDINGS]
    member = np.eye(CLASSES)[label]
    between = member.T @ bigrams @ member
    # The units have found their classes; the words after them start from their ending's.
    others = (w for w, n in common.items() if w != END and n >= evidence and w not in units)
    words = {w: k for k, w in enumerate([*units, *others])}
    start = np.array([label[units[w]] if w in units else of_ending[ending(w)] for w in words], np.int64)
    if len(words) > len(units):
        found = best_classes(count_neighbours(docs, words, start, of_ending, len(units)), between)
        start[found["word"].to_numpy()] = found["class"].to_numpy()
        between = count_bigrams(docs, dict(zip(words, start.tolist())), of_ending.tolist(), 0, CLASSES)
    home = dict(zip(words, start.tolist()))
    between = between + SMOOTHING
    moves = np.log10(between / between.sum(axis=1, keepdims=True))
    # Class sizes: all words by their ending, then the clustered ones move to their own class.
    sizes, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    grouped = counts.where(F.col("word") != "").groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    for group, n, different in grouped:
        sizes[of_ending[group]] += n
        kinds[of_ending[group]] += different
    for word, own in home.items():
        old, n = of_ending[ending(word)], common[word]
        sizes[old] -= n
        kinds[old] -= 1
        sizes[own] += n
        kinds[own] += 1
    spread = np.log10(sizes + SMOOTHING * (kinds + 1))
    tokens, vocabulary = counts.agg(F.sum("n"), F.count("*")).first()
    clustered = sum(common[w] for w in home) / max(tokens or 0, 1)
    return ClassModel(counts, common, home, of_ending, moves, spread, tokens or 0, vocabulary, clustered)


def score_texts(docs: DataFrame, model: ClassModel, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``base_score`` (log10 probability by word frequency alone) and
    ``score`` (log10 probability by the class model).

    Every whole text is scored; a null or empty one is the end token alone.
    """
    common, home, moves, spread = model.common, model.home, model.moves, model.spread
    of_ending = model.of_ending.tolist()

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        # For each common word log10 of its smoothed count.
        weight = {w: float(np.log10(n + SMOOTHING)) for w, n in common.items()}
        own_class = Numbers(home, of_ending).__getitem__
        end_weight = weight.get(END, float(np.log10(SMOOTHING)))

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            tokens, seen, logs, chances, rare = [], [], [], [], []
            for text in values(batch, "text"):
                words = words_of(text)
                known = [x for x in map(weight.get, words) if x is not None]
                classes = np.zeros(len(words) + 2, np.int64)
                classes[1:-1] = list(map(own_class, words))
                tokens.append(len(words) + 1)
                seen.append(len(known) + (END in weight))
                logs.append(sum(known) + end_weight)
                # The end token is alone in its class, so only its class's chance counts.
                chances.append(
                    float(moves[classes[:-1], classes[1:]].sum() - spread[classes[1:-1]].sum()) - end_weight
                )
                rare.append(Counter(w for w in words if w not in weight) if len(known) < len(words) else {})
            names = pa.array([w for r in rare for w in r], pa.binary()).cast(pa.string())
            times = pa.array([n for r in rare for n in r.values()], pa.int32())
            offsets = pa.array(np.cumsum([0] + [len(r) for r in rare]), pa.int32())
            return [
                pa.array(tokens, pa.int64()),
                pa.array(seen, pa.int64()),
                pa.array(logs, pa.float64()),
                pa.array(chances, pa.float64()),
                pa.ListArray.from_arrays(offsets, names),
                pa.ListArray.from_arrays(offsets, times),
            ]

        return compute

    added = "n_tokens long, _seen long, _logs double, _chances double, _rare array<string>, _times array<int>"
    inputs = docs.select(*dict.fromkeys([*keep, "text"]))
    partial = with_computed(inputs, added, start, keep).withColumn("_row", F.monotonically_increasing_id())
    partial = staged(partial, "text_sums")
    rare = partial.select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("r")).select(
        "_row", F.col("r._rare").alias("word"), F.col("r._times").alias("times")
    )
    n = F.coalesce("n", F.lit(0))
    sums = (
        rare.join(model.counts.select("word", "n"), "word", "left")
        .groupBy("_row")
        .agg(
            F.sum(F.col("times") * F.log10(n + SMOOTHING)).alias("_rare_logs"),
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_rare_seen"),
        )
    )
    logs = F.col("_logs") + F.coalesce("_rare_logs", F.lit(0.0))
    whole = float(np.log10(model.tokens + SMOOTHING * (model.vocabulary + 1)))
    return partial.join(sums, "_row", "left").select(
        *keep,
        "n_tokens",
        (F.col("_seen") + F.coalesce("_rare_seen", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * whole).alias("base_score"),
        (logs + F.col("_chances")).alias("score"),
    )
