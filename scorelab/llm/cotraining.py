"""Document quality from two classifiers that teach each other.

One view sees only the text's content, the other only the page's metadata: source,
language and size. Both start from the labelled documents. In each round, each view labels
the unlabelled documents it is surest of, and the other view learns from them. Their
calibrated log odds are then combined into one probability for every document.

Every document takes part: Spark adds up the sums that each step of a fit needs, so only
those sums and the weights ever reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import python_column, staged

SOURCE_SLOTS, LANG_SLOTS, CONTENT_FEATURES = 32, 8, 14
_WORD = re.compile(r"\S+")


def content_features(text: str | None) -> list[float]:
    """Shares that tell prose from lists, symbols, shouting and repetition."""
    text = text or ""
    words = _WORD.findall(text)
    n, chars = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x]
    letters = sum(map(str.isalpha, text))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    bare = sum(not any(map(str.isalnum, w)) for w in counts)
    return [
        len(counts) / n,
        pairs / n,
        repeats / n,
        max(counts.values(), default=0) / n,
        letters / chars,
        sum(map(str.isupper, text)) / chars,
        sum(map(str.isdigit, text)) / chars,
        (chars - letters - n) / n,
        sum(c for w, c in counts.items() if not w[-1].isalnum()) / n,
        sum(counts[w] for w in counts if w.isupper()) / n,
        bare / len(counts) if counts else 1.0,
        len(set(lines)) / len(lines) if lines else 0.0,
        min(sum(map(len, words)) / n, 30.0) / 10,
        float(not words),
    ]


def metadata_columns() -> list[Column]:
    """Hashed source and language, and the size in characters."""

    def slot(name: str, slots: int) -> Column:
        return F.crc32(F.coalesce(F.col(name), F.lit("")).cast("binary")) % slots

    size = F.coalesce(F.length("text"), F.lit(0))
    return [
        slot("source", SOURCE_SLOTS).cast("int").alias("source_slot"),
        slot("lang", LANG_SLOTS).cast("int").alias("lang_slot"),
        size.alias("size"),
    ]


def content_inputs(rows: np.ndarray) -> np.ndarray:
    """The content features, one row per document, and their squares."""
    return np.column_stack([rows, rows * rows])


def metadata_inputs(source: np.ndarray, lang: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One column per slot of source and language, and the size with its square."""
    log_size = np.log1p(size) / 10
    return np.column_stack(
        [np.eye(SOURCE_SLOTS)[source], np.eye(LANG_SLOTS)[lang], log_size, log_size * log_size]
    )


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass(frozen=True)
class View:
    """A logistic regression over standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.standard(x) @ self.weights, -20, 20)


@dataclass(frozen=True)
class QualityModel:
    """The content and the metadata view, and the weights that combine their log odds."""

    views: tuple[View, View]
    blend: np.ndarray

    def probability(self, inputs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return logistic(both_odds(self.views, inputs) @ self.blend)


def both_odds(views: tuple[View, View], inputs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each view's log odds and a column of ones."""
    odds = [view.odds(x) for view, x in zip(views, inputs)]
    return np.column_stack([*odds, np.ones(len(odds[0]))])


@dataclass(frozen=True)
class Lesson:
    """Both views after one round, and how sure each had to be to teach the other."""

    views: tuple[View, View]
    least: tuple[float, float]


def taught(
    labels: np.ndarray, inputs: tuple[np.ndarray, np.ndarray], lessons: list[Lesson]
) -> list[np.ndarray]:
    """What each view takes the documents for: 1, 0, or -1 where nobody told it yet.

    True labels stand; otherwise the first lesson in which the other view was sure counts.
    """
    known = [labels.copy(), labels.copy()]
    for lesson in lessons:
        for pupil, teacher in ((0, 1), (1, 0)):
            odds = lesson.views[teacher].odds(inputs[teacher])
            new = (known[pupil] < 0) & (np.abs(odds) >= lesson.least[teacher])
            known[pupil][new] = odds[new] >= 0
    return known


def _inputs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views' inputs of a batch of :func:`_featurised` rows."""
    content = batch["content"].flatten().to_numpy(zero_copy_only=False).astype(float)
    slots = (batch[c].to_numpy(zero_copy_only=False) for c in ("source_slot", "lang_slot", "size"))
    return content_inputs(content.reshape(-1, CONTENT_FEATURES)), metadata_inputs(*slots)


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the vector that ``measure`` makes of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.mapInArrow(run, "place long, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()


def newton(
    rows: DataFrame,
    examples: Callable[[pa.RecordBatch], list[tuple[np.ndarray, np.ndarray, np.ndarray]]],
    start: list[np.ndarray],
    penalty: float,
) -> list[np.ndarray]:
    """Weights of ridge-penalised logistic regressions, all fitted in the same passes.

    ``examples`` makes each regression's inputs, labels and row weights of a batch. A step that
    makes the fit worse is halved. The last step is the first that moves
    no weight by a twentieth, as the error left by then is about the square of that.
    """
    best, steps = list(start), [np.zeros(len(w)) for w in start]
    losses = [np.inf] * len(start)
    for _ in range(60):
        trial = [w - step for w, step in zip(best, steps)]

        def measure(batch: pa.RecordBatch) -> np.ndarray:
            parts = []
            for (a, y, share), w in zip(examples(batch), trial):
                odds = a @ w
                p = logistic(odds)
                loss = share @ (np.logaddexp(0, odds) - y * odds)
                bend = a.T @ (a * (share * (p * (1 - p) + 1e-6))[:, None])
                parts += [[loss], a.T @ (share * (p - y)), bend.ravel()]
            return np.concatenate(parts)

        total, at = summed(rows, measure), 0
        for k, w in enumerate(trial):
            n = len(w)
            loss, slope, bend = np.split(total[at : at + 1 + n + n * n], [1, 1 + n])
            at += 1 + n + n * n
            cost = loss[0] + penalty * (w @ w) / 2
            if cost > losses[k] + 1e-9 * abs(losses[k]):
                steps[k] = steps[k] / 2
                continue
            best[k], losses[k] = w, cost
            steps[k] = np.linalg.solve(bend.reshape(n, n) + penalty * np.eye(n), slope + penalty * w)
        if max(np.abs(step).max() for step in steps) < 0.05:
            break
    return [w - step for w, step in zip(best, steps)]


def _untrained(rows: DataFrame) -> tuple[View, View]:
    """Both views with the mean and spread of their inputs over all rows, and no weights."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([[len(batch)], *((x**k).sum(axis=0) for x in _inputs(batch) for k in (1, 2))])

    total = summed(rows, moments)
    content, metadata = 2 * CONTENT_FEATURES, SOURCE_SLOTS + LANG_SLOTS + 2
    views, at = [], 1
    for n in (content, metadata):
        mean, square = total[at : at + n] / total[0], total[at + n : at + 2 * n] / total[0]
        at += 2 * n
        views.append(View(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3, np.zeros(n + 1)))
    return tuple(views)


def _surest(pool: DataFrame, views: tuple[View, View], lessons: list[Lesson], share: float) -> list[float]:
    """How sure each view is of the surest ``share`` of the documents it has not taught yet."""

    def sureness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = _inputs(batch)
            known = taught(batch["label"].to_numpy(), inputs, lessons)
            sure = [np.abs(view.odds(x)) for view, x in zip(views, inputs)]
            columns = [pa.array(sure[k], mask=known[1 - k] >= 0) for k in (0, 1)]
            yield pa.record_batch(columns, ["content", "metadata"])

    found = pool.mapInArrow(sureness, "content double, metadata double").agg(
        *(F.percentile_approx(c, 1 - share) for c in ("content", "metadata"))
    )
    return [np.inf if x is None else x for x in found.first()]


def co_train(
    rows: DataFrame, rounds: int = 4, share: float = 0.1, confidence: float = 0.95
) -> QualityModel:
    """Train on featurised rows whose ``label`` is 0 or 1; those labelled -1 are the pool.

    In each round each view hands the other the surest ``share`` of the pool rows it has not
    handed over, and those equally sure, but none below ``confidence``. Together the labels
    so handed over never weigh more than the true ones. Rows that are ``held`` only
    calibrate: a logistic regression over both views' log odds, learned where neither view
    was trained.
    """
    learning, pool = rows.where("not held"), rows.where("label < 0")
    known = rows.where("label >= 0")
    n_known, n_pool = known.where("not held").count(), pool.count()
    views, lessons = _untrained(rows), []
    for k in range(rounds + 1):
        weight = min(1.0, n_known / max(k * share * n_pool, 1))

        def examples(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            inputs, label = _inputs(batch), batch["label"].to_numpy()
            found = []
            for view, x, y in zip(views, inputs, taught(label, inputs, lessons)):
                use = y >= 0
                found.append((view.standard(x[use]), y[use], np.where(label[use] >= 0, 1.0, weight)))
            return found

        fitted = newton(learning if lessons else known.where("not held"), examples, [v.weights for v in views], 1.0)
        views = tuple(View(v.mean, v.scale, w) for v, w in zip(views, fitted))
        if k == rounds or not n_pool:
            break
        least = np.maximum(_surest(pool, views, lessons, share), np.log(confidence / (1 - confidence)))
        lessons = [*lessons, Lesson(views, tuple(least))]

    def judged(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return [(both_odds(views, _inputs(batch)), batch["label"].to_numpy(), np.ones(len(batch)))]

    judge = known.where("held")
    blend = newton(judge if judge.limit(1).count() else known, judged, [np.zeros(3)], 0.1)
    return QualityModel(views, blend[0])


def _content_column() -> Column:
    def start() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: pa.array([content_features(x.as_py()) for x in texts], pa.list_(pa.float32()))

    return python_column(start, "array<float>", "text")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all documents, those with a label (``quality``, 1 good, 0 bad) and those without.

    A quarter of the labelled ones, chosen by a hash of their id, only calibrates. Returns
    None when the labelled documents are all of one kind.
    """
    known = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    features = docs.select("doc_id", _content_column().alias("content"), *metadata_columns())
    chance = F.crc32(F.concat(F.lit("held "), F.col("doc_id").cast("string")).cast("binary")) % 4
    rows = staged(
        features.join(known, "doc_id", "left").select(
            "content",
            "source_slot",
            "lang_slot",
            "size",
            F.coalesce("label", F.lit(-1)).alias("label"),
            (F.col("label").isNotNull() & (chance == 0)).alias("held"),
        ),
        "quality_features",
    )
    kinds = {(r["label"], r["held"]) for r in rows.where("label >= 0").select("label", "held").distinct().collect()}
    if len({label for label, _ in kinds}) < 2:
        return None
    if len(kinds) < 4:
        rows = rows.withColumn("held", F.lit(False))
    return co_train(rows)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` plus ``quality_score``, the probability that the document is good.

    Every whole text is scored. Without a model (no labels to learn from) every score is 1,
    so that nothing is rejected unseen. Null texts count as empty ones. A column called
    ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))

    def score(texts: pa.Array, *slots: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        content = content_inputs(np.array([content_features(x.as_py()) for x in texts]))
        metadata = metadata_inputs(*(x.to_numpy(zero_copy_only=False) for x in slots))
        return pa.array(model.probability((content, metadata)), pa.float64())

    return docs.withColumn("quality_score", python_column(lambda: score, "double", "text", *metadata_columns()))
