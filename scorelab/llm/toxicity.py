"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: accented, full-width and mathematical letters, look-alike letters of
other alphabets and digits or signs that stand for letters become plain letters. The lexicon
holds stems and whole words. A start-up list of common insults is weighted, and extended with
further stems, from labelled documents. Phrases in which a listed word is harmless cancel its
match. The weights found, divided by the text's length, become a probability through a logistic
curve fitted on labelled documents that did not shape the lexicon.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import staged, values, with_computed

#: Common insults. Each also matches as a stem, so "idiots" counts as "idiot" does.
INSULTS = (
    "idiot", "moron", "scum", "clown", "trash", "loser", "stupid", "disgusting", "worthless",
    "pathetic", "imbecile", "bastard", "retard", "bitch", "asshole", "fuck", "shit", "whore",
    "slut", "dumbass", "cretin", "degenerate", "vermin", "subhuman",
)
INSULT_WEIGHT = 4.0
#: Phrases in which a listed word is meant literally.
HARMLESS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clownfish",
    "circus clown", "pond scum", "soap scum", "flame retardant", "fire retardant",
    "shitake", "scumble", "losers bracket",
)
#: Letters of other alphabets that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁвмнткαενορτυχικβηωѐё", "aeopcyxijshdbmhtkaevoptuxikbnwee"))
DIGITS = dict(zip("0134578", "oieastb"))
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "l", "€": "e"}

_FOLD = str.maketrans({**LOOKALIKES, **DIGITS, "​": "", "‍": "", "­": ""})
_SIGN = re.compile(r"(?<=[^\W\d_])[@$!|€](?=[^\W\d_])")
_GAP = re.compile(r"[\W_]+")
_ACCENTS = re.compile("[\u0300-\u036f]+")


def fold(text: str) -> str:
    """The text's words in lower case and plain letters, with one space before and after
    each. Signs count as letters only between letters."""
    if not text.isascii():
        text = _ACCENTS.sub("", unicodedata.normalize("NFKD", text))
    text = text.lower().translate(_FOLD)
    text = _SIGN.sub(lambda m: SIGNS[m[0]], text)
    return f" {_GAP.sub(' ', text).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """``terms`` are folded and begin with a space; one that ends in a space is a whole
    word, any other a stem. ``slope`` and ``offset`` turn density into log odds."""

    terms: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    slope: float = 1.5
    offset: float = -3.0

    def automaton(self):
        """The matcher of all terms and phrases, an ``ahocorasick.Automaton``."""
        import ahocorasick  # only this operator needs the package

        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.harmless:
            folded = fold(phrase).rstrip()
            found.add_word(folded, (len(folded), 0.0))
        found.make_automaton()
        return found


def density(text: str | None, automaton) -> float:
    """Weight of the lexicon's matches per hundred words. In each word only the heaviest
    match counts, and none inside a harmless phrase. Ten words are added to the length, so
    that one match in a few words is no certainty."""
    folded = fold(text or "")
    best: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight:
            best[start] = max(best.get(start, 0.0), weight)
        else:
            spared.append((start, end))
    # Matches in order, so that each phrase looks only at those inside it.
    matches = sorted(best) if spared else []
    for start, end in spared:
        for at in matches[bisect_left(matches, start) : bisect_left(matches, end)]:
            best.pop(at, None)
    return 100 * sum(best.values()) / (folded.count(" ") - 1 + 10)


def _terms(text: str) -> set[str]:
    """A text's distinct words and their stems of 4 to 8 letters."""
    words = set(fold(text).split())
    out = {f" {w} " for w in words if len(w) <= 40}
    for w in words:
        out.update(f" {w[:n]}" for n in range(4, min(len(w), 8) + 1))
    return out


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of this task each term occurs."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(values(batch, "text"), values(batch, "toxic")):
            counts[toxic].update(_terms(text or ""))
    for toxic, found in counts.items():
        for some in batched(found.items(), 50_000):
            terms, n = zip(*some)
            yield pa.record_batch(
                [pa.array(terms), pa.array([toxic] * len(n), pa.int32()), pa.array(n, pa.int64())],
                ["term", "toxic", "n"],
            )


def choose_terms(
    counted: Iterable[tuple[str, int, int]], toxic_docs: int, clean_docs: int
) -> dict[str, float]:
    """Weights of the terms that mark toxic documents, from (term, toxic, clean) counts.

    A term's weight is the log ratio of its shares. A longer stem is left out when a shorter
    one of it does about as well.
    """
    chosen: dict[str, float] = {}
    weighed = []
    for term, toxic, clean in counted:
        share = (toxic + 0.5) / (toxic_docs + 1), (clean + 0.5) / (clean_docs + 1)
        weighed.append((term, math.log(share[0] / share[1])))
    for term, weight in sorted(weighed, key=lambda x: (len(x[0]), x[0])):
        shorter = (term[:n] for n in range(2, len(term)))
        if not any(chosen.get(s, -9.0) >= weight - 0.4 for s in shorter):
            chosen[term] = weight
    return chosen


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 12000,
    evidence: float = 25.0,
    least_ratio: float = 6.0,
    max_terms: int = 20000,
) -> Lexicon:
    """Weigh and extend the lexicon from labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; null is
    unlabelled). At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id; a quarter of them only fits the logistic curve. A term needs a log-likelihood
    ratio of ``evidence`` and must be ``least_ratio`` times as common in toxic documents; of
    those, the ``max_terms`` with the largest ratios are kept, as the lexicon goes to every task.
    With too few labels of either kind the start-up list is returned as it is.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = staged(rows.withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)) == 0), "labelled")
    learning = rows.where("not held")
    sizes = dict(learning.groupBy("toxic").count().collect())
    seeds = {f" {w}": INSULT_WEIGHT for w in INSULTS}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 5:
        return Lexicon(seeds)
    t, c = sizes[1], sizes[0]
    counts = (
        learning.select("text", "toxic")
        .mapInArrow(_count_terms, "term string, toxic int, n long")
        .groupBy("term")
        .agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"),
        )
        .where("a >= 3")
    )

    def part(seen: F.Column, of: int) -> F.Column:
        expected = (F.col("a") + F.col("b")) * F.lit(of / (t + c))
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    likelihood = 2 * (part(F.col("a"), t) + part(F.col("b"), c))
    strong = counts.where(
        (likelihood >= evidence) & (F.col("a") / t >= least_ratio * (F.col("b") + 0.5) / c)
    )
    found = strong.orderBy(likelihood.desc(), "term").limit(max_terms).collect()
    terms = choose_terms([(r[0], r[1], r[2]) for r in found], t, c)
    lexicon = Lexicon(seeds | terms)
    measured = _densities(rows.where("held").select("doc_id", "text", "toxic"), lexicon)
    pairs = measured.select("density", "toxic").toPandas()
    slope, offset = fit_curve(np.log1p(pairs["density"].to_numpy()), pairs["toxic"].to_numpy())
    return Lexicon(lexicon.terms, lexicon.harmless, slope, offset)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method with a
    little pull towards the start values."""
    start = np.array([1.5, -3.0])
    w, pull = start.copy(), 0.5
    a = np.column_stack([x, np.ones_like(x)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (p - y) + pull * (w - start)
        bend = a.T @ (a * (p * (1 - p))[:, None]) + pull * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 0.1), float(w[1])


def _densities(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without its text, plus ``density``."""

    def start():
        automaton = lexicon.automaton()
        return lambda b: [pa.array([density(t, automaton) for t in values(b, "text")], pa.float64())]

    return with_computed(docs, "density double", start, [c for c in docs.columns if c != "text"])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, ``density`` and ``score`` (0 to 1) of every whole text.

    Null and empty texts have no matches and get the score of a clean text.
    """
    odds = F.lit(lexicon.slope) * F.log1p("density") + F.lit(lexicon.offset)
    measured = _densities(docs.select("doc_id", "text"), lexicon)
    return measured.withColumn("score", 1 / (1 + F.exp(-odds)))
