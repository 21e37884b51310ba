"""How text filters interact: what each of them removes in every possible order.

Each document gets the letters of the filters that it fails. Documents with the same letters
behave alike in any order, so only their counts go on: at most 32 cells for each part of the
corpus. A cell folds across the array of all 120 orders, which travels in the plan, and gives
600 structs, one per order and step, weighted by its counts. The cells' structs are then added
element by element.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import staged

FILTERS = "ABCDE"
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_STEP = ", ".join(["letter string", *(f"{c} bigint" for c in _COUNTS)])
_WHITE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, repetitive, shouting, symbols."""
    words = F.array_remove(F.split(text, _WHITE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the letters of the filters that a document fails.

    E fails on a text that a smaller doc_id has too. Null texts count as empty, a null part as
    the empty string. A row without an id neither repeats others nor is repeated; rows that
    repeat an id are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    letters = [F.when(fails, F.lit(x)).otherwise("") for x, fails in text_failures(text).items()]
    rows = staged(
        docs.select(
            "doc_id",
            F.coalesce(part, F.lit("")).alias("part"),
            F.concat(*letters).alias("failed"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        ),
        "failures",
    )
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    again = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.concat("failed", F.when(again, "E").otherwise("")).alias("failed")
    )


def _fold(order: Column) -> Column:
    """One cell's five steps in ``order``: documents stay until the first filter they fail."""

    def step(state: Column, at: Column) -> Column:
        letter = F.substring(order, at, F.lit(1))
        fails = F.contains(F.col("failed"), letter)

        def rows(condition: Column, count: str = "n") -> Column:
            return F.when(condition, F.col(count)).otherwise(F.lit(0)).cast("bigint")

        here = F.struct(
            letter.alias("letter"),
            rows(state.left & ~fails).alias("kept"),
            rows(state.left & fails).alias("removed"),
            rows(~state.left & fails).alias("redundant"),
            rows(F.col("failed") == letter).alias("unique_fails"),
            rows(state.left & fails, "good").alias("good_lost"),
            rows(state.left & fails, "toxic").alias("toxic_lost"),
        )
        return F.struct((state.left & ~fails).alias("left"), F.concat(state.steps, F.array(here)).alias("steps"))

    start = F.struct(F.lit(True).alias("left"), F.array().cast(f"array<struct<{_STEP.replace(' ', ':').replace(',:', ',')}>>").alias("steps"))
    places = F.array(*[F.lit(k + 1) for k in range(len(FILTERS))])
    return F.aggregate(places, start, step, lambda state: state.steps)


def audit_orders(failed: DataFrame, orders: Sequence[str] | None = None) -> DataFrame:
    """Counts per part, order and step from ``part``, ``failed`` and the flags ``good`` and
    ``toxic`` (0 or 1) of each document. An empty table gives no rows."""
    orders = orders or ["".join(p) for p in permutations(FILTERS)]
    every = F.split(F.lit(" ".join(orders)), " ")
    cells = failed.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    folded = cells.select("part", F.flatten(F.transform(every, _fold)).alias("steps"))

    def added(a: Column, b: Column) -> Column:
        return F.struct(a.letter.alias("letter"), *[(a[c] + b[c]).alias(c) for c in _COUNTS])

    parts = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    rest = F.slice("cells", F.lit(2), F.size("cells") - 1)
    merged = F.aggregate(rest, F.col("cells")[0], lambda a, b: F.zip_with(a, b, added))
    parts = parts.select("part", merged.alias("steps"))

    def removed_by(letter: Column) -> Column:
        return F.aggregate("steps", F.lit(0).cast("bigint"), lambda t, s: t + F.when(s.letter == letter, s.removed).otherwise(0))

    letters = F.array(*[F.lit(x) for x in FILTERS])
    shares = F.map_from_arrays(letters, F.transform(letters, removed_by))
    rows = parts.select("part", shares.alias("shares"), F.posexplode("steps").alias("at", "s"))
    order = F.element_at(every, (F.floor(F.col("at") / len(FILTERS)) + 1).cast("int"))
    return rows.select(
        "part",
        order.alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"),
        *[F.col("s")[c].alias(c) for c in _COUNTS],
        F.element_at("shares", F.col("s.letter")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """:func:`audit_orders` of ``docs``, with ``good`` and ``toxic`` from ``labels`` (doc_id,
    quality, toxic). Documents without a label count as neither; of several, the highest does."""
    flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return audit_orders(failed_filters(docs, part).join(flags, "doc_id", "left").na.fill(0, ["good", "toxic"]))
