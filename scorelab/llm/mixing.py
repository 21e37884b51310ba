"""Repeat and drop documents so that sources reach their target shares.

Each source has a mean repetition rate: its target bytes over its own bytes. A document's
number of copies is Poisson with that mean, found by inverting the distribution at a
uniform number hashed from the document, so a rerun draws the same copies on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import staged


def uniform(*cols: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends only on the values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the tail is negligible.

    Summed from logarithms, so that high rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(
            log_p.alias("log_p"), F.concat(state["steps"], F.array(total)).alias("steps")
        )

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per source: its bytes, target share and mean repetition rate.

    ``weights`` gives relative target shares by source (a source it lacks gets none).
    Without it, shares follow bytes to the power ``temperature``, which lifts small sources.
    The mix keeps the corpus size. Null is a source of its own.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double") + 1
    sources = docs.groupBy(F.col(source_col).alias("_source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(temperature))
    else:
        table = F.create_map(*[F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))])
        weight = F.coalesce(table[F.col("_source")], F.lit(0.0))
    sources = staged(sources.withColumn("weight", weight), "sources")
    total, weighed = sources.agg(F.sum("bytes"), F.sum("weight")).first()
    if total and not weighed:
        raise ValueError("no source of this table has a weight")
    share = F.col("weight") / F.lit(weighed or 1.0)
    return sources.select(
        "_source", "bytes", share.alias("share"), (share * F.lit(total or 0.0) / F.col("bytes")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 29,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mixed corpus in a globally shuffled order: the columns of ``docs`` plus
    ``copy_no`` (from 1) and ``source_rate``.

    Rows equal in id and text get equal counts. Null and empty texts are mixed like others,
    an empty table stays empty. Columns called ``copy_no`` or ``source_rate`` are replaced.
    """
    docs = docs.drop("copy_no", "source_rate")
    rates = source_rates(docs, weights, temperature, source_col, text_col)
    steps = F.when(F.col("rate") > 0, poisson_steps(F.col("rate"))).otherwise(F.array(F.lit(1.0)))
    rates = staged(rates.select("_source", F.col("rate").alias("source_rate"), steps.alias("_steps")), "rates")
    drawn = docs.join(rates, docs[source_col].eqNullSafe(rates["_source"])).withColumn(
        "_u", uniform(id_col, text_col, seed=seed)
    )
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("_u")))
    mixed = (
        drawn.withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*docs.columns, "source_rate", F.explode(F.sequence(F.lit(1), "_copies")).alias("copy_no"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), id_col, text_col, "copy_no"))
    )
    return mixed.repartition("_place").sortWithinPartitions("_place").drop("_place")
