"""From raw documents to a sharded training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one adds each document's shard. :func:`run` writes every
stage's result to the shared work folder and hands it on, so a lost executor never costs
more than one stage. Rows without an id, with null or empty texts and with further columns
pass through all stages like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm.cotraining import fit_quality, score_quality
from scorelab.llm.decontamination import remove_leaks
from scorelab.llm.jobs import from_file
from scorelab.llm.mixing import mix_sources
from scorelab.llm.near_duplicates import near_duplicate_groups
from scorelab.llm.resharding import plan_resharding
from scorelab.llm.staging import by_shuffle, staged
from scorelab.session import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained classifiers take for good ones."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which no two rows share: the id, or for rows whose id is missing
    or repeated a number beyond all ids."""
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id")
    unclear = staged(unclear, "unclear_ids")
    if not unclear.limit(1).count():
        return docs.withColumn("_key", F.col("doc_id"))
    same = docs["doc_id"].eqNullSafe(unclear["doc_id"])
    numbered = docs.join(unclear, same, "left_semi").withColumn("_key", F.lit(1 << 62) + F.monotonically_increasing_id())
    return docs.join(unclear, same, "left_anti").withColumn("_key", F.col("doc_id")).unionByName(staged(numbered, "unclear"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates on five-word shingles: that with the
    smallest id, or one without an id of its own if there is no other."""
    rows = told_apart(docs)
    groups = near_duplicate_groups(rows.select(F.col("_key").alias("doc_id"), "text"))
    surplus = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key"))
    return rows.join(by_shuffle(surplus), "_key", "left_anti").select(*docs.columns)


def cut_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that also stand in benchmark items."""
    cleaned = remove_leaks(docs, read_table(spark, data_dir, "benchmark"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return cleaned


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh as the root of their sizes."""
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard`` of 16 nearly equal ones."""
    plan = plan_resharding(docs.withColumn("_old_shard", from_file()), "_old_shard", 16)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    return plan.write(fresh_dir(spark, "shards")).select(*kept, "shard")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", cut_test_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus")
    return docs
