"""The operators applied to whole tables: each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm.captures import archive_pages
from scorelab.llm.class_model import fit_class_model, score_texts
from scorelab.llm.cotraining import fit_quality, score_quality
from scorelab.llm.decontamination import find_leaks, hit_words
from scorelab.llm.digest_index import DigestIndex, newest_first, text_digests
from scorelab.llm.extraction import extract_main_text
from scorelab.llm.filter_audit import audit_filters
from scorelab.llm.mixing import mix_sources
from scorelab.llm.near_duplicates import near_duplicate_groups
from scorelab.llm.permutation_index import nearest_vectors
from scorelab.llm.resharding import plan_resharding
from scorelab.llm.toxicity import fit_lexicon, score_toxicity
from scorelab.session import fresh_dir, read_table

OLD_SHARDS = 24


def id_fold(folds: int = 5) -> Column:
    """A document's fold, from the CRC-32 of its id written in decimal."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, quality_score (0 to 1) and kept."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text", "source", "lang"), model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with one fold of five held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(id_fold() != 0)
    scored = score_toxicity(docs, fit_lexicon(docs, labels))
    return scored.select(
        "doc_id",
        (id_fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "density",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources mixed to the square root of their sizes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def from_file(shards: int = OLD_SHARDS) -> Column:
    """The present shard of a row: its table's files, dealt to a fixed number of shards."""
    return F.pmod(F.xxhash64(F.input_file_name()), F.lit(shards)).cast("int")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes, read from the new layout."""
    docs = read_table(spark, data_dir, "documents").withColumn("old_shard", from_file())
    plan = plan_resharding(docs, "old_shard", 16)
    rows = plan.write(fresh_dir(spark, "shards")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "old_shard",
        "shard",
        "_bundle",
        "_first",
    )
    return plan.slots(rows, ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    return archive_pages(read_table(spark, data_dir, "pages")).read_all()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: how many of its words they cover, from which
    items, with a digest of the items' ids."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = find_leaks(docs, items, ["doc_id"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "hits",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, with one fold of five held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_class_model(docs.where(id_fold() != 1))
    scored = score_texts(docs, model, ["doc_id"])
    return scored.select(
        "doc_id",
        (id_fold() == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / F.col("n_tokens")).alias("log10_perplexity"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles; the smallest id of a
    group is kept."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stands for each text, by an index filled newest documents first."""
    docs = read_table(spark, data_dir, "documents")
    index = DigestIndex(spark, fresh_dir(spark, "digest_index"), docs.count())
    digests = text_digests(docs)
    for delivery in newest_first(digests, 2):
        index.add(delivery)
    found = index.resolve(digests)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
