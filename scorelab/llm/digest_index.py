"""Exact duplicates by a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per text seen so
far. New documents are grouped by digest, compared with the index in a sort-merge anti join,
for which only their own digests move, and what is unseen is appended. The table's folder
outlives the session: opening it again goes on with it.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm.staging import staged

TEXTS_PER_BUCKET = 4_000_000
#: Groups with more rows than this, and than this share of all rows, are joined by broadcast:
#: at most 100,000 digests can be that frequent.
HOT_ROWS, HOT_SHARE = 50_000, 1e-5
_FIRST = -(2**63)


def normalised(text: Column | str) -> Column:
    """The text with A to Z in lower case and all else kept; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 ``digest`` of the normalised text and ``row``, which tells rows
    of one id apart. Written once, so that texts are read a single time."""
    digest = F.unhex(F.sha2(normalised("text").cast("binary"), 256))
    return staged(docs.select("doc_id", digest.alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")


def newest_first(digests: DataFrame, deliveries: int) -> list[DataFrame]:
    """The rows in about equal deliveries of falling ids, rows without an id last. Added in
    this order, the largest id of each text is the one that the index keeps."""
    cuts = [k / deliveries for k in range(1, deliveries)]
    found = digests.agg(F.percentile_approx("doc_id", cuts or [0.5], 1000)).first()[0] if cuts else None
    age = F.coalesce("doc_id", F.lit(_FIRST))
    bounds = [None, *sorted(set(found or []), reverse=True), None]
    parts = []
    for upper, lower in zip(bounds, bounds[1:]):
        part = digests if upper is None else digests.where(age < upper)
        parts.append(part if lower is None else part.where(age >= lower))
    return parts


class DigestIndex:
    """The texts seen so far, in a bucketed table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, expected_texts: int = 0):
        self.spark, self.path = spark, path
        # As many buckets as shuffles have partitions: a task then writes one file, not many.
        self.buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected_texts // TEXTS_PER_BUCKET)
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        """``digest`` and the ``doc_id`` that stands for it."""
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """One row, that with the largest id, for each digest that the index lacks."""
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        return groups.repartition(self.buckets, "digest").join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append what is new in ``digests``. Adding the same rows again changes nothing."""
        self.unseen(digests).select("digest", "doc_id").write.insertInto(self.table)

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Each row of ``digests``, all added before, with ``keep_id``, the indexed document of
        its text, ``group_size``, the rows of that text in ``digests``, and ``kept``.

        Exactly one row per text is kept, also among rows that repeat an id or have none; no
        row is, if an earlier delivery already brought the text under another id.
        """
        age = F.coalesce("doc_id", F.lit(_FIRST))
        groups = digests.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.max("doc_id").alias("top_id"), F.max_by("row", age).alias("top_row")
        )
        entries = self.entries().withColumnRenamed("doc_id", "keep_id").hint("merge")
        groups = staged(groups.repartition(self.buckets, "digest").join(entries, "digest"), "groups")
        least = max(HOT_ROWS, int(digests.count() * HOT_SHARE))
        hot = F.broadcast(groups.where(F.col("group_size") > least))
        frequent = digests.join(hot, "digest")
        others = digests.join(hot.select("digest"), "digest", "left_anti").join(
            groups.where(F.col("group_size") <= least), "digest"
        )
        kept = F.col("keep_id").eqNullSafe(F.col("top_id")) & (F.col("row") == F.col("top_row"))
        return frequent.unionByName(others).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
