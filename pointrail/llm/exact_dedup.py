"""Exact deduplication by three-phase salted aggregation, using only DataFrame operations.

Duplicates are aggregated within each input partition, then by digest and salt, and finally across
salts. However often a text is duplicated, the final aggregation sees it at most once per salt.
Every phase groups by the full text as well as its digest, so hash collisions never merge
different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, spark_partition_id

from pointrail.llm.corpus import deduplicate_by_doc_id, select_id_and_text, only
from pointrail.plans.joins import salted_join
from pointrail.plans.workspace import stored

SALT_BUCKETS = 64

DigestFunction = Callable[[Column], Column]

# DuckDB equivalent of find_exact_duplicates on the ``documents`` table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = SALT_BUCKETS, digest: DigestFunction = sha256
) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every document.

    Null text is treated as empty. Texts are compared in full, other columns are ignored, and empty
    input produces empty output. Rows with a null id are dropped, and rows sharing an id count as
    one document.
    """
    texts = _with_digest(deduplicate_by_doc_id(docs), digest)
    groups = _duplicate_groups(texts, salts)
    if groups.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        # No hash collisions, so join on the digest alone to avoid shuffling the text again.
        members = stored(texts.drop("text"), "text-digests")
        join_keys = ["digest"]
    else:
        group_texts = texts.select(col("doc_id").alias("keep_id"), "text")
        members = texts
        join_keys = ["digest", "text"]
        groups = groups.join(group_texts, "keep_id")
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return salted_join(members, groups, join_keys, "doc_id").select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALT_BUCKETS) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    groups = _duplicate_groups(_with_digest(docs, sha256), salts)
    return only(docs, groups.select(col("keep_id").alias("doc_id")))


def _with_digest(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    return select_id_and_text(docs).withColumn("digest", digest(col("text")))


def _duplicate_groups(texts: DataFrame, salts: int) -> DataFrame:
    # All rows in a partition share one salt, so the partial aggregation before the first shuffle
    # deduplicates locally, leaving one row per distinct text in each partition.
    salted = texts.withColumn("salt", spark_partition_id() % salts)
    salted_groups = salted.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = salted_groups.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return stored(groups.drop("text"), "text-groups")
