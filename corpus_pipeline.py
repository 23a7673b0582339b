"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. Edge cases follow the operators' documented behaviour: rows
with a null id are dropped, rows sharing an id are one document, null text is treated as empty,
extra columns pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointrail.llm.corpus import read_documents
from pointrail.llm.exact_dedup import drop_exact_duplicates
from pointrail.llm.line_frequency import filter_documents
from pointrail.llm.near_dedup import drop_near_copies
from pointrail.llm.queries import packed_pieces
from pointrail.llm.suffix_dedup import remove_repeated_passages
from pointrail.plans.workspace import scratch, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents."""
    return filter_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_copies(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every passage of 50 words or more."""
    return remove_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per chunk with its ids."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. Only the final output is retained.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch(spark, "corpus-pipeline") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), last_name)
