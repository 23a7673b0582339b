"""Helpers for the documents table: an integer ``doc_id``, ``text`` and any extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    row_number,
    struct,
    to_json,
)

from pointrail.plans.tasks import estimate_size_bytes
from pointrail.sources.inputs import table_path

# Spark's minimum input split size. A table with fewer bytes per core would leave cores idle.
_SCAN_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped because results could not reference them. For duplicate ids,
    the row with the lexicographically greatest text is kept. Ids are counted first to avoid
    shuffling the text when they are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    max_rows_per_id = docs.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    if (max_rows_per_id or 0) <= 1:
        return docs
    window = Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    rank = _unused_column_name(docs)
    return (
        docs.withColumn(rank, row_number().over(window))
        .filter(col(rank) == 1)
        .drop(rank)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (never null) and ``extra_cols`` to avoid name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if the input is too small to give every core a scan task."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(docs) < n_cores * _SCAN_BYTES_PER_CORE
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def join_as_struct(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> tuple[DataFrame, str]:
    """Join ``results`` on ``doc_id`` as a struct column; return the DataFrame and the column name.

    Results grow with the corpus and their compressed size is a poor estimate, so a sort-merge join
    hint prevents a broadcast and keeps the plan the same at every scale.
    """
    name = _unused_column_name(docs)
    struct_df = results.select(struct("*").alias(name)).hint("merge")
    return docs.join(struct_df, col("doc_id") == col(name)["doc_id"], how), name


def only(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``selected_ids`` on ``doc_id``, preserving column order."""
    return join_as_struct(docs, selected_ids.select("doc_id"), "left_semi")[0]


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def _unused_column_name(docs: DataFrame) -> str:
    existing_names = {column.lower() for column in docs.columns}
    name = "_found"
    while name in existing_names:
        name += "_"
    return name
