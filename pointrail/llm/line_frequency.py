"""Quality rules: remove per-host boilerplate lines and drop documents left with too little text.

Menus, cookie notices and footers recur on many pages of one host. Each line is normalised (A-Z
lowercased, digits mapped to 0, whitespace collapsed) and hashed, and its document frequency is
computed per host. Exact duplicate documents count once, so a frequently copied page is not removed
as boilerplate before deduplication can keep one copy. Evaluation scans the texts once and shuffles
only hashes, with pre-aggregation and salting to handle skew from a dominant host or line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from pointrail.llm.batches import (
    Batches,
    count_per_row,
    list_array,
    parent_indices,
    split_batches,
    struct_array,
)
from pointrail.llm.corpus import (
    join_as_struct,
    deduplicate_by_doc_id,
    select_id_and_text,
    ensure_parallelism,
    replace_text,
)
from pointrail.llm.words import (
    LOWER_CASE,
    SPACE,
    Words,
    hash_with_positions,
    sequence_hashes,
    window_hashes,
)
from pointrail.plans.joins import salted_join
from pointrail.plans.workspace import scratch, stored

SYMBOLS = b"#*$%&|<>"

_NORMALIZATION_TABLE = LOWER_CASE.translate(bytes.maketrans(b"123456789", b"0" * 9))
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_PROFILE_SCHEMA = (
    "doc_id long, host long, content long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, lines array<struct<line: long, words: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line and document filtering.

    A line is removed if it appears in more than ``max_line_share`` of its host's documents. That
    threshold is at least ``min_line_documents``, to avoid over-filtering small hosts, and at most
    ``max_line_documents``. A document fails the base checks if it has fewer than ``min_words``
    words, or if more than ``max_repeat_percent`` of them are covered by repeated n-grams of
    ``repeat_words`` words. It is flagged as ``depleted`` if line removal leaves fewer than
    ``min_words`` words or less than ``min_left_percent`` of its original word count.
    """

    max_line_share: float = 0.01
    min_line_documents: int = 5
    max_line_documents: int = 1_000
    min_words: int = 10
    repeat_words: int = 5
    max_repeat_percent: int = 20
    min_left_percent: int = 20


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str | Column = "source"
) -> DataFrame:
    """Compute quality metrics and determine which documents and lines to keep.

    Returns ``doc_id``; ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``;
    ``base_failed`` and ``kept``; ``removed_lines`` (zero-based indices), ``n_words_left`` and
    ``depleted``. Words are split on ASCII whitespace, and lines on line feeds.

    Null text is treated as empty and therefore fails. Null hosts are grouped as one host. Blank
    lines are kept. Texts are never truncated, other columns are ignored, and empty input produces
    empty output. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _evaluate_rules(deduplicate_by_doc_id(docs), rules, host)


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str | Column = "source"
) -> DataFrame:
    """Return documents that pass :func:`evaluate_document_quality`, with boilerplate removed.

    All columns are preserved regardless of name; ``n_chars`` is recomputed if present.
    """
    docs = deduplicate_by_doc_id(docs)
    passing_docs = (
        _evaluate_rules(docs, rules, host)
        .where("kept")
        .select("doc_id", "removed_lines")
    )
    joined, result_col = join_as_struct(docs, passing_docs)
    remove_lines_udf = arrow_udf(_remove_lines, "string")
    return replace_text(
        joined, remove_lines_udf("text", col(result_col)["removed_lines"])
    ).drop(result_col)


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, host: str | Column
) -> DataFrame:
    hash_cols = xxhash64(host).alias("host"), xxhash64("text").alias("content")
    texts = ensure_parallelism(select_id_and_text(docs, *hash_cols))
    n_words = col("n_words")
    n_remaining = col("n_words") - coalesce("removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_remaining < n_words) & (
        (n_remaining < rules.min_words)
        | (100 * n_remaining < rules.min_left_percent * n_words)
    )
    with scratch(docs.sparkSession, "line-frequency") as materialize:
        profiles = materialize(
            texts.mapInArrow(
                partial(_profile_batches, rules.repeat_words), _PROFILE_SCHEMA
            )
        )
        lines = (
            profiles.select("doc_id", "host", "content", posexplode("lines"))
            .select("doc_id", "host", "content", "pos", "col.*")
            .where(col("words") > 0)
        )
        frequent_lines = materialize(_frequent_lines(lines, profiles, rules))
        removals = (
            salted_join(lines, frequent_lines, ["host", "line"], "doc_id")
            .groupBy("doc_id")
            .agg(
                collect_list("pos").alias("removed"),
                F.sum("words").alias("removed_words"),
            )
        )
        results = profiles.join(removals, "doc_id", "left").select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & ~depleted).alias("kept"),
            coalesce(sort_array("removed"), array()).alias("removed_lines"),
            n_remaining.alias("n_words_left"),
            depleted.alias("depleted"),
        )
        return stored(results, "quality-verdicts")


def _frequent_lines(
    lines: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    host_sizes = profiles.groupBy("host").agg(
        count_distinct("content").alias("host_size")
    )
    doc_frequencies = (
        lines.groupBy("host", "line")
        .agg(count_distinct("content").alias("n_documents"))
        .where(col("n_documents") > rules.min_line_documents)
    )
    threshold = least(
        col("host_size") * rules.max_line_share, lit(rules.max_line_documents)
    )
    return (
        salted_join(doc_frequencies, host_sizes, ["host"], "line")
        .where(col("n_documents") > threshold)
        .select("host", "line")
    )


def _profile_batches(repeat_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        text_bytes = np.frombuffer(words.data, np.uint8)
        is_symbol = np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
        is_space_or_continuation = (text_bytes == SPACE) | (text_bytes & 0xC0 == 0x80)
        word_chars = np.diff(words.text_offsets) - count_per_row(
            is_space_or_continuation, words.text_offsets
        )

        lines = pc.split_pattern(batch["text"], "\n")
        line_offsets = lines.offsets.to_numpy()
        normalized_words = Words(lines.values, _NORMALIZATION_TABLE)
        line_hashes = sequence_hashes(
            normalized_words.hashes, normalized_words.offsets
        ).view(np.int64)
        is_duplicate_line = _is_duplicate_in_row(lines.values, line_offsets) & (
            normalized_words.counts > 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "host": batch["host"],
                "content": batch["content"],
                "n_words": words.counts,
                "word_chars": word_chars,
                "n_symbols": count_per_row(is_symbol, words.text_offsets),
                "n_dup_lines": count_per_row(is_duplicate_line, line_offsets),
                "n_repeat_words": _count_repeated_ngram_words(words, repeat_words),
                "lines": list_array(
                    struct_array(line=line_hashes, words=normalized_words.counts),
                    line_offsets,
                ),
            }
        )


def _is_duplicate_in_row(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that duplicate an earlier value in the same row."""
    codes = values.dictionary_encode().indices.to_numpy()
    return pd.Index(parent_indices(offsets) * len(values) + codes).duplicated()


def _count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts, offsets = words.window_starts(ngram_size)
    ngram_hashes = hash_with_positions(
        window_hashes(words.hashes, ngram_size)[starts], parent_indices(offsets)
    )
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(ngram_size):
        is_covered[repeated_starts + offset] = True
    return count_per_row(is_covered, words.offsets)


def _remove_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def drop_lines(text: str, line_indices: set[int]) -> str:
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in line_indices
        )

    cleaned_texts = (
        drop_lines(text.as_py(), set(line_indices)) if line_indices else text.as_py()
        for text, line_indices in zip(texts, removed.to_pylist())
    )
    return pa.array(cleaned_texts, pa.string(), size=len(texts))
