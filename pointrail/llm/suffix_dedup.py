"""Deduplicate passages with a sparse word-level suffix array.

1. Only suffixes that start at minimisers are retained: in every window of ``min_words`` words, the
   one whose first ``key_words`` words have the lowest hash. The choice depends only on content, so
   all copies of a window retain the same suffix.
2. The suffixes are globally sorted by that hash and then by their position in the corpus. Range
   partitioning avoids skew even for the most frequent passage. A suffix that shares its key with
   an adjacent suffix is a seed.
3. Each seed is compared with its predecessor, and the match is extended word by word to the left
   and right. The few windows that the predecessor does not share are looked up among the other
   seeds, so no duplicate is missed when a third text sorts in between.
4. A document's overlapping matches are merged into maximal passages and removed.

The result is equivalent to comparing all windows: a word is removed if it lies in a window that
also occurs in a document with a smaller id or earlier in the same one. Words are compared by hash.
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
from pyspark.sql.functions import arrow_udf, col, collect_list, count, struct

from pointrail.llm.batches import (
    SLICE_BYTES,
    Batches,
    binary_array,
    byte_lengths,
    columns,
    flatten_bytes,
    list_array,
    counts_to_offsets,
    parent_indices,
    pack_rows,
    slices_by_weight,
    concat_ranges,
    run_offsets,
    split_batches,
    struct_array,
    unpack_rows,
    align_batches_to_keys,
)
from pointrail.llm.corpus import (
    join_as_struct,
    deduplicate_by_doc_id,
    select_id_and_text,
    ensure_parallelism,
    replace_text,
)
from pointrail.llm.words import (
    Words,
    mix64,
    hash_with_positions,
    window_hashes,
    window_minima,
)
from pointrail.plans.joins import salted_join
from pointrail.plans.workspace import scratch, stored

_SUFFIX_ORDER = ("key", "doc_id", "position")
_SUFFIX_SCHEMA = (
    "key long, doc_id long, position int, reach_left short, reach_right short"
)
_SEED_CONTEXT_SCHEMA = "key long, part long, doc_id long, position int, flanks binary"
_MATCH_SCHEMA = "doc_id long, start long, end long, key long, window long"
_REMOVAL_SCHEMA = (
    "text string, n_words long, n_removed_words long, "
    "removed_spans array<struct<start: long, end: long>>"
)

# The ``part`` value for a run of equal keys that is compared without being split.
_UNSPLIT_PART = 0


@dataclass(frozen=True)
class PassageSettings:
    """Settings for the minimum duplicate length and the sparsity of the suffix array.

    ``min_words`` is the length of the shortest passage that is removed. The other two affect only
    performance: about ``2 / (min_words - key_words + 2)`` of all suffixes are retained, and a task
    compares at most ``run_limit`` seeds with the same key together.
    """

    min_words: int = 50
    key_words: int = 20
    run_limit: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.key_words < self.min_words:
            raise ValueError("key_words must lie between 0 and min_words")

    @property
    def flank(self) -> int:
        """The number of words in a window outside the suffix's key."""
        return self.min_words - self.key_words


def find_repeated_passages(
    docs: DataFrame, passages: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove all but the first occurrence of each passage, and report the removed spans.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` (before removal), ``n_removed_words``
    and ``removed_spans`` (half-open ranges of zero-based word indices) for every document. Words
    are split on ASCII whitespace and compared verbatim. A span's trailing whitespace is removed
    with it.

    Null, empty and short texts are returned unchanged. Texts are never truncated, other columns
    are ignored, and empty input returns no rows. Rows with a null ``doc_id`` are dropped, and the
    rest are deduplicated by ``doc_id``.
    """
    joined, result_name = _with_removal_results(
        deduplicate_by_doc_id(docs).select("doc_id", "text"), passages
    )
    return joined.select(col("doc_id").cast("long"), f"{result_name}.*")


def remove_repeated_passages(
    docs: DataFrame, passages: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove passages as in :func:`find_repeated_passages`, dropping documents that become empty.

    All columns are preserved, regardless of name; ``n_chars`` is recomputed if present.
    """
    joined, result_name = _with_removal_results(deduplicate_by_doc_id(docs), passages)
    result = col(result_name)
    is_kept = (result["n_removed_words"] == 0) | (
        result["n_removed_words"] < result["n_words"]
    )
    return replace_text(joined.where(is_kept), result["text"]).drop(result_name)


def _with_removal_results(
    docs: DataFrame, passages: PassageSettings
) -> tuple[DataFrame, str]:
    joined, name = join_as_struct(
        docs, _matches(select_id_and_text(docs), passages), "left"
    )
    return (
        joined.withColumn(name, _remove_passages(col("text"), col(name)["spans"])),
        name,
    )


def _matches(texts: DataFrame, passages: PassageSettings) -> DataFrame:
    """Return the duplicate word ``spans`` of each document that has any. Spans may overlap."""
    with scratch(texts.sparkSession, "passage-seeds") as checkpoint:
        with scratch(texts.sparkSession, "sparse-suffixes") as checkpoint_suffixes:
            suffixes = ensure_parallelism(texts).mapInArrow(
                partial(_extract_suffixes, passages), _SUFFIX_SCHEMA
            )
            seeds = checkpoint(
                checkpoint_suffixes(suffixes)
                .repartitionByRange(*_SUFFIX_ORDER)
                .sortWithinPartitions(*_SUFFIX_ORDER)
                .mapInArrow(
                    partial(_find_seeds, passages), f"{_SUFFIX_SCHEMA}, part long"
                )
            )
        seeds_by_doc = seeds.groupBy("doc_id").agg(
            collect_list(struct("*")).alias("seeds")
        )
        matches = checkpoint(
            texts.join(seeds_by_doc, "doc_id")
            .mapInArrow(partial(_add_seed_context, passages), _SEED_CONTEXT_SCHEMA)
            .repartition("key", "part")
            .sortWithinPartitions(*_SUFFIX_ORDER)
            .mapInArrow(partial(_extend_seeds, passages), _MATCH_SCHEMA)
        )
        is_confirmed = col("window").isNull()
        duplicates = matches.where(is_confirmed).unionByName(
            _duplicate_windows(matches.where(~is_confirmed))
        )
        spans = collect_list(struct("start", "end")).alias("spans")
        return stored(duplicates.groupBy("doc_id").agg(spans), "repeated-spans")


def _duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return windows that are first in their part of a run but occur earlier in another part."""
    location = struct("doc_id", "start")
    first_occurrences = (
        windows.groupBy("key", "window")
        .agg(F.min(location).alias("first"), count("*").alias("n_parts"))
        .where(col("n_parts") > 1)
    )
    joined = salted_join(windows, first_occurrences, ["key", "window"], "doc_id")
    return joined.where(location != col("first")).select(windows.columns)


def _extract_suffixes(passages: PassageSettings, batches: Batches) -> Batches:
    """Yield minimiser suffixes and how far the windows that selected them extend past the key."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        keys = window_hashes(words.hashes, passages.key_words)
        windows, offsets = words.window_starts(passages.min_words)
        ranked = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
        minimisers = (
            window_minima(ranked, passages.flank + 1)[windows] & 0xFFFFFFFF
        ).astype(np.int64)
        runs = run_offsets(minimisers)
        first, last = runs[:-1], runs[1:] - 1
        start = minimisers[first]
        row = np.searchsorted(offsets, first, "right") - 1
        yield pa.record_batch(
            {
                "key": keys[start].view(np.int64),
                "doc_id": batch["doc_id"].take(row),
                "position": (start - words.offsets[row]).astype(np.int32),
                "reach_left": (start - windows[first]).astype(np.int16),
                "reach_right": (windows[last] + passages.flank - start).astype(
                    np.int16
                ),
            }
        )


def _find_seeds(passages: PassageSettings, batches: Batches) -> Batches:
    """Yield sorted suffixes that share a key with a neighbour, or may do so across batches.

    A run of equal keys is split into parts if it exceeds ``run_limit`` or touches a batch boundary.
    """
    for batch in filter(len, batches):
        key, doc_id, position = columns(batch, *_SUFFIX_ORDER)
        runs = run_offsets(key)
        sizes, run = np.diff(runs), parent_indices(runs)
        is_split = sizes > passages.run_limit
        is_split[[0, -1]] = True
        part_start = (
            runs[run]
            + concat_ranges(0, sizes) // passages.run_limit * passages.run_limit
        )
        part = np.where(
            is_split[run],
            hash_with_positions(mix64(doc_id[part_start]), position[part_start]) | 1,
            _UNSPLIT_PART,
        )
        seeds = batch.append_column("part", pa.array(part.view(np.int64)))
        yield seeds.filter((is_split | (sizes > 1))[run])


def _add_seed_context(passages: PassageSettings, batches: Batches) -> Batches:
    """Attach the word hashes left and right of each seed's key, nearest first and zero-padded."""
    steps = np.arange(passages.flank)
    for batch in split_batches(batches):
        words = Words(batch["text"])
        word_hashes = np.maximum(words.hashes >> 32, 1).astype("<u4")
        seeds = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
        first_word = np.repeat(
            words.offsets[:-1], batch["seeds"].value_lengths().to_numpy()
        )
        position, left, right = columns(seeds, "position", "reach_left", "reach_right")
        for chunk in slices_by_weight(
            np.full(len(seeds), 8 * passages.flank), SLICE_BYTES
        ):
            start = (first_word[chunk] + position[chunk])[:, None]
            word_indices = np.hstack(
                [start - 1 - steps, start + passages.key_words + steps]
            )
            in_bounds = np.hstack(
                [steps < left[chunk, None], steps < right[chunk, None]]
            )
            flanks = pack_rows(word_hashes.take(word_indices, mode="clip") * in_bounds)
            seed_batch = seeds[chunk].select(["key", "part", "doc_id", "position"])
            yield seed_batch.append_column("flanks", flanks)


def _extend_seeds(passages: PassageSettings, batches: Batches) -> Batches:
    """Yield duplicate spans within each run, plus unresolved candidates with a ``window`` hash."""
    for batch in align_batches_to_keys(batches, "key", "part"):
        key, part, position = columns(batch, "key", "part", "position")
        flanks = unpack_rows(batch["flanks"], "<u4").reshape(
            len(batch), 2, passages.flank
        )
        matches_prev = np.zeros(flanks.shape, bool)
        matches_prev[1:] = (flanks[1:] == flanks[:-1]) & (key[1:] == key[:-1])[
            :, None, None
        ]
        left, right = (
            np.logical_and.accumulate(matches_prev & (flanks != 0), axis=2)
            .sum(axis=2)
            .T
        )
        row = np.flatnonzero(left + right >= passages.flank)
        end = position + passages.key_words + right
        yield _build_span_batch(batch, row, (position - left)[row], end[row])

        row, n_left, window = _unmatched_windows(flanks, left, right)
        start = position[row] - n_left
        end = start + passages.min_words
        is_duplicate = pd.Index(window + mix64(key[row])).duplicated()
        yield _build_span_batch(
            batch, row[is_duplicate], start[is_duplicate], end[is_duplicate]
        )
        is_unresolved = ~is_duplicate & (part[row] != _UNSPLIT_PART)
        yield _build_span_batch(
            batch,
            row[is_unresolved],
            start[is_unresolved],
            end[is_unresolved],
            window[is_unresolved],
        )


def _unmatched_windows(
    flanks: np.ndarray, shared_left: np.ndarray, shared_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seed index, left flank length and hash of each window extending past a match."""
    flank = flanks.shape[2]
    left_lengths = np.arange(flank + 1)

    def window_fits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left_lengths <= left[:, None]) & (
            flank - left_lengths <= right[:, None]
        )

    is_seed_window = window_fits(*np.count_nonzero(flanks, axis=2).T)
    row, n_left = np.nonzero(is_seed_window & ~window_fits(shared_left, shared_right))
    prefix_sums = np.zeros((len(flanks), 2, flank + 1), np.uint64)
    np.cumsum(
        hash_with_positions(flanks, np.arange(2 * flank).reshape(2, flank)),
        axis=2,
        out=prefix_sums[:, :, 1:],
    )
    return (
        row,
        n_left,
        prefix_sums[row, 0, n_left] + prefix_sums[row, 1, flank - n_left],
    )


def _build_span_batch(
    seeds: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    window: np.ndarray | None = None,
) -> pa.RecordBatch:
    nulls = pa.nulls(len(row), pa.int64())
    return pa.record_batch(
        {
            "doc_id": seeds["doc_id"].take(row),
            "start": start,
            "end": end,
            "key": nulls if window is None else seeds["key"].take(row),
            "window": nulls if window is None else window.view(np.int64),
        }
    )


def _remove_passages(text: Column, spans: Column) -> Column:
    def cut_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = slices_by_weight(byte_lengths(texts), SLICE_BYTES)
        return pa.concat_arrays(
            [_remove_spans(texts[rows], spans[rows]) for rows in slices]
        )

    # Marked nondeterministic so that a filter on the result does not make Catalyst run it twice.
    return arrow_udf(cut_passages, _REMOVAL_SCHEMA).asNondeterministic()(
        text.cast("string"), spans
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    row, start, end = _merge_spans(spans, words)
    data, byte_offsets = flatten_bytes(texts)
    # ``Words`` appends a space to each text, which shifts text ``row`` by ``row`` bytes.
    next_starts = np.append(words.starts, len(words.data))
    first_byte = next_starts[words.offsets[row] + start] - row
    end_byte = np.minimum(
        next_starts[words.offsets[row] + end] - row, byte_offsets[row + 1]
    )
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    remaining_text = binary_array(
        np.delete(data, concat_ranges(first_byte, end_byte - first_byte)),
        byte_offsets - counts_to_offsets(end_byte - first_byte)[span_offsets],
    )
    return struct_array(
        text=pc.if_else(texts.is_valid(), remaining_text.view(pa.string()), None),
        n_words=words.counts,
        n_removed_words=np.diff(counts_to_offsets(end - start)[span_offsets]),
        removed_spans=list_array(struct_array(start=start, end=end), span_offsets),
    )


def _merge_spans(
    spans: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their text index, start and end, sorted."""
    row = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    # Global offsets with a gap between texts allow starts and ends to be sorted independently.
    text_offset = words.offsets[row] + row
    start = np.sort(start + text_offset)
    end = np.sort(end + text_offset)
    is_gap = np.ones(len(row) + 1, bool)
    is_gap[1:-1] = start[1:] > end[:-1]
    return (
        row[is_gap[:-1]],
        (start - text_offset)[is_gap[:-1]],
        (end - text_offset)[is_gap[1:]],
    )
