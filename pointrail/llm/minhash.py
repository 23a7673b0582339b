"""Shingle sets, b-bit MinHash signatures, and multi-index hashing keys for those signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from pointrail.llm.batches import (
    counts_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
)
from pointrail.llm.words import (
    LOWER_CASE,
    Words,
    mix64,
    hash_with_positions,
    sequence_hashes,
    window_hashes,
)

_WORDS_PER_COMPARISON_BATCH = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and indexing scheme for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. A signature has ``chunks * chunk_size`` symbols, each
    the low ``bits`` (at most 16) of one minimum hash. If two signatures differ in at most
    :attr:`max_distance` symbols, then by the pigeonhole principle some chunk has at most
    ``chunk_errors`` mismatches. The index has a key for every chunk and every combination of that
    many symbols to ignore, so such signatures are guaranteed to share a key.

    By default, 47 of 120 symbols may differ, while 30 are expected to at a similarity of 75%. The
    false negative rate is 1 in 5,000 at exactly that similarity, and 1 in a million at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bits: int = 16
    chunks: int = 24
    chunk_size: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_size):
            raise ValueError(
                "bits must be 1 to 16, and chunk_errors less than chunk_size"
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, at which the index finds every pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _key_symbols(self) -> np.ndarray:
        """The symbol positions within a chunk that make up each of its keys."""
        key_positions = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return np.array(list(key_positions))

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, with per-text offsets.

        A text with fewer than ``shingle_words`` words becomes a single shingle. A text with no
        words has no shingles.
        """
        words = Words(texts, LOWER_CASE)
        starts, offsets = words.window_starts(self.shingle_words)
        short_rows = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_text_words = words.hashes[
            concat_ranges(words.offsets[short_rows], words.counts[short_rows])
        ]
        short_shingles = sequence_hashes(
            short_text_words, counts_to_offsets(words.counts[short_rows])
        )
        shingles = window_hashes(words.hashes, self.shingle_words)[starts]
        shingles = np.insert(shingles, offsets[short_rows], short_shingles)
        rows = np.insert(parent_indices(offsets), offsets[short_rows], short_rows)
        is_first = ~pd.Index(hash_with_positions(shingles, rows)).duplicated()
        return shingles[is_first], counts_to_offsets(
            np.bincount(rows[is_first], minlength=len(texts))
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get an all-zero signature."""
        seeds = mix64(np.arange(1, self.chunks * self.chunk_size + 1))
        multipliers = (seeds | 1).astype(np.uint32)
        increments = (seeds >> 32).astype(np.uint32)
        values = (shingles >> 32).astype(np.uint32)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, len(seeds)), np.uint32)
        starts = offsets[nonempty_rows]
        permuted = np.empty_like(values)
        for column, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            min_hashes[nonempty_rows, column] = np.minimum.reduceat(permuted, starts)
        return (min_hashes & (2**self.bits - 1)).astype("<u2")

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of index keys per signature, ordered by chunk, then symbol combination."""
        shape = len(signatures), self.chunks, self.chunk_size
        symbols = hash_with_positions(
            signatures, np.arange(1, signatures.shape[1] + 1)
        ).reshape(shape)
        return symbols[:, :, self._key_symbols].sum(axis=3).reshape(len(signatures), -1)

    def rare_marks(
        self, signatures: np.ndarray, sample: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and prefix-filter tokens, such that close signatures share a token.

        A symbol is rare unless at least two signatures in ``sample`` have it at the same position.
        A signature's tokens are its first ``max_distance + 1`` rare symbols, plus a sentinel 0 if
        it has fewer. Close signatures cannot differ in all of them, so an unrepresentative sample
        hurts performance but not recall.
        """
        position_bits = np.arange(1, signatures.shape[1] + 1) << self.bits
        sample_tokens, counts = np.unique(sample + position_bits, return_counts=True)
        tokens = np.pad(signatures + position_bits, ((0, 0), (0, 1)))
        is_rare = ~np.isin(tokens, sample_tokens[counts > 1])
        in_prefix = is_rare & (is_rare.cumsum(axis=1) <= self.max_distance + 1)
        return np.nonzero(in_prefix)[0], tokens[in_prefix]

    def are_close(self, mismatches: np.ndarray) -> np.ndarray:
        """Check whether each signature pair is within ``max_distance``, given its mismatch mask."""
        return mismatches.sum(axis=-1, dtype=np.uint16) <= self.max_distance

    def first_shared_key(self, mismatches: np.ndarray) -> np.ndarray:
        """Return the position of the first index key shared by each pair of close signatures."""
        by_chunk = mismatches.reshape(-1, self.chunks, self.chunk_size)
        chunk = (by_chunk.sum(axis=2, dtype=np.uint16) <= self.chunk_errors).argmax(
            axis=1
        )
        has_mismatch = by_chunk[np.arange(len(chunk)), chunk][:, self._key_symbols].any(
            axis=2
        )
        return chunk * len(self._key_symbols) + has_mismatch.argmin(axis=1)

    def are_similar(
        self, texts: pa.Array | pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's exact Jaccard similarity is at least ``min_percent``.

        ``left`` and ``right`` hold the pairs' indices into ``texts``.
        """
        shingles, offsets = self.shingle_sets(texts)
        bitmaps = _shared_shingle_bitmaps(shingles, offsets)
        overlap = np.zeros(len(left), np.int64)
        for batch in slices_by_weight(
            np.full(len(left), bitmaps.shape[1]), _WORDS_PER_COMPARISON_BATCH
        ):
            overlap[batch] = np.bitwise_count(
                bitmaps[left[batch]] & bitmaps[right[batch]]
            ).sum(1)
        sizes = np.diff(offsets)
        return 100 * overlap >= self.min_percent * (
            sizes[left] + sizes[right] - overlap
        )


def _shared_shingle_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, with one bit for each shingle that occurs in at least two sets."""
    codes = pd.factorize(shingles)[0]
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    bitmaps = np.zeros(
        (len(offsets) - 1, np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    flat_indices = (
        parent_indices(offsets)[shared_indices] * bitmaps.shape[1] + bit_indices // 64
    )
    np.add.at(
        bitmaps.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps
