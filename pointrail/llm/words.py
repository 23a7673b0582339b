"""Split batches of texts into words and compute 64-bit hashes of words and word sequences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pointrail.llm.batches import flatten_bytes, counts_to_offsets, concat_ranges

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


PRESERVE_CASE = build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE = build_translation_table(WHITE_SPACE, lower_case=True)


class Words:
    """Word spans and hashes for a batch of texts.

    A word is a run of non-space bytes after applying the translation ``table``. ``data`` holds the
    normalized texts, each starting at its entry in ``text_offsets`` and followed by a space.
    ``starts`` and ``ends`` give each word's byte range, and ``offsets`` each text's word range.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, table: bytes = PRESERVE_CASE):
        raw, raw_offsets = flatten_bytes(texts)
        self.data = (
            np.insert(raw, raw_offsets[1:], SPACE).tobytes().translate(table) + b" " * 8
        )
        self.text_offsets = raw_offsets + np.arange(len(raw_offsets))
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_spans(self.data, self.starts, self.ends - self.starts)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_with_positions(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Mix each hash with its position so that the sum of the results is order-sensitive."""
    return mix64(hashes + positions.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER))


def hash_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's hashes modulo 2**64."""
    return np.diff(np.append(np.uint64(0), np.cumsum(hashes))[offsets])


def sequence_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each row's ``hashes`` into one order-sensitive hash."""
    return hash_sums(
        hash_with_positions(hashes, concat_ranges(1, np.diff(offsets))), offsets
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over each sliding window of ``width`` hashes."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        return left * np.uint64(pow(_ODD_MULTIPLIER, right_width, 2**64)) + right

    return mix64(_reduce_sliding_windows(hashes, width, combine_hashes))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_sliding_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce every sliding window by recursive doubling, in O(log ``width``) passes."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    if width % 2:
        return combine(
            _reduce_sliding_windows(values, width - 1, combine)[:-1],
            values[width - 1 :],
            1,
        )
    half = width // 2
    half_windows = _reduce_sliding_windows(values, half, combine)
    return combine(half_windows[:-half], half_windows[half:], half)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of ``data`` eight bytes at a time; ``data`` must end in eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += hash_sums(
        hash_with_positions(tail_chunks, offsets), counts_to_offsets(n_tail_chunks)
    )
    return hash_with_positions(hashes, lengths)
