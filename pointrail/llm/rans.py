"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ids are encoded in independent blocks. Within a block, the id at index ``i`` belongs to lane
``i % LANES``; each lane has a 64-bit state, and all lanes share one stream of 32-bit words. Each
step is vectorised with NumPy across the lanes of many blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from pointrail.llm.batches import counts_to_offsets, concat_ranges
from pointrail.llm.tokenizing import ID_TYPE

PRECISION = 20
LANES = 32
BLOCK_IDS = 512 * LANES

_TOTAL_FREQUENCY = 1 << PRECISION
_WORD_BITS = 32
# States lie between this bound and 2**32 times it. Encoding starts and decoding ends at the bound.
_STATE_LOWER_BOUND = 1 << 31


class Block(NamedTuple):
    """A block of ``n_ids`` encoded ids. ``states`` holds the decoder's initial lane states."""

    n_ids: int
    states: bytes
    words: bytes
    crc32: int


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails its checksum or final-state check."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to ``2**PRECISION``, keeping every positive count positive."""
    is_used = counts > 0
    spare_slots = _TOTAL_FREQUENCY - np.count_nonzero(is_used)
    if spare_slots < 0:
        raise ValueError(f"At most {_TOTAL_FREQUENCY} different ids can be coded")
    if not is_used.any():
        return counts
    frequencies = is_used + np.floor(counts / counts.sum() * spare_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


class RansCoder:
    """An rANS encoder and decoder with a static table of ``frequencies``, indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        # An extra symbol pads short blocks. Encoding it leaves the state unchanged.
        self._filler = len(frequencies)
        self._frequency = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
        self._first_slot = np.append(counts_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, ids: np.ndarray) -> list[Block]:
        """Encode non-empty ``ids`` into blocks of :data:`BLOCK_IDS`; the last may be shorter."""
        if ids.max() >= self._filler or not self._frequency[ids].all():
            raise ValueError("An id has no frequency in the table")
        n_blocks = -(-len(ids) // BLOCK_IDS)
        n_steps = -(-min(len(ids), BLOCK_IDS) // LANES)
        grid = np.full((n_blocks, n_steps, LANES), self._filler)
        grid.ravel()[: len(ids)] = ids
        states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(grid.shape, "<u4")
        is_written = np.empty(grid.shape, bool)
        for step in reversed(range(n_steps)):
            symbols = grid[:, step]
            frequency = self._frequency[symbols]
            needs_renorm = states >= frequency * (
                _STATE_LOWER_BOUND >> PRECISION << _WORD_BITS
            )
            words[:, step], is_written[:, step] = states, needs_renorm
            quotient, slot = np.divmod(
                states >> needs_renorm * np.uint64(_WORD_BITS), frequency
            )
            states = (quotient << PRECISION) + slot + self._first_slot[symbols]
        chunks = np.split(
            ids.astype(ID_TYPE, copy=False), range(BLOCK_IDS, len(ids), BLOCK_IDS)
        )
        return [
            Block(
                len(chunk), state.tobytes(), stream[mask].tobytes(), zlib.crc32(chunk)
            )
            for chunk, state, stream, mask in zip(
                chunks, states.astype("<u8"), words, is_written
            )
        ]

    def decode(self, blocks: Sequence[Block]) -> np.ndarray:
        """Decode the blocks, verify each checksum, and return the concatenated ids."""
        sizes = np.array([block.n_ids for block in blocks])
        states = np.frombuffer(b"".join(block.states for block in blocks), "<u8")
        words = np.frombuffer(
            b"".join(block.words for block in blocks) + bytes(4), "<u4"
        )
        cursors = counts_to_offsets(
            np.array([len(block.words) // 4 for block in blocks])
        )[:-1]
        steps_per_lane = (
            (sizes[:, None] - np.arange(LANES) + LANES - 1) // LANES
        ).ravel()
        grid = np.empty((len(blocks), steps_per_lane.max(), LANES), ID_TYPE)
        for step in range(grid.shape[1]):
            slot = states & (_TOTAL_FREQUENCY - 1)
            symbols = self._symbol_at[slot.view(np.int64)].astype(np.intp)
            symbols[steps_per_lane <= step] = self._filler
            grid[:, step] = symbols.reshape(-1, LANES)
            slot -= self._first_slot[symbols]
            states = self._frequency[symbols] * (states >> PRECISION) + slot
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            n_read = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
            next_words = words.take(concat_ranges(cursors, n_read), mode="clip")
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | next_words
            cursors += n_read
        chunks = [ids.ravel()[:size] for ids, size in zip(grid, sizes)]
        crc_matches = all(
            zlib.crc32(chunk) == block.crc32 for chunk, block in zip(chunks, blocks)
        )
        if not crc_matches or (states != _STATE_LOWER_BOUND).any():
            raise CorruptBlockError("A block of token ids fails its checksum")
        return np.concatenate(chunks)
