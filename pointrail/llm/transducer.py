"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, 2023). The merges therefore define a nondeterministic transducer:
it walks the vocabulary trie byte by byte and may emit the current token if that token can follow
the previous one. A deterministic state represents all active paths and is keyed by the pending
bytes whose tokenization is still ambiguous. Tokens are emitted once all paths agree on them, which
requires bounded lookahead for a fixed set of merges. States and transitions are built on first
use and cached; the whole cache is cleared when it reaches its size limit.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

MAX_TRANSITIONS = 400_000

# The end-of-piece symbol, and the size of the input alphabet including it.
_END = 256
_SYMBOLS = 257


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64 token and its rank (the token id) per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_parts(ranks: Mapping[bytes, int], data: bytes) -> list[bytes]:
    """Apply BPE merges to a short byte string, lowest rank first and leftmost on ties."""
    parts = [data[index : index + 1] for index in range(len(data))]
    while len(parts) > 1:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        min_rank = min(pair_ranks)
        if min_rank == math.inf:
            break
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


class Transducer:
    """Encodes text pieces using ``ranks``, with one lookup per byte once the cache is warm."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._trie = {token[:end] for token in ranks for end in range(1, len(token))}
        self._transitions: dict[int, tuple[int, ...]] = {}
        self._neighbours: dict[int, bool] = {}
        self._numbers: dict[bytes, int] = {}
        self._states: list[tuple[bytes, tuple[int, ...]]] = []
        self._state(b"", ())

    @property
    def n_transitions(self) -> int:
        """The number of cached transitions."""
        return len(self._transitions)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._numbers))

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece. A piece in the vocabulary maps to one id even if no merge builds it."""
        ids, state, transitions = [], 0, self._transitions
        for symbol in (*piece, _END):
            ids += transitions.get(state + symbol) or self._determinise(state, symbol)
            state = ids.pop()
        return [self._ranks[piece]] if len(ids) > 1 and piece in self._ranks else ids

    def _determinise(self, state: int, symbol: int) -> tuple[int, ...]:
        """Build and cache a transition: the emitted token ids, followed by the next state.

        For each prefix of a state's pending bytes, ``last_lengths`` holds the length of the last
        token in that prefix's encoding. Backtracking through these lengths reconstructs a path.
        """
        pending, last_lengths = self._states[state // _SYMBOLS]
        if len(self._transitions) >= self._max_transitions:
            for cache in (
                self._transitions,
                self._neighbours,
                self._numbers,
                self._states,
            ):
                cache.clear()
            self._state(b"", ())
            state = self._state(pending, last_lengths)
        if symbol == _END:
            n_resolved = len(pending)
        else:
            pending += bytes([symbol])
            last_lengths += (self._last_length(pending, last_lengths),)
            n_resolved = self._agreed_bytes(pending, last_lengths)
        backtrace = [self._state(pending[n_resolved:], last_lengths[n_resolved:])]
        end = n_resolved
        while end:
            start = end - last_lengths[end - 1]
            backtrace.append(self._ranks[pending[start:end]])
            end = start
        self._transitions[state + symbol] = transition = tuple(reversed(backtrace))
        return transition

    def _state(self, pending: bytes, last_lengths: tuple[int, ...]) -> int:
        state_id = self._numbers.get(pending)
        if state_id is None:
            state_id = self._numbers[pending] = len(self._states) * _SYMBOLS
            self._states.append((pending, last_lengths))
        return state_id

    def _last_length(self, pending: bytes, last_lengths: tuple[int, ...]) -> int:
        """Return the length of the unique suffix token that can follow the preceding encoding."""
        if pending in self._ranks and self._can_follow(b"", pending):
            return len(pending)
        for start, length in enumerate(last_lengths[:-1], 1):
            token = pending[start:]
            if token in self._ranks and self._can_follow(
                pending[start - length : start], token
            ):
                return len(token)
        return 1

    def _can_follow(self, prev_token: bytes, token: bytes) -> bool:
        pair_key = self._ranks.get(prev_token, -1) << 32 | self._ranks[token]
        is_valid = self._neighbours.get(pair_key)
        if is_valid is None:
            is_valid = self._neighbours[pair_key] = (
                merge_parts(self._ranks, prev_token + token)[-1] == token
            )
        return is_valid

    def _agreed_bytes(self, pending: bytes, last_lengths: tuple[int, ...]) -> int:
        """Return the byte offset of the last token boundary shared by all active paths."""
        n_resolved = len(pending)
        for start in range(len(pending)):
            if pending[start:] in self._trie:
                boundary = start
                while boundary != n_resolved:
                    if boundary > n_resolved:
                        boundary -= last_lengths[boundary - 1]
                    else:
                        n_resolved -= last_lengths[n_resolved - 1]
                if not n_resolved:
                    break
        return n_resolved
