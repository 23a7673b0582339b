"""Tokenize texts inside Spark tasks, caching the token ids of each distinct text segment.

Byte-level BPE tokenizers split a text by :data:`SPLIT_PATTERN` and encode the pieces separately.
Some positions are piece boundaries in any context. Splitting there gives roughly word-sized
segments that can be encoded independently and cached, with the same ids as for the whole text.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pointrail.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    counts_to_offsets,
    slices_by_weight,
    release_memory,
)

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Token ids in binary columns and checksums are unsigned 32-bit little-endian integers.
ID_TYPE = "<u4"

# Encoding batch size, in bytes of text.
TOKEN_ID_DTYPE = 8 << 20

_REMEMBERED_BYTES = 32 << 20
_LIBRARY_CALL_BYTES = 1 << 16

_LETTER, _VISIBLE, _BLANK, _ASCII = 1, 2, 4, 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_KINDS = bytes(
    _LETTER * bytes([byte]).isalpha()
    | _VISIBLE
    * (0x20 < byte < 0x7F or (byte >= 0xC0 and byte not in _SPACE_LEAD_BYTES))
    | _BLANK * (byte in b" \t\n\r")
    | _ASCII * (byte < 0x80)
    for byte in range(256)
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that are guaranteed split-pattern boundaries.

    Boundaries occur after an ASCII letter followed by a non-letter, between a visible ASCII
    character and whitespace, before a space followed by a visible character, and at both ends of
    each text.
    """
    byte_flags = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    before, after = byte_flags[:-1], byte_flags[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) & (after & _VISIBLE > 0) & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (before & _LETTER > 0) & (after & (_ASCII | _LETTER) == _ASCII)
    is_boundary[1:-1] |= (before & _VISIBLE > 0) & (after & _BLANK > 0)
    return is_boundary


class Encoder:
    """Base class that encodes texts segment by segment, using a size-bounded cache.

    When broadcast, an encoder retains its cache across tasks.
    """

    def __init__(self, can_cut: bool):
        self.can_cut = can_cut
        self._stretches = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode_stretches(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached segments and return their token ids and offsets."""
        raise NotImplementedError

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for ``texts``, appending ``end_id`` to each if given."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            np.flatnonzero(find_piece_boundaries(data, offsets))
            if self.can_cut
            else np.unique(offsets)
        )
        encoded = self._look_up(binary_array(data, boundaries))
        release_memory()
        ids = encoded.flatten().to_numpy().astype(ID_TYPE, copy=False)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, segments: pa.Array) -> pa.Array:
        while self._stretches.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent segments tend to appear early, so evict the newer half of the cache.
            half = len(self._ids) // 2
            self._stretches, self._ids = self._stretches[:half], self._ids[:half]
        n_cached = len(self._stretches)
        dict_encoded = pa.concat_arrays([self._stretches, segments]).dictionary_encode()
        release_memory()
        if len(dict_encoded.dictionary) > n_cached:
            ids, offsets = self.encode_stretches(dict_encoded.dictionary[n_cached:])
            self._ids = pa.concat_arrays(
                [self._ids, list_array(ids.astype(np.uint32), offsets)]
            )
            self._stretches = dict_encoded.dictionary
        return self._ids.take(dict_encoded.indices[n_cached:])


class LibraryEncoder(Encoder):
    """Encoder backed by the tokenizers library. Only the caller needs access to the tokenizer file.

    Special tokens are not added, and are treated as ordinary text if they appear in the input.
    Tokenizers that do not split by :data:`SPLIT_PATTERN` are given whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        super().__init__(
            can_cut=pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
            and all(token["special"] for token in config.get("added_tokens", ()))
        )
        self._tokenizer = self._token_bytes = None

    def encode_stretches(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(segments)
        if not self.can_cut:
            return self._encode_apart(data, offsets)
        # Concatenate adjacent segments wherever the tokenizer would split between them anyway.
        needs_split = ~find_piece_boundaries(data, offsets[:0])[offsets]
        needs_split[::64] = needs_split[-1] = True
        ids, _ = self._encode_apart(data, offsets[needs_split])
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_apart(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._load()
        strings = binary_array(data, offsets).view(pa.string())
        encoded = []
        for row_slice in slices_by_weight(np.diff(offsets), _LIBRARY_CALL_BYTES):
            results = self._tokenizer.encode_batch_fast(
                strings[row_slice].to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([result.ids for result in results], pa.list_(pa.uint32()))
            )
        combined = pa.concat_arrays(encoded)
        return combined.flatten().to_numpy(), combined.offsets.to_numpy()

    def _load(self) -> None:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._tokenizer = tokenizer
