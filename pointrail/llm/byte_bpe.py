"""Byte-level BPE for DataFrames, with a finite-state transducer encoder and a streaming decoder.

Rows are processed independently and require no shuffle, so null ids and duplicate rows pass through
unchanged. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pointrail.llm.batches import (
    SLICE_BYTES,
    Batches,
    flatten_bytes,
    list_array,
    slices_by_weight,
    split_batches,
)
from pointrail.llm.corpus import select_id_and_text, ensure_parallelism
from pointrail.llm.tokenizing import TOKEN_ID_DTYPE, SPLIT_PATTERN, Encoder
from pointrail.llm.transducer import Transducer
from pointrail.llm.utf8_stream import Utf8Stream

_IDS_PER_PART = 4_096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class TransducerEncoder(Encoder):
    """Encodes each match of ``pattern`` separately using ``ranks``, without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(can_cut=pattern == SPLIT_PATTERN)
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self._transducer: Transducer | None = None

    def encode_stretches(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._transducer = self._transducer or Transducer(self._ranks)
        ids, offsets = array("I"), [0]
        for chunk in chunks.view(pa.string()).to_pylist():
            for match in self._splitter.finditer(chunk):
                ids.fromlist(self._transducer.encode(match[0].encode()))
            offsets.append(len(ids))
        return np.array(ids), np.array(offsets)


class Decoder:
    """Decodes token ids to text. Ids missing from ``ranks`` decode to U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = [_REPLACEMENT_BYTES] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode incrementally, yielding text for each chunk and then flushing buffered bytes."""
        utf8 = Utf8Stream()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), unknown_id)
            yield utf8.feed(flatten_bytes(self._tokens.take(ids))[0].tobytes())
        yield utf8.close()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode one document's token ids to text."""
        starts = range(0, len(ids), _IDS_PER_PART)
        return "".join(
            self.stream(ids[start : start + _IDS_PER_PART] for start in starts)
        )


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, without truncation. Null or empty text has no tokens."""
    encoder = docs.sparkSession.sparkContext.broadcast(
        TransducerEncoder(ranks, pattern)
    )
    texts = ensure_parallelism(select_id_and_text(docs))
    return texts.mapInArrow(
        partial(_encode_batches, encoder), "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``.

    A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(ranks))
    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(
        partial(_decode_batches, decoder), "doc_id long, ids array<int>, text string"
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_ids` to use a single Python worker per task."""
    sc = docs.sparkSession.sparkContext
    encoder = sc.broadcast(TransducerEncoder(ranks, pattern))
    decoder = sc.broadcast(Decoder(ranks))

    def round_trip(batches: Batches) -> Batches:
        return _decode_batches(decoder, _encode_batches(encoder, batches))

    texts = ensure_parallelism(select_id_and_text(docs))
    return texts.mapInArrow(round_trip, "doc_id long, ids array<int>, text string")


def _encode_batches(encoder: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches, TOKEN_ID_DTYPE):
        ids, offsets = encoder.value.encode(batch["text"])
        id_lists = list_array(ids.view("<i4"), offsets)
        for rows in slices_by_weight(ids.itemsize * np.diff(offsets), SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "ids": id_lists[rows]}
            )


def _decode_batches(decoder: Broadcast, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy())
        texts = [decoder.value.decode(row) for row in np.split(ids, end_offsets[:-1])]
        yield batch.append_column("text", pa.array(texts, pa.string()))
