"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned by id into streams of bounded length, which are packed online and
independently. A document fills as many whole sequences as it can. Its remainder goes to the fill
level that minimises the sum of squared counts of partially filled sequences per level, which keeps
gaps of all sizes available for later documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from pointrail.llm.batches import Batches, split_batches
from pointrail.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from pointrail.llm.tokenizing import TOKEN_ID_DTYPE, ID_TYPE, Encoder
from pointrail.plans.tasks import get_parallelism

STREAM_DOCUMENTS = 2_048

_ID_BYTES = np.dtype(ID_TYPE).itemsize
_ROWS_PER_BATCH = 1_024
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = (
    ", ".join(f"`{name}` long" for name in _NUMERIC_COLUMNS) + ", ids binary"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token index ``start``."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of token ids."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the tokens in ``[start, end)`` of this piece as a new piece."""
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packer for one stream; ``counts[level]`` counts open sequences at that level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._open: defaultdict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for adding ``size`` tokens, or 0 to start a new sequence.

        Ties go to the highest level.
        """
        source_counts = self.counts[: len(self.counts) - size]
        cost_delta = 2 * (self.counts[size:] - source_counts + 1)
        # Empty and full sequences are excluded from the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece, and return its sequence if it is now full."""
        level = self.best_level(piece.length)
        sequence = []
        if level:
            self.counts[level] -= 1
            sequence = self._open[level].pop()
        sequence.append(piece)
        level += piece.length
        if level == self.capacity:
            return sequence
        self.counts[level] += 1
        self._open[level].append(sequence)
        return None

    def unfinished(self) -> list[list[Piece]]:
        """Return the partially filled sequences in ascending order of fill level."""
        return [
            sequence for level in sorted(self._open) for sequence in self._open[level]
        ]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 1_024,
    top_up: bool = True,
    stream_documents: int = STREAM_DOCUMENTS,
) -> DataFrame:
    """Encode the documents, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` (in the sequence) and ``ids`` (unsigned
    32-bit little-endian integers). Every token belongs to exactly one piece. With ``top_up``, the
    least filled sequences at the end of a stream are split to fill the others, so that at most one
    sequence per stream needs padding. Without it, a document that fits a sequence is never split.
    The result does not depend on how the input is partitioned.

    A null or empty text encodes to just ``end_id``. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. Rows with a null ``doc_id`` are dropped, and the rest
    are deduplicated by ``doc_id``.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    n_streams = max(1, math.ceil(texts.count() / stream_documents))
    pack = partial(
        _pack_batches, spark.sparkContext.broadcast(encoder), end_id, capacity, top_up
    )
    return (
        texts.withColumn("stream", pmod(xxhash64("doc_id"), lit(n_streams)).cast("int"))
        .repartitionById(min(n_streams, get_parallelism(spark)), "stream")
        .sortWithinPartitions("stream", "doc_id")
        .mapInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1_024
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which a trainer can
    batch without padding.
    """
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    ordered_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    n_tokens = F.sum("length")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        rpad(ordered_ids, padded_length * _ID_BYTES, padding).alias("ids"),
    )


def pack_stream(
    documents: Iterable[Piece], capacity: int, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack one stream of documents, yielding sequences as they fill and the rest at the end."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_sequence := packer.place(document.part(start, start + capacity)):
                yield full_sequence
    unfinished = packer.unfinished()
    while unfinished:
        sequence = unfinished.pop()
        remaining_capacity = capacity - sum(piece.length for piece in sequence)
        while top_up and remaining_capacity and unfinished:
            piece = unfinished[0].pop()
            sequence.append(piece.part(0, remaining_capacity))
            if piece.length > remaining_capacity:
                unfinished[0].append(piece.part(remaining_capacity, piece.length))
            elif not unfinished[0]:
                del unfinished[0]
            remaining_capacity -= sequence[-1].length
        yield sequence


def _pack_batches(
    encoder: Broadcast, end_id: int, capacity: int, top_up: bool, batches: Batches
) -> Batches:
    rows = _piece_rows(
        _encode_documents(encoder.value, end_id, batches), capacity, top_up
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), names=[*_NUMERIC_COLUMNS, "ids"]
        )


def _encode_documents(
    encoder: Encoder, end_id: int, batches: Batches
) -> Iterator[tuple[int, Piece]]:
    for batch in split_batches(batches, TOKEN_ID_DTYPE):
        ids, offsets = encoder.encode(batch["text"], end_id)
        streams = batch["stream"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for stream, doc_id, (start, end) in zip(
            streams, doc_ids, pairwise(offsets.tolist())
        ):
            yield stream, Piece(doc_id, end - start, 0, ids[start:end].tobytes())


def _piece_rows(
    documents: Iterable[tuple[int, Piece]], capacity: int, top_up: bool
) -> Iterator[tuple]:
    for stream, group in groupby(documents, itemgetter(0)):
        sequences = pack_stream(map(itemgetter(1), group), capacity, top_up)
        for sequence_id, sequence in enumerate(sequences, stream << 32):
            offset = 0
            for piece in sequence:
                doc_id, doc_tokens, start, ids = piece
                yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids
                offset += piece.length
