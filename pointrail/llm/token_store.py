"""Write a corpus as entropy-coded token ids and read it back in parallel.

A store is a directory with two Parquet tables, so it uses Spark's normal commit protocol:

``frequencies``
    ``id`` and ``frequency``: the corpus-wide frequency table used to encode every block.
``frames``
    One row per group of whole documents, sorted by ascending ``doc_id`` within and across files:
    ``start`` (the frame's global token offset), ``first_doc_id``, ``last_doc_id``, ``doc_ids``,
    ``lengths`` and ``blocks``. Each block has its own checkpoint and checksum (see
    :mod:`pointrail.llm.rans`) and can be decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from pointrail.llm.batches import (
    Batches,
    binary_array,
    columns,
    list_array,
    counts_to_offsets,
    slices_by_weight,
    split_batches,
    struct_array,
)
from pointrail.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from pointrail.llm.rans import Block, RansCoder, scaled_frequencies
from pointrail.llm.tokenizing import TOKEN_ID_DTYPE, ID_TYPE, Encoder
from pointrail.plans.tasks import estimate_task_count
from pointrail.plans.workspace import materialize

IDS_PER_FRAME = 1 << 21

_FREQUENCY_SCHEMA = "id long, frequency long"
_FRAME_SCHEMA = (
    "start long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>, "
    "blocks array<struct<n_ids: long, states: binary, words: binary, crc32: long>>"
)
_RAW_FRAME_SCHEMA = (
    "shard long, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "counts array<struct<id: long, count: long>>, id_bytes long, ids binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are megabytes in size, so the writer must check the row group size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    frame_ids: int = IDS_PER_FRAME,
) -> None:
    """Tokenize each document, append ``end_id``, and write a store to the new directory ``path``.

    Texts are range-partitioned by ``doc_id`` in a single shuffle and tokenized once. The driver
    collects only one count per vocabulary entry and one per partition.

    A null or empty text is stored as just ``end_id``. Texts are never truncated, other columns
    are ignored, and empty input produces an empty store. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by ``doc_id``.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    n_shards = estimate_task_count(texts)
    tokenize = partial(
        _build_raw_frames, spark.sparkContext.broadcast(encoder), end_id, frame_ids
    )
    raw_frames = materialize(
        texts.repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(tokenize, _RAW_FRAME_SCHEMA)
    )
    frequencies = scaled_frequencies(
        _collect_dense_array(
            raw_frames.select(inline("counts")).groupBy("id").sum("count")
        )
    )
    shard_starts = counts_to_offsets(
        _collect_dense_array(raw_frames.groupBy("shard").sum("n_ids"))
    )

    used_ids = np.flatnonzero(frequencies)
    frequency_table = spark.createDataFrame(
        pa.table({"id": used_ids, "frequency": frequencies[used_ids]})
    )
    frequency_table.coalesce(1).write.parquet(f"{path}/frequencies")
    encode = partial(
        _encode_frames, spark.sparkContext.broadcast((frequencies, shard_starts))
    )
    frames = raw_frames.drop("counts").mapInArrow(encode, _FRAME_SCHEMA)
    frames.write.options(**_WRITER_OPTIONS).parquet(f"{path}/frames")


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents from a store, optionally filtered to the inclusive ``doc_id_range``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (unsigned 32-bit little-endian integers). A corrupt block fails the task that decodes it.
    """
    frequencies = _collect_dense_array(
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
    )
    decode = partial(_decode_documents, spark.sparkContext.broadcast(frequencies))
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")
    if doc_id_range is None:
        return frames.mapInArrow(decode, _DOCUMENT_SCHEMA)
    min_id, max_id = doc_id_range
    frames = frames.filter(
        (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
    )
    return frames.mapInArrow(decode, _DOCUMENT_SCHEMA).filter(
        col("doc_id").between(min_id, max_id)
    )


def _collect_dense_array(pairs: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array, filling missing indices with 0."""
    indices, values = columns(pairs.toArrow(), *pairs.columns)
    result = np.zeros(indices.max(initial=-1) + 1, np.int64)
    result[indices] = values
    return result


def _build_raw_frames(
    encoder: Broadcast, end_id: int, frame_ids: int, batches: Batches
) -> Batches:
    shard, start = TaskContext.get().partitionId(), 0
    for batch in split_batches(batches, TOKEN_ID_DTYPE):
        all_ids, offsets = encoder.value.encode(batch["text"], end_id)
        lengths = np.diff(offsets)
        for row_slice in slices_by_weight(lengths, frame_ids):
            ids = all_ids[offsets[row_slice.start] : offsets[row_slice.stop]]
            counts = np.bincount(ids)
            used_ids = np.flatnonzero(counts)
            packed_ids = ids.astype("<u2" if len(counts) <= 1 << 16 else ID_TYPE)
            yield _to_single_row_batch(
                shard=shard,
                start=start,
                n_ids=len(ids),
                doc_ids=batch["doc_id"][row_slice],
                lengths=lengths[row_slice],
                counts=struct_array(id=used_ids, count=counts[used_ids]),
                id_bytes=packed_ids.itemsize,
                ids=pa.compress(packed_ids, "zstd", asbytes=True),
            )
            start += len(ids)


def _encode_frames(shared: Broadcast, batches: Batches) -> Batches:
    frequencies, shard_starts = shared.value
    coder = RansCoder(frequencies)
    for frame in _iter_rows(batches):
        raw = pa.decompress(frame["ids"], frame["n_ids"] * frame["id_bytes"], "zstd")
        blocks = coder.encode(np.frombuffer(raw, f"<u{frame['id_bytes']}"))
        yield _to_single_row_batch(
            start=shard_starts[frame["shard"]] + frame["start"],
            first_doc_id=frame["doc_ids"][0],
            last_doc_id=frame["doc_ids"][-1],
            doc_ids=frame["doc_ids"],
            lengths=frame["lengths"],
            blocks=struct_array(
                **dict(zip(Block._fields, map(pa.array, zip(*blocks))))
            ),
        )


def _decode_documents(frequencies: Broadcast, batches: Batches) -> Batches:
    coder = RansCoder(frequencies.value)
    for frame in _iter_rows(batches):
        ids = coder.decode([Block(**block) for block in frame["blocks"]])
        offsets = counts_to_offsets(np.array(frame["lengths"]))
        yield pa.record_batch(
            {
                "doc_id": frame["doc_ids"],
                "start": frame["start"] + offsets[:-1],
                "n_tokens": frame["lengths"],
                "ids": binary_array(ids, offsets),
            }
        )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _to_single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: (
                list_array(value, [0, len(value)])
                if isinstance(value, pa.Array)
                else [value]
            )
            for name, value in values.items()
        }
    )
