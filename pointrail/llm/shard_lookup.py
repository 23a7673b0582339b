"""Join a large number of 64-bit keys to a large lookup table, shuffling the keys as arrays.

A row-level join has to sort every key. Instead, both sides are sharded by key and shuffled as
packed rows, one per input slice and shard. Each task loads one shard of the table and streams that
shard's lookup requests against it. The matches are then regrouped by input slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pointrail.llm.batches import (
    Batches,
    binary_array,
    columns,
    flatten_bytes,
    run_offsets,
    run_starts,
    split_batches,
)

# For each input slice: its keys, and a 64-bit payload matrix (``notes``) with one row per key.
Requests = Iterator[tuple[np.ndarray, np.ndarray]]

_ROWS_PER_SHARD = 1 << 20
_SHARDS_PER_CORE = 4

# Packed lookup table rows have a null origin, so they sort before the requests.
_SHARD_REQUEST_SCHEMA = "shard int, origin long, keys binary, notes binary"


def sharded_lookup(
    df: DataFrame,
    build_requests: Callable[[Batches], Requests],
    lookup_df: DataFrame,
    combine_matches: Callable[..., pa.Table],
    schema: str,
    add_up: bool = False,
) -> DataFrame:
    """Look up the keys that ``build_requests`` extracts from ``df`` in ``lookup_df``.

    The first column of ``lookup_df`` is the join key and must be unique; its value columns must be
    long or double. A key's first payload field is its group id, and all keys of a group must be in
    one slice. ``combine_matches`` converts a slice's matches into rows of ``schema``; it receives
    one array per payload field and per value column, ordered by group id. With ``add_up``, matched
    values are summed per group within each shard before the next shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(_SHARDS_PER_CORE * cores, lookup_df.count() // _ROWS_PER_SHARD)
    dtypes = [
        {"bigint": np.int64, "double": np.float64}[dtype]
        for _, dtype in lookup_df.dtypes[1:]
    ]

    def shard_entries(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            keys, *values = (
                col.view(np.int64) for col in columns(batch, *batch.column_names)
            )
            yield _pack_requests(n_shards, None, keys, np.stack(values, axis=1))

    def shard_requests(batches: Batches) -> Batches:
        for keys, payload in build_requests(batches):
            if len(keys):
                yield _pack_requests(n_shards, int(payload[0, 0]), keys, payload)

    def probe_shard(batches: Batches) -> Batches:
        entries, index = [], None
        for batch in split_batches(batches, by="keys"):
            n_entries = batch["origin"].null_count
            if n_entries:
                entries.append(_unpack_requests(batch[:n_entries])[:2])
            if n_entries == len(batch) or not entries:
                continue
            if index is None:
                table_keys, values = map(np.concatenate, zip(*entries))
                index = pd.Index(table_keys)
            keys, payload, offsets = _unpack_requests(batch[n_entries:])
            positions = index.get_indexer(keys)
            hits = np.flatnonzero(positions >= 0)
            matched = [
                col[positions[hits]].view(dtype) for col, dtype in zip(values.T, dtypes)
            ]
            if add_up:
                starts = run_starts(payload[hits, 0])
                hits, matched = hits[starts], [
                    np.add.reduceat(col, starts) for col in matched
                ]
            joined = np.column_stack(
                [payload[hits], *(col.view(np.int64) for col in matched)]
            )
            offsets = np.searchsorted(hits, offsets)
            yield pa.record_batch(
                {
                    "origin": batch["origin"][n_entries:],
                    "n_matches": np.diff(offsets),
                    "matches": binary_array(joined.ravel(), offsets * joined.shape[1]),
                }
            )

    def merge_slice_matches(shard_results: pa.Table) -> pa.Table:
        n_matches = shard_results["n_matches"].to_numpy().sum()
        joined = (
            flatten_bytes(shard_results["matches"])[0]
            .view(np.int64)
            .reshape(n_matches, -1)
        )
        fields = joined.take(np.argsort(joined[:, 0], kind="stable"), axis=0).T
        payload = fields[: -len(dtypes)]
        values = fields[-len(dtypes) :]
        return combine_matches(
            *payload, *(col.view(dtype) for col, dtype in zip(values, dtypes))
        )

    return (
        lookup_df.mapInArrow(shard_entries, _SHARD_REQUEST_SCHEMA)
        .union(df.mapInArrow(shard_requests, _SHARD_REQUEST_SCHEMA))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("origin")
        .mapInArrow(probe_shard, "origin long, n_matches long, matches binary")
        .where("n_matches > 0")
        .groupBy("origin")
        .applyInArrow(merge_slice_matches, schema)
    )


def _pack_requests(
    n_shards: int, origin: int | None, keys: np.ndarray, payload: np.ndarray
) -> pa.RecordBatch:
    """Pack ``keys`` and ``payload`` into one row per non-empty shard, preserving their order."""
    shard = (keys.view(np.uint64) % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard, kind="stable")
    offsets = run_offsets(shard[order])
    return pa.record_batch(
        {
            "shard": shard[order[offsets[:-1]]].astype(np.int32),
            "origin": pa.repeat(pa.scalar(origin, pa.int64()), len(offsets) - 1),
            "keys": binary_array(keys[order], offsets),
            "notes": binary_array(
                payload.take(order, axis=0).ravel(), offsets * payload.shape[1]
            ),
        }
    )


def _unpack_requests(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a batch into its keys, payload matrix, and each packed row's offset into them."""
    key_bytes, byte_offsets = flatten_bytes(batch["keys"])
    keys = key_bytes.view(np.int64)
    payload = flatten_bytes(batch["notes"])[0].view(np.int64).reshape(len(keys), -1)
    return keys, payload, byte_offsets // keys.itemsize
