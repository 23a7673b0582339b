"""Near-duplicate detection using a multi-index Hamming join over b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Index every signature under its multi-index keys (see :class:`MinHash`). A range-partitioned sort
   finds the entries that share a key (a bucket), however skewed the bucket sizes are.
3. Assign each document a hub, the highest-degree document in any of its buckets. Split each hub's
   documents into blocks of bounded size, and verify candidate pairs within each block and against
   its hub. This fully resolves small groups, and merges a very large group of near-duplicates into
   one cluster (the ``family`` column) in linear time.
4. Split buckets that contain many unrelated documents, such as those caused by shared boilerplate,
   by applying the pigeonhole principle again to the symbols that are rare in the bucket.
5. Partition buckets that still span multiple blocks and clusters into tiles (pairs of shards, see
   the ``strip`` column), skipping pairs within the largest cluster. Compare signatures within each
   tile. For each close pair, send one document as a probe to the other's block for verification.
6. Compute the connected components of the verified edges.

No pair within the maximum Hamming distance is skipped unless its documents are already connected.
Pairs are only materialized inside tasks. The only superlinear work is for documents that consist
mostly (by default over 60%) of widely shared text but are not near-duplicates of their hub: each
must be compared with all other documents that contain that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from pointrail.llm.batches import (
    Batches,
    columns,
    count_per_row,
    parent_indices,
    pack_rows,
    slices_by_weight,
    concat_ranges,
    run_offsets,
    split_batches,
    unpack_rows,
    align_batches_to_keys,
)
from pointrail.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    ensure_parallelism,
    only,
)
from pointrail.llm.minhash import MinHash
from pointrail.llm.words import hash_sums, mix64, hash_with_positions
from pointrail.plans.components import connected_components
from pointrail.plans.joins import salted_join
from pointrail.plans.tasks import get_parallelism
from pointrail.plans.workspace import Materializer, scratch, stored

BLOCK_SIZE = 256

# Longer documents occupy multiple slots in a block, which also bounds the block's size in bytes.
_SHINGLES_PER_SLOT = 2_000
# A tile holds signatures but no text, so its two shards can be larger than a block.
_BLOCKS_PER_STRIP = 8
_PAIRS_PER_BATCH = 1 << 15
_SIGNATURE_BYTES_PER_BATCH = 1 << 18
# The low bits of an index key encode its position among the signature's keys.
_PLACE_MASK = 0xFF

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
_INDEX_ENTRY_SCHEMA = "key long, doc_id long"


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group near-duplicates into connected components and mark the smallest id in each as kept.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document. Words are
    split on ASCII whitespace, with A-Z lowercased. ``block_size`` limits how many documents a task
    compares at once and does not affect the result.

    Null texts and texts with no words never match. Texts are never truncated, other columns are
    ignored, and empty input produces empty output. Rows with a null ``doc_id`` are dropped, and the
    rest are deduplicated by ``doc_id``.
    """
    return _find_components(
        select_id_and_text(deduplicate_by_doc_id(docs)), minhash, block_size
    )


def drop_near_copies(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    return only(
        docs,
        _find_components(select_id_and_text(docs), minhash, block_size).where("kept"),
    )


def _find_components(texts: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    with scratch(texts.sparkSession, "near-copies") as store:
        sketches = store(
            ensure_parallelism(texts).mapInArrow(
                partial(_compute_sketches, minhash), _SKETCH_SCHEMA
            )
        )
        representatives = store(
            sketches.where(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        edges = _build_edges(representatives, texts, minhash, block_size, store)
        components = connected_components(edges, store).withColumnRenamed(
            "node", "doc_id"
        )
        component_by_digest = representatives.join(components, "doc_id", "left").select(
            "digest", coalesce("component", "doc_id").alias("component")
        )
        component_id = coalesce("component", "doc_id")
        doc_digests = sketches.drop("signature")
        result = salted_join(
            doc_digests, component_by_digest, ["digest"], "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return stored(result, "near-copy-components")


def _build_edges(
    representatives: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
    store: Materializer,
) -> DataFrame:
    """Build edges with the same connected components as the representatives' similarity graph."""
    entries = store(
        representatives.select("doc_id", "signature")
        .repartition(get_parallelism(texts.sparkSession), "doc_id")
        .mapInArrow(partial(_index_entries, minhash), _INDEX_ENTRY_SCHEMA)
        .transform(_drop_singleton_entries)
    )
    doc_hubs = store(
        _hubs(entries).join(representatives.select("doc_id", "n_shingles"), "doc_id")
    )
    members = store(
        _split_groups(doc_hubs, "hub", block_size, "block")
        .join(representatives.select("doc_id", "signature"), "doc_id")
        .join(texts, "doc_id")
    )
    intra_block_edges = _verify_candidates(
        _hub_comparison_groups(members), members, minhash
    )
    clusters = store(intra_block_edges.where(~col("is_guest")).drop("is_guest"))
    assignments = members.join(clusters, "doc_id").select(
        "doc_id",
        "block",
        "signature",
        "family",
        (col("family") != col("hub")).alias("strays"),
    )
    entries, buckets = _divide_crowded_buckets(
        entries, assignments, minhash, block_size, store
    )
    probes = _find_candidate_blocks(
        entries, buckets, assignments, minhash, _BLOCKS_PER_STRIP * block_size
    )
    probes = store(probes.join(members.select("doc_id", "n_shingles"), "doc_id"))
    cross_block_edges = _verify_candidates(
        _probe_comparison_groups(probes, members, block_size), members, minhash
    )
    return clusters.unionByName(cross_block_edges.drop("is_guest"))


def _drop_singleton_entries(entries: DataFrame) -> DataFrame:
    sorted_entries = entries.repartitionByRange("key", "doc_id").sortWithinPartitions(
        "key"
    )
    return sorted_entries.mapInArrow(_filter_shared_key_entries, _INDEX_ENTRY_SCHEMA)


def _hubs(entries: DataFrame) -> DataFrame:
    """Assign each document a ``hub``: the member of its buckets that is in the most buckets."""
    ranked = entries.withColumn(
        "rank", -F.count("*").over(Window.partitionBy("doc_id"))
    )
    bucket_hubs = ranked.groupBy("key").agg(
        F.min(struct("rank", "doc_id")).alias("best")
    )
    return (
        salted_join(entries, bucket_hubs, ["key"], "doc_id")
        .groupBy("doc_id")
        .agg(F.min("best")["doc_id"].alias("hub"))
    )


def _split_groups(
    df: DataFrame, group_col: str, block_size: int, name: str
) -> DataFrame:
    """Split groups into subgroups of about ``block_size`` slots, with ids in column ``name``."""
    slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT)
    counts = df.groupBy(group_col).agg(ceil(F.sum(slots) / block_size).alias("n_lots"))
    subgroup_id = xxhash64(group_col, _subgroup_index(col("n_lots"))).alias(name)
    return salted_join(df, counts, [group_col], "doc_id").select(
        *df.columns, subgroup_id
    )


def _subgroup_index(count: Column) -> Column:
    """Map ``doc_id`` to ``[0, count)`` by hash range, so subgroups align across different counts."""
    return floor((F.hash("doc_id", lit("lot")) / 2**32 + 0.5) * count)


def _hub_comparison_groups(members: DataFrame) -> DataFrame:
    """Build a comparison group (``meeting``) per block, with its hub as a probe (``is_guest``)."""
    group_id = col("block").alias("meeting")
    hub_probes = members.select(
        group_id, col("hub").alias("doc_id"), lit(True).alias("is_guest")
    )
    return hub_probes.distinct().union(members.select(group_id, "doc_id", lit(False)))


def _probe_comparison_groups(
    probes: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Build comparison groups that pair each probed block with each subgroup of its probes."""
    probe_groups = _split_groups(probes, "block", block_size, "meeting")
    targets = probe_groups.select("block", "meeting").distinct().join(members, "block")
    return probe_groups.select("meeting", "doc_id", lit(True).alias("is_guest")).union(
        targets.select("meeting", "doc_id", lit(False))
    )


def _unresolved_buckets(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Find the buckets that span multiple blocks and clusters.

    ``places`` holds each document's block and cluster assignment. Returns each bucket's ``size``
    and its largest cluster (``core``).
    """
    return (
        entries.join(places.drop("signature"), "doc_id")
        .groupBy("key", "family")
        .agg(
            F.count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("size", "family")).alias("core"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        .where(col("spans_blocks") & (col("core.size") < col("size")))
    )


def _divide_crowded_buckets(
    entries: DataFrame,
    places: DataFrame,
    minhash: MinHash,
    block_size: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets and return the updated entries and unresolved buckets.

    A bucket is oversized if the documents outside its largest cluster do not fit in one shard.
    Sub-bucket keys are computed per shard. The same sample of about one block is replicated to
    every shard of a bucket, so that they all agree on which symbols are rare.
    """

    def rekey_shard(shard: pa.Table) -> pa.Table:
        key, doc_id, in_sample, is_primary = columns(
            shard, "key", "doc_id", "in_sample", "is_own"
        )
        signatures = unpack_rows(shard["signature"], "<u2")
        rows, tokens = minhash.rare_marks(signatures[is_primary], signatures[in_sample])
        subkeys = (
            hash_with_positions(mix64(key[:1]), tokens).view(np.int64) & ~_PLACE_MASK
            | key[0] & _PLACE_MASK
        )
        return pa.table({"key": subkeys, "doc_id": doc_id[is_primary][rows]})

    shard_size = _BLOCKS_PER_STRIP * block_size
    size = col("size")
    buckets = store(_unresolved_buckets(entries, places))
    is_oversized = size - col("core.size") > shard_size
    if buckets.where(is_oversized).isEmpty():
        return entries, buckets
    n_shards = ceil(size / shard_size)
    in_sample = _subgroup_index(ceil(size / block_size)) == 0
    primary_shard = _subgroup_index(n_shards)
    shards = when(in_sample, sequence(lit(0), n_shards - 1)).otherwise(
        array(primary_shard)
    )
    rekeyed_entries = store(
        salted_join(entries, buckets.where(is_oversized), ["key"], "doc_id")
        .join(places.select("doc_id", "signature"), "doc_id")
        .withColumn("strip", explode(shards))
        .withColumns({"in_sample": in_sample, "is_own": col("strip") == primary_shard})
        .select("key", "strip", "doc_id", "signature", "in_sample", "is_own")
        .repartition(get_parallelism(entries.sparkSession), "key", "strip")
        .groupBy("key", "strip")
        .applyInArrow(rekey_shard, _INDEX_ENTRY_SCHEMA)
    )
    sub_bucket_entries = store(_drop_singleton_entries(rekeyed_entries))
    buckets = buckets.where(~is_oversized).unionByName(
        _unresolved_buckets(sub_bucket_entries, places)
    )
    return entries.unionByName(sub_bucket_entries), store(buckets)


def _find_candidate_blocks(
    entries: DataFrame,
    buckets: DataFrame,
    places: DataFrame,
    minhash: MinHash,
    shard_size: int,
) -> DataFrame:
    """Pair documents with each other ``block`` that holds a candidate match to verify."""
    # The largest cluster's shards are numbered last and are never paired with each other in a tile.
    is_sharded = col("size") > shard_size
    n_non_core = ceil((col("size") - col("core.size")) / shard_size)
    n_core = when(is_sharded, ceil(col("core.size") / shard_size)).otherwise(0)
    in_core = is_sharded & (col("family") == col("core.family"))
    shard = when(in_core, n_non_core + _subgroup_index(n_core)).otherwise(
        _subgroup_index(n_non_core)
    )
    paired_shards = sequence(
        lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    return (
        salted_join(entries, buckets, ["key"], "doc_id")
        .join(places, "doc_id")
        .select(
            "key",
            *places.columns,
            shard.alias("strip"),
            explode(paired_shards).alias("facing"),
        )
        .withColumn(
            "tile", xxhash64(least("strip", "facing"), greatest("strip", "facing"))
        )
        .repartition(get_parallelism(entries.sparkSession), "key", "tile")
        .sortWithinPartitions("key", "tile", "strip")
        .mapInArrow(partial(_hamming_join, minhash), "doc_id long, block long")
        .distinct()
    )


def _verify_candidates(
    groups: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidate pairs within each comparison group.

    Returns one row per document and group, where ``family`` is the id of the root document of its
    connected component in that group.
    """

    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("is_guest", "descending"), ("doc_id", "ascending")])
        doc_id, is_probe = columns(group, "doc_id", "is_guest")
        signatures = unpack_rows(group["signature"], "<u2")
        is_candidate = np.array(
            [minhash.are_close(signatures != signature) for signature in signatures]
        )
        left, right = np.nonzero(np.triu(is_candidate, 1))
        is_match = minhash.are_similar(group["text"], left, right)
        cluster_id = doc_id[_local_roots(len(doc_id), left[is_match], right[is_match])]
        return pa.table({"doc_id": doc_id, "family": cluster_id, "is_guest": is_probe})

    return (
        groups.join(members.select("doc_id", "signature", "text"), "doc_id")
        .repartition(get_parallelism(members.sparkSession), "meeting")
        .groupBy("meeting")
        .applyInArrow(verify_group, "doc_id long, family long, is_guest boolean")
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        digests = np.stack(
            [hash_sums(shingles, offsets), hash_sums(mix64(shingles), offsets)], 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pack_rows(digests),
                "signature": pack_rows(minhash.signatures(shingles, offsets)),
            }
        )


def _index_entries(minhash: MinHash, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SIGNATURE_BYTES_PER_BATCH, by="signature"):
        keys = minhash.index_keys(unpack_rows(batch["signature"], "<u2")).view(np.int64)
        keys = keys & ~_PLACE_MASK | np.arange(keys.shape[1]) & _PLACE_MASK
        doc_id = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"key": keys.ravel(), "doc_id": doc_id})


def _filter_shared_key_entries(batches: Batches) -> Batches:
    """Keep the sorted entries whose key occurs more than once.

    The first and last keys of a batch are always kept because they may span a batch boundary.
    """
    for batch in filter(len, batches):
        run_lengths = np.diff(run_offsets(batch["key"].to_numpy()))
        is_shared = run_lengths > 1
        is_shared[[0, -1]] = True
        yield batch.filter(np.repeat(is_shared, run_lengths))


def _hamming_join(minhash: MinHash, batches: Batches) -> Batches:
    for batch in align_batches_to_keys(batches, "key", "tile"):
        key, doc_id, block_id, cluster_id = columns(
            batch, "key", "doc_id", "block", "family"
        )
        signatures = unpack_rows(batch["signature"], "<u2")
        blocks, block_index = np.unique(block_id, return_inverse=True)
        # Prefer documents that are not connected to their hub as probes, since there are fewer.
        probe_priority = columns(batch, "strays")[0] * len(blocks) + block_index
        packed_probes = []
        for a, b in _tile_pairs(batch):
            is_unresolved = (block_id[a] != block_id[b]) & (
                cluster_id[a] != cluster_id[b]
            )
            a, b = a[is_unresolved], b[is_unresolved]
            mismatches = signatures[a] != signatures[b]
            candidates = np.flatnonzero(minhash.are_close(mismatches))
            # A pair can collide in many buckets. Deduplicate by emitting it only from the first.
            first_key_position = minhash.first_shared_key(mismatches[candidates])
            to_emit = candidates[
                (first_key_position ^ key[a[candidates]]) & _PLACE_MASK == 0
            ]
            a, b = a[to_emit], b[to_emit]
            probe, target = np.where(
                probe_priority[a] > probe_priority[b], (a, b), (b, a)
            )
            packed_probes.append(pd.unique(probe * len(blocks) + block_index[target]))
        probe, target = np.divmod(pd.unique(np.concatenate(packed_probes)), len(blocks))
        yield pa.record_batch({"doc_id": doc_id[probe], "block": blocks[target]})


def _tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    key, tile, shard, paired_shard = columns(batch, "key", "tile", "strip", "facing")
    tile_offsets = run_offsets(key, tile)
    rows = np.arange(len(batch))
    tile_index = parent_indices(tile_offsets)
    end = tile_offsets[1:][tile_index]
    second_shard_start = (
        tile_offsets[:-1] + count_per_row(shard < paired_shard, tile_offsets)
    )[tile_index]
    start = np.select(
        [shard == paired_shard, shard < paired_shard],
        [rows + 1, second_shard_start],
        end,
    )
    counts = end - start
    for chunk in slices_by_weight(counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            start[chunk], counts[chunk]
        )


def _local_roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its component, using union-find."""
    roots = np.arange(size)
    while (roots[first] != roots[second]).any():
        a, b = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
