"""Language-model scoring of documents with a word-level probabilistic suffix tree.

Each text is tokenized into words (split on ASCII whitespace, with A-Z lowercased) followed by one
end-of-text token. The model has two parts. Both are computed over all training documents, grow
with the corpus and stay distributed:

* The vocabulary, a table of word counts.
* The suffix tree. Its symbols are the frequent words, the end-of-text token, and one symbol for all
  rare words, which share that symbol's probability in proportion to their add-one smoothed counts.

A word is frequent if it occurs at least ``min_count`` times, regardless of corpus size. The most
frequent rows of each table (the head) are broadcast. The remaining rows (the tail) are fetched with
sharded, array-based lookups, so no step explodes to one row per token, however little of the model
the head covers. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    pmod,
    row_number,
    when,
    zeroifnull,
)

from pointrail.llm.batches import (
    Batches,
    binary_array,
    columns,
    count_per_row,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
    split_batches,
)
from pointrail.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    ensure_parallelism,
)
from pointrail.llm.key_filter import KeyFilter, build_key_filter
from pointrail.llm.shard_lookup import Requests, sharded_lookup
from pointrail.llm.suffix_tree import (
    END_SYMBOL,
    SuffixTree,
    generate_candidate_ngrams,
    fit_tree,
    compute_ngram_keys,
    sequence_keys,
)
from pointrail.llm.words import LOWER_CASE, Words
from pointrail.plans.literals import create_local_df
from pointrail.plans.workspace import Materializer, releasing_shuffles, scratch, stored

RARE_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2

# Words are ranked by descending count within this many hash buckets and the ranks are interleaved,
# which avoids sorting the whole vocabulary in a single task.
_LANES = 4_096

# Number of keys per map-side pre-aggregation batch, and per group after the shuffle.
_KEYS_PER_BATCH = 1 << 21
_TOKENS_PER_SHARD = 1 << 20
_MIN_SHARDS = 64

_PARTIAL_ENCODING_SCHEMA = "doc_id long, symbols binary, n_known long, log_counts double, others binary, places binary"
_WORD_LOOKUP_SCHEMA = "doc_id long, seen long, weight double, found binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "symbols binary, wanted binary"
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the suffix tree.

    Contexts have up to ``max_depth`` tokens. A word or n-gram is a candidate if it occurs at least
    ``min_count`` times. ``prior`` and ``min_gain`` control smoothing and the divergence test; see
    :func:`pointrail.llm.suffix_tree.fit_tree`.
    """

    max_depth: int = 3
    min_count: int = 8
    prior: float = 500.0
    min_gain: float = 4.0


@dataclass(frozen=True)
class BroadcastSizes:
    """Size limits for the data that is broadcast to avoid joins. These do not affect scores."""

    words: int = 1 << 18
    sequences: int = 1 << 19
    filter_slots: int = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``vocabulary`` holds the hash (``word``), ``count`` and ``symbol`` of every word.
    ``total_weight`` is the add-one smoothing denominator: the sum of count + 1 over all distinct
    tokens, plus one for out-of-vocabulary words.
    """

    tree: SuffixTree
    vocabulary: DataFrame
    total_weight: int
    n_texts: int
    n_tokens: int


def train_language_model(
    docs: DataFrame,
    settings: TreeSettings = TreeSettings(),
    sizes: BroadcastSizes = BroadcastSizes(),
) -> LanguageModel:
    """Count the tokens in ``docs``, then n-grams of increasing length, and fit the suffix tree.

    Edge cases are handled as in :func:`score_documents`. On empty input, the vocabulary is empty
    and the model assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = ensure_parallelism(select_id_and_text(deduplicate_by_doc_id(docs)))
    with releasing_shuffles(spark), scratch(spark, "tree-counts") as store:
        vocabulary = _build_vocabulary(texts, settings.min_count)
        n_texts = texts.count()
        root, n_tokens, total_weight = _root(vocabulary, n_texts)

        with scratch(spark, "tree-drafts") as temp_store:
            encodings = _look_up_symbols(
                texts, vocabulary, sizes.words, temp_store
            ).select("symbols", "found")
            encoded_texts = store(
                encodings.mapInArrow(_encode_batches, "symbols binary")
            )

        ngrams: list[DataFrame] = []
        filters: list[KeyFilter] = []
        while len(ngrams) < settings.max_depth and not (
            ngrams and ngrams[-1].isEmpty()
        ):
            if ngrams:
                filters.append(build_key_filter(ngrams[-1], sizes.filter_slots))
            filters_bc = spark.sparkContext.broadcast(tuple(filters))
            ngrams.append(
                store(
                    _count_frequent_ngrams(
                        encoded_texts, filters_bc, settings.min_count, n_tokens
                    )
                )
            )
            filters_bc.unpersist()
        tree = fit_tree(root, ngrams, settings.prior, settings.min_gain)
    return LanguageModel(tree, vocabulary, total_weight, n_texts, n_tokens)


def score_documents(
    docs: DataFrame, model: LanguageModel, sizes: BroadcastSizes = BroadcastSizes()
) -> DataFrame:
    """Compute the log10 probability of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (from
    the tree's root, the add-one unigram model) and ``score`` (from the longest matching suffixes).

    A null or empty text is scored as a single end-of-text token. Texts are never truncated, other
    columns are ignored, and empty input produces empty output. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``.
    """
    spark = docs.sparkSession
    texts = ensure_parallelism(select_id_and_text(deduplicate_by_doc_id(docs)))
    weights = model.tree.weights
    in_head = col("count") > _head_count_threshold(weights, sizes.sequences)
    head = columns(
        weights.where(in_head).select("key", "weight").toArrow(), "key", "weight"
    )
    tree_bc = spark.sparkContext.broadcast(
        (*head, build_key_filter(weights, sizes.filter_slots))
    )
    score_batches = partial(
        _tree_scores, tree_bc, model.tree.depth, model.total_weight, model.n_texts
    )
    with releasing_shuffles(spark), scratch(spark, "tree-scores") as store:
        with scratch(spark, "tree-drafts") as temp_store:
            encodings = _look_up_symbols(
                texts, model.vocabulary, sizes.words, temp_store
            )
            head_scores = store(encodings.mapInArrow(score_batches, _SCORE_SCHEMA))
        tail_scores = sharded_lookup(
            head_scores.select("doc_id", "symbols", "wanted"),
            partial(_tail_ngram_requests, model.tree.depth),
            weights.where(~in_head).select("key", "weight"),
            _sum_weights_by_document,
            "doc_id long, weight double",
            add_up=True,
        )
        result = head_scores.join(tail_scores.hint("merge"), "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            "n_known",
            "base_score",
            (col("score") + zeroifnull("weight")).alias("score"),
        )
        return stored(result, "document-scores")


def _build_vocabulary(texts: DataFrame, min_count: int) -> DataFrame:
    """Count each ``word`` and assign its ``symbol``. More frequent words tend to get lower symbols."""
    bucket = pmod("word", _LANES)
    is_frequent = col("count") >= min_count
    rank = row_number().over(Window.partitionBy(bucket).orderBy(desc("count"), "word"))
    symbol = ((rank.cast("long") - 1) * _LANES + bucket + _FIRST_WORD_SYMBOL).cast(
        "int"
    )
    counts = (
        texts.select("text")
        .mapInArrow(_word_counts, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = counts.withColumn(
        "symbol", when(is_frequent, symbol).otherwise(RARE_SYMBOL)
    )
    return stored(vocabulary, "vocabulary")


def _root(vocabulary: DataFrame, n_texts: int) -> tuple[DataFrame, int, int]:
    """Return per-symbol counts and add-one probabilities, the token count, and the total weight."""
    is_rare = col("symbol") == RARE_SYMBOL
    n_words, n_distinct, n_rare, n_distinct_rare = vocabulary.agg(
        zeroifnull(F.sum("count")),
        F.count("*"),
        zeroifnull(F.sum(when(is_rare, col("count")))),
        count_if(is_rare),
    ).first()
    n_tokens = n_words + n_texts
    total_weight = n_tokens + n_distinct + min(n_texts, 1) + 1
    special_rows = [
        (END_SYMBOL, n_texts, n_texts + 1),
        (RARE_SYMBOL, n_rare, n_rare + n_distinct_rare + 1),
    ]
    root = (
        create_local_df(
            vocabulary.sparkSession, special_rows, "key long, count long, weight long"
        )
        .union(vocabulary.where(~is_rare).select("symbol", "count", col("count") + 1))
        .select("key", "count", (col("weight") / total_weight).alias("probability"))
    )
    return root, n_tokens, total_weight


def _look_up_symbols(
    texts: DataFrame, vocabulary: DataFrame, head_size: int, store: Materializer
) -> DataFrame:
    """Encode each text's head words in ``symbols`` and return its tail lookups in ``found``.

    ``n_known`` is the number of in-vocabulary words in the text, and ``log_counts`` is the sum of
    log10(count + 1) over those words.
    """
    in_head = col("symbol").between(
        _FIRST_WORD_SYMBOL, _FIRST_WORD_SYMBOL + head_size - 1
    )
    head = vocabulary.where(in_head).toArrow().sort_by("symbol")
    head_bc = texts.sparkSession.sparkContext.broadcast(
        columns(head, "word", "symbol", "count")
    )
    head_encoded = store(
        texts.mapInArrow(partial(_encode_head_words, head_bc), _PARTIAL_ENCODING_SCHEMA)
    )
    head_bc.unpersist()
    tail_matches = sharded_lookup(
        head_encoded.select("doc_id", "others", "places"),
        _tail_word_requests,
        vocabulary.where(~in_head).select("word", col("symbol").cast("long"), "count"),
        _aggregate_word_lookups,
        _WORD_LOOKUP_SCHEMA,
    )
    return head_encoded.join(tail_matches.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "symbols",
        "found",
        (col("n_known") + zeroifnull("seen")).alias("n_known"),
        (col("log_counts") + zeroifnull("weight")).alias("log_counts"),
    )


def _count_frequent_ngrams(
    encoded_texts: DataFrame, filters: Broadcast, min_count: int, n_tokens: int
) -> DataFrame:
    """Count the n-grams of the next length and keep those that reach ``min_count``.

    Partial counts are shuffled as packed arrays, one row per shard.
    """
    ngram_length = len(filters.value) + 2

    def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
        ngrams = (
            flatten_bytes(partial_counts["grams"])[0]
            .view(np.int32)
            .reshape(-1, ngram_length)
        )
        keys, ngrams, counts = _sum_counts_by_key(
            ngrams, flatten_bytes(partial_counts["counts"])[0].view(np.int32)
        )
        is_frequent = counts >= min_count
        return pa.table(
            {
                "key": keys[is_frequent],
                "count": counts[is_frequent],
                "context": compute_ngram_keys(ngrams[is_frequent, :-1]),
                "suffix": compute_ngram_keys(ngrams[is_frequent, 1:]),
            }
        )

    count_ngrams = partial(
        _ngram_counts, filters, max(_MIN_SHARDS, n_tokens // _TOKENS_PER_SHARD)
    )
    return (
        encoded_texts.mapInArrow(
            count_ngrams, "shard long, grams binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard, "key long, count long, context long, suffix long"
        )
    )


def _head_count_threshold(df: DataFrame, head_size: int) -> int:
    """Return the smallest ``count`` threshold that at most ``head_size`` rows exceed."""
    for count, n_rows in sorted(
        df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        head_size -= n_rows
        if head_size < 0:
            return count
    return 0


def _word_counts(batches: Batches) -> Batches:
    hashes = (
        Words(batch["text"], LOWER_CASE).hashes.view(np.int64)
        for batch in split_batches(batches)
    )
    for hash_batch in _rebatch_arrays(hashes):
        unique_hashes, counts = np.unique(hash_batch, return_counts=True)
        yield from pa.table({"word": unique_hashes, "count": counts}).to_batches(
            1 << 16
        )


def _ngram_counts(filters: Broadcast, n_shards: int, batches: Batches) -> Batches:
    buffers = (
        flatten_bytes(batch["symbols"])[0]
        for batch in split_batches(batches, by="symbols")
    )
    for candidates in _rebatch_arrays(
        generate_candidate_ngrams(raw.view(np.int32), filters.value) for raw in buffers
    ):
        keys, ngrams, counts = _sum_counts_by_key(
            candidates, np.ones(len(candidates), np.int8)
        )
        shard_ids = (keys >> 32) * n_shards >> 32
        offsets = run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "grams": binary_array(ngrams.ravel(), offsets * ngrams.shape[1]),
                "counts": binary_array(counts.astype(np.int32), offsets),
            }
        )


def _sum_counts_by_key(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys with their n-grams and summed counts."""
    keys = compute_ngram_keys(ngrams)
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    return keys[starts], ngrams.take(order[starts], axis=0), totals


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches, flushing once ``_KEYS_PER_BATCH`` rows are buffered."""
    buffer, n_buffered = [], 0
    for values in arrays:
        buffer.append(values)
        n_buffered += len(values)
        if n_buffered >= _KEYS_PER_BATCH:
            merged = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield np.concatenate(buffer)


def _encode_head_words(shared: Broadcast, batches: Batches) -> Batches:
    """Encode texts using the broadcast head of the vocabulary.

    All other words are encoded as unseen, and their hashes and positions are emitted for lookup.
    """
    hashes, symbols, counts = shared.value
    # Words missing from the head get index -1, which selects the defaults appended here.
    symbols = np.append(symbols, np.int32(RARE_SYMBOL))
    log_counts = np.log10(np.append(counts, 0) + 1)
    head_index = pd.Index(hashes)
    for batch in split_batches(batches):
        words = Words(batch["text"], LOWER_CASE)
        indices = head_index.get_indexer(words.hashes.view(np.int64))
        is_tail = indices < 0
        n_tail = count_per_row(is_tail, words.offsets)
        positions = concat_ranges(0, words.counts)[is_tail].astype(np.int32)
        ends = words.offsets[1:]
        offsets = counts_to_offsets(words.counts + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "symbols": binary_array(
                    np.insert(symbols[indices], ends, END_SYMBOL), offsets
                ),
                "n_known": words.counts - n_tail,
                "log_counts": np.add.reduceat(
                    np.insert(log_counts[indices], ends, 0), offsets[:-1]
                ),
                "others": binary_array(
                    words.hashes[is_tail], counts_to_offsets(n_tail)
                ),
                "places": binary_array(positions, counts_to_offsets(n_tail)),
            }
        )


def _tail_word_requests(batches: Batches) -> Requests:
    for batch in split_batches(batches, by="others"):
        raw, byte_offsets = flatten_bytes(batch["others"])
        hashes = raw.view(np.int64)
        positions = flatten_bytes(batch["places"])[0].view(np.int32)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), np.diff(byte_offsets) // hashes.itemsize
        )
        yield hashes, np.stack([doc_ids, positions], axis=1)


def _aggregate_word_lookups(
    doc_ids: np.ndarray, places: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Aggregate tail word lookups by document. ``found`` holds (position, symbol) pairs."""
    offsets = run_offsets(doc_ids)
    is_frequent = symbols != RARE_SYMBOL
    pairs = np.stack([places[is_frequent], symbols[is_frequent]], axis=1).astype(
        np.int32
    )
    n_pairs = count_per_row(is_frequent, offsets)
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "seen": np.diff(offsets),
            "weight": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            "found": binary_array(pairs.ravel(), 2 * counts_to_offsets(n_pairs)),
        }
    )


def _merge_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Merge tail symbols into the head encoding and return the symbols with per-text offsets."""
    raw, byte_offsets = flatten_bytes(batch["symbols"])
    symbols = raw.view(np.int32).copy()
    offsets, (tail_bytes, tail_byte_offsets) = (
        byte_offsets // symbols.itemsize,
        flatten_bytes(batch["found"]),
    )
    positions, tail_symbols = tail_bytes.view(np.int32).reshape(-1, 2).T
    n_pairs = np.diff(tail_byte_offsets) // (2 * tail_symbols.itemsize)
    symbols[np.repeat(offsets[:-1], n_pairs) + positions] = tail_symbols
    return symbols, offsets


def _encode_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, by="symbols"):
        yield pa.record_batch({"symbols": binary_array(*_merge_symbols(batch))})


def _tree_scores(
    shared: Broadcast, depth: int, total_weight: int, n_texts: int, batches: Batches
) -> Batches:
    """Score texts using the broadcast head of the tree, and flag n-grams that may be in the tail.

    ``wanted`` holds a bitmask per token, with one bit for each length of n-gram ending there.
    """
    head_keys, head_weights, tree_filter = shared.value
    head_index = pd.Index(head_keys)
    weights = np.append(head_weights, 0)
    for batch in split_batches(batches, by="symbols"):
        symbols, offsets = _merge_symbols(batch)
        token_weights = np.zeros(len(symbols))
        lookup_mask = np.zeros((len(symbols), depth // 8 + 1), np.uint8)
        for bit, (ends, keys) in enumerate(sequence_keys(symbols, depth)):
            candidates = np.flatnonzero(tree_filter.may_hold(keys))
            ends, keys = ends[candidates], keys[candidates]
            indices = head_index.get_indexer(keys)
            token_weights[ends] += weights[indices]
            lookup_mask[ends[indices < 0], bit // 8] |= 1 << bit % 8
        n_known, log_counts = columns(batch, "n_known", "log_counts")
        n_tokens = np.diff(offsets)
        base_score = (
            log_counts + math.log10(n_texts + 1) - n_tokens * math.log10(total_weight)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_known + (n_texts > 0),
                "base_score": base_score,
                "score": base_score + np.add.reduceat(token_weights, offsets[:-1]),
                "symbols": binary_array(symbols, offsets),
                "wanted": binary_array(
                    lookup_mask.ravel(), offsets * lookup_mask.shape[1]
                ),
            }
        )


def _tail_ngram_requests(depth: int, batches: Batches) -> Requests:
    for batch in split_batches(batches, by="symbols"):
        raw, byte_offsets = flatten_bytes(batch["symbols"])
        symbols = raw.view(np.int32)
        lookup_mask = flatten_bytes(batch["wanted"])[0].reshape(len(symbols), -1)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), np.diff(byte_offsets) // symbols.itemsize
        )
        requests = []
        for bit, (ends, keys) in enumerate(sequence_keys(symbols, depth)):
            indices = np.flatnonzero(lookup_mask[:, bit // 8][ends] & (1 << bit % 8))
            requests.append((ends[indices], keys[indices]))
        ends, keys = map(np.concatenate, zip(*requests))
        order = np.argsort(ends, kind="stable")
        yield keys[order], doc_ids[ends[order], None]


def _sum_weights_by_document(doc_ids: np.ndarray, weights: np.ndarray) -> pa.Table:
    starts = run_starts(doc_ids)
    return pa.table(
        {"doc_id": doc_ids[starts], "weight": np.add.reduceat(weights, starts)}
    )
