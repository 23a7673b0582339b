"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996) stored as a table and fitted by joins.

Symbols are small integers. :data:`END_SYMBOL` terminates every text and also precedes its first
symbol, and no context extends back past it. An n-gram is identified by a 64-bit key; the key of a
unigram is the symbol itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    log10,
    when,
)

from pointrail.llm.key_filter import KeyFilter
from pointrail.llm.words import hash_with_positions
from pointrail.plans.workspace import scratch, stored

END_SYMBOL = 0

_EPSILON = 1e-300


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree of ``n_states`` contexts, including the empty one, of up to ``depth`` symbols.

    A state lists its frequent successors. Any other symbol backs off to its probability in the next
    shorter state, times the state's escape weight. Each state therefore scales the lower-order
    probability by a factor, and ``weights`` holds the log10 of these factors per n-gram, as
    ``key``, ``count`` and ``weight``. A text's log10 probability under its longest suffix states
    equals that under the root plus the weights of all its n-grams, looked up in any order.
    """

    weights: DataFrame
    n_states: int
    depth: int


def sequence_keys(
    symbols: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and keys of n-grams in whole texts, for n from 1 to ``depth + 1``."""
    continues_text = _shift_right(symbols, END_SYMBOL) != END_SYMBOL
    keys = symbols.astype(np.int64)
    is_valid = np.ones(len(symbols), bool)
    yield np.arange(len(symbols)), keys
    for _ in range(depth):
        keys = _extend_keys(_shift_right(keys, END_SYMBOL), symbols)
        yield np.flatnonzero(is_valid), keys[is_valid]
        is_valid = continues_text & _shift_right(is_valid, False)


def compute_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the key of each row of symbols in ``ngrams``."""
    return reduce(_extend_keys, ngrams.T[1:], ngrams[:, 0].astype(np.int64))


def generate_candidate_ngrams(
    symbols: np.ndarray, key_filters: Sequence[KeyFilter]
) -> np.ndarray:
    """Return next-order n-grams in whole texts whose prefix and suffix may be frequent, as rows.

    ``key_filters`` has one filter of frequent n-grams per order already counted, from bigrams up.
    """
    padded = np.insert(symbols, 0, END_SYMBOL)
    ends, keys = np.arange(1, len(padded)), _extend_keys(
        padded[:-1].astype(np.int64), symbols
    )
    for key_filter in key_filters:
        hits = np.flatnonzero(key_filter.may_hold(keys))
        ends, keys = ends[hits], keys[hits]
        extendable = np.flatnonzero(
            (np.diff(ends) == 1) & (padded[ends[:-1]] != END_SYMBOL)
        )
        ends = ends[extendable] + 1
        keys = _extend_keys(keys[extendable], padded[ends])
    return np.stack(
        [padded[ends - lag] for lag in range(len(key_filters) + 1, -1, -1)], axis=1
    )


def fit_tree(
    root: DataFrame, ngrams_by_order: Sequence[DataFrame], prior: float, min_gain: float
) -> SuffixTree:
    """Fit the tree from the unigram ``key``, ``count`` and ``probability`` in ``root``.

    ``ngrams_by_order`` holds the frequent n-grams of each order from bigrams up: their ``key`` and
    ``count``, and the keys of all but their last symbol (``context``) and all but their first
    (``suffix``).

    A context's distribution is smoothed with ``prior`` pseudo-counts from that of its suffix. The
    context is retained if its count times the Kullback-Leibler divergence between the two is at
    least ``min_gain`` nats per listed successor. A longer context may pass where its suffix fails.
    """
    prob = col("own")
    backoff_prob = col("inherited")
    escape = col("escape")
    lower_order, n_states = root, 1
    factors = root.select("key", "count", lit(1.0).alias("factor")).limit(0)
    # Checkpoint each step so that Spark can split a skewed context with very many successors.
    with scratch(root.sparkSession, "tree-levels") as checkpoint:
        for ngrams in ngrams_by_order:
            smoothed = checkpoint(
                ngrams.join(
                    _prepare_join_side(
                        lower_order, suffix="key", inherited="probability"
                    ),
                    "suffix",
                )
                .join(
                    _prepare_join_side(lower_order, context="key", seen="count"),
                    "context",
                )
                .withColumn(
                    "own", (col("count") + prior * backoff_prob) / (col("seen") + prior)
                )
            )
            states = checkpoint(_states(smoothed, min_gain))
            escape_weights = _prepare_join_side(states, context="key", escape="factor")
            lower_order = checkpoint(
                smoothed.join(escape_weights, "context", "left").select(
                    "key",
                    "count",
                    when(escape.isNull(), backoff_prob)
                    .otherwise(prob)
                    .alias("probability"),
                    (prob / backoff_prob).alias("lift"),
                    "escape",
                )
            )
            successors = lower_order.filter(escape.isNotNull())
            # For listed successors, cancel the escape weight their context applies to all symbols.
            factor = explode(array("lift", 1 / escape))
            factors = factors.union(states).union(
                successors.select("key", "count", factor)
            )
            n_states += states.count()
        weights = factors.groupBy("key").agg(
            F.max("count").alias("count"), F.sum(log10("factor")).alias("weight")
        )
        return SuffixTree(
            stored(weights, "suffix-tree"), n_states, len(ngrams_by_order)
        )


def _states(smoothed: DataFrame, min_gain: float) -> DataFrame:
    """Return the contexts that pass the divergence test, with their escape weight as ``factor``."""
    prob = col("own")
    backoff_prob = col("inherited")
    escape_mass = greatest(1 - F.sum(prob), lit(_EPSILON))
    escape = escape_mass / greatest(1 - F.sum(backoff_prob), lit(_EPSILON))
    gain = F.max("seen") * (
        F.sum(prob * log(prob / backoff_prob)) + escape_mass * log(escape)
    )
    return (
        smoothed.groupBy(col("context").alias("key"))
        .agg(
            F.max("seen").alias("count"),
            escape.alias("factor"),
            (gain >= min_gain * count("*")).alias("is_state"),
        )
        .filter("is_state")
        .drop("is_state")
    )


def _prepare_join_side(df: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename columns, with a sort-merge join hint to prevent broadcasting."""
    return df.select(*aliases.values()).toDF(*aliases).hint("merge")


def _extend_keys(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one symbol to each."""
    return hash_with_positions(keys.view(np.uint64), symbols + 1).view(np.int64)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.insert(values[:-1], 0, fill_value)
