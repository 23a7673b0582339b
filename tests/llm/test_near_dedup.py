import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pointrail.llm import near_dedup
from pointrail.llm.minhash import MinHash
from pointrail.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    lower,
    generate_text,
    split_words,
)
from tests.support import assert_rows, rows


def shingles(text):
    words = split_words(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, doc_shingles in shingle_sets.items():
        for b, n_shared in Counter(
            b for shingle in doc_shingles for b in inverted_index[shingle]
        ).items():
            if (
                100 * n_shared
                >= 75 * (len(doc_shingles) + len(shingle_sets[b]) - n_shared)
                and b not in components[a]
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(a)
    return [
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in texts
    ]


def test_components_match_brute_force(corpus):
    docs, texts = corpus
    assert_rows(find_near_duplicates(docs), brute_force_near_dedup(texts))


@pytest.mark.parametrize("block_size", [1, 6])
def test_finds_sparse_clusters_and_chains_across_blocks(
    spark, tiny_batches, block_size
):
    original = generate_text("original", 150)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 4))
    variants = [
        replace_random_words(original, f"variant {i}", 2 + i % 7) for i in range(90)
    ]
    subvariants = [
        replace_random_words(text, f"offshoot {i}", 2)
        for i, text in enumerate(variants[:30])
    ]
    texts_with_passage = [f"{generate_text(i, 25)} {passage}" for i in range(40)]
    all_texts = [
        *chain,
        *variants,
        *subvariants,
        *texts_with_passage,
        *[variants[0].upper()] * 30,
    ]
    random.Random(0).shuffle(all_texts)
    texts = dict(enumerate(all_texts))
    actual = find_near_duplicates(
        create_documents_df(spark, texts), block_size=block_size
    )
    assert_rows(actual, brute_force_near_dedup(texts))


def test_splitting_skewed_buckets_reduces_pairs_without_losing_matches(
    spark, monkeypatch
):
    passage = generate_text("passage", 50)
    texts = {i: f"{generate_text(i, 60)} {passage}" for i in range(2_000)}
    texts |= {-1 - i: replace_random_words(texts[i], i, 2) for i in range(60)}
    original_split = near_dedup._divide_crowded_buckets
    n_pairs = []

    def split_and_count_pairs(entries, assignments, *settings):
        split_result = original_split(entries, assignments, *settings)
        for buckets in (
            near_dedup._unresolved_buckets(entries, assignments),
            split_result[1],
        ):
            n_pairs.append(buckets.selectExpr("sum(size * (size - 1) / 2)").first()[0])
        return split_result

    def assign_self_as_hub(entries):
        return entries.select("doc_id", col("doc_id").alias("hub")).distinct()

    # Make each document its own hub so that all matches must be found through the buckets.
    monkeypatch.setattr(near_dedup, "_hubs", assign_self_as_hub)
    monkeypatch.setattr(near_dedup, "_divide_crowded_buckets", split_and_count_pairs)
    monkeypatch.setattr(near_dedup, "_BLOCKS_PER_STRIP", 1)
    actual = find_near_duplicates(create_documents_df(spark, texts), block_size=24)
    expected = {i: -1 - i if 0 <= i < 60 else i for i in texts}
    assert dict(rows(actual, "doc_id", "component_id")) == expected
    assert n_pairs[1] < n_pairs[0] / 10


@pytest.mark.parametrize("n_common", [0, 40, 72, 73, 120])
def test_signatures_within_max_distance_share_a_rare_feature(n_common):
    minhash = MinHash()
    rng = np.random.default_rng(n_common)
    signature = rng.integers(0, 2**16, 120).astype("<u2")
    rare_positions = np.sort(rng.permutation(120)[n_common:])
    sample = np.stack([signature, signature])
    sample[:, rare_positions] ^= 2
    rare_first = np.append(rare_positions, np.setdiff1d(np.arange(120), rare_positions))
    for order in [rare_first, *(rng.permutation(120) for _ in range(200))]:
        perturbed = signature.copy()
        perturbed[order[: minhash.max_distance]] ^= rng.integers(
            1, 3, minhash.max_distance, "<u2"
        )
        row_indices, features = minhash.rare_marks(
            np.stack([signature, perturbed]), sample
        )
        assert set(features[row_indices == 0]) & set(features[row_indices == 1])
        assert np.bincount(row_indices).max() <= minhash.max_distance + 1


def test_jaccard_threshold_is_inclusive(spark):
    words = generate_text("edge", 104).split()
    texts = {1: " ".join(words), 2: " ".join(words[:79]), 3: " ".join(words[26:])}
    assert rows(
        find_near_duplicates(create_documents_df(spark, texts)),
        "n_shingles",
        "component_id",
    ) == [
        (74, 3),
        (75, 1),
        (100, 1),
    ]


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_an_index_key(errors):
    minhash = MinHash(chunk_errors=errors)
    rng = np.random.default_rng(errors)
    signature = rng.integers(0, 2**16, 120).astype("<u2")
    round_robin_order = np.arange(120).reshape(24, 5).T.ravel()

    def shares_index_key(positions):
        perturbed = signature.copy()
        perturbed[positions] ^= 1
        keys = minhash.index_keys(np.stack([signature, perturbed]))
        return (keys[0] == keys[1]).any()

    for order in [round_robin_order, *(rng.permutation(120) for _ in range(200))]:
        assert shares_index_key(order[: minhash.max_distance])
    assert not shares_index_key(round_robin_order[: minhash.max_distance + 1])


def test_signature_distances_at_the_threshold_are_binomial():
    minhash, texts = MinHash(), []
    for seed in range(3_000):
        words = [f"{seed}-{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[:79])]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    differences = signatures[0::2] != signatures[1::2]
    assert differences.sum(axis=1).mean() == pytest.approx(30, abs=0.4)
    assert differences.sum(axis=1).std() == pytest.approx(4.74, abs=0.3)
    assert minhash.are_close(differences).mean() >= 0.999
