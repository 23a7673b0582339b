import random

import pytest

from pointrail.llm.suffix_dedup import (
    PassageSettings,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def assert_equals_brute_force(result, texts, window_size=50):
    result = collect_by_doc_id(result)
    seen_hashes = set()
    assert set(result) == set(texts)
    for doc_id, text in sorted(texts.items()):
        words, removed_positions, row = split_words(text), set(), result[doc_id]
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(words[start : start + window_size]))
            if window_hash in seen_hashes:
                removed_positions.update(range(start, start + window_size))
            seen_hashes.add(window_hash)
        starts = sorted(n for n in removed_positions if n - 1 not in removed_positions)
        ends = sorted(
            n + 1 for n in removed_positions if n + 1 not in removed_positions
        )
        assert row["removed_spans"] == [
            {"start": a, "end": b} for a, b in zip(starts, ends)
        ]
        assert (row["n_words"], row["n_removed_words"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            w for n, w in enumerate(words) if n not in removed_positions
        ]
        assert removed_positions or row["text"] == text


def test_removed_spans_match_brute_force(corpus):
    docs, texts = corpus
    assert_equals_brute_force(find_repeated_passages(docs), texts)


def test_handles_frequent_passage_and_near_duplicates_in_split_runs(
    spark, tiny_batches
):
    passage = generate_text("passage", 53)
    original = generate_text("original", 200)
    texts = {
        i: f"{generate_text(i, i % 40)} {passage} {generate_text(-i - 999, 9)}"
        for i in range(0, 180, 3)
    }
    texts |= {i: replace_random_words(original, i, 3) for i in range(1, 180, 3)}
    result = find_repeated_passages(
        create_documents_df(spark, texts), PassageSettings(run_limit=4)
    )
    assert_equals_brute_force(result, texts)


@pytest.mark.parametrize("key_words, run_limit", [(1, 5), (4, 1_000), (10, 2)])
def test_finds_duplicates_when_adjacent_suffix_has_shorter_common_prefix(
    spark, key_words, run_limit
):
    rng = random.Random(key_words)
    texts = {i: " ".join(rng.choices("ab", k=rng.randrange(60))) for i in range(60)}
    result = find_repeated_passages(
        create_documents_df(spark, texts), PassageSettings(11, key_words, run_limit)
    )
    assert_equals_brute_force(result, texts, 11)


def test_removes_only_repeated_passages_of_at_least_fifty_words(spark):
    long = generate_text("long", 50)
    short = generate_text("short", 49)
    texts = {
        1: f"{long} and {short}",
        2: f"Über\n{long}\n  rest {short}",
        3: f" {long} ",
        4: None,
    }
    deduplicated = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert {i: row["text"] for i, row in deduplicated.items()} == {
        1: texts[1],
        2: f"Über\nrest {short}",
        4: None,
    }
    assert deduplicated[2]["n_chars"] == len(deduplicated[2]["text"])
