import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from pointrail.llm import lm_scoring
from pointrail.llm.lm_scoring import TreeSettings, score_documents, train_language_model
from pointrail.llm.queries import suffix_tree_scores
from pointrail.plans import workspace
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    load_document_column,
    lower,
    split_words,
)

END, RARE = "end mark", "rare word"


def tokenize(text):
    return [*split_words(lower(text)), END]


def assert_unigram_columns(scores, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    assert set(scores) == set(texts)
    for doc_id, text in texts.items():
        token_counts, row = [counts[token] for token in tokenize(text)], scores[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )
        assert -math.inf < row["score"] <= 0


def build_reference_tree_scorer(train_texts, settings):
    """Return a reference suffix tree scorer that stores each context's full distribution in a dict."""
    word_counts = Counter(token for text in train_texts for token in tokenize(text))

    def to_symbols(text):
        return END, *(
            t if t == END or word_counts[t] >= settings.min_count else RARE
            for t in tokenize(text)
        )

    counts_by_context = defaultdict(Counter)
    weights = Counter({RARE: 1})
    for word, count in word_counts.items():
        weights[word if word == END or count >= settings.min_count else RARE] += (
            count + 1
        )
    for sequence in map(to_symbols, train_texts):
        for end in range(1, len(sequence)):
            for start in range(max(0, end - settings.max_depth), end):
                counts_by_context[sequence[start:end]][sequence[end]] += 1

    @cache
    def get_distribution(context):
        if not context:
            return {
                symbol: weight / weights.total() for symbol, weight in weights.items()
            }
        backoff_probs = get_distribution(context[1:])
        next_counts = counts_by_context[context]
        explicit_probs = {
            symbol: (count + settings.prior * backoff_probs[symbol])
            / (next_counts.total() + settings.prior)
            for symbol, count in next_counts.items()
            if count >= settings.min_count
        }
        backoff_weight = (1 - sum(explicit_probs.values())) / max(
            1 - sum(map(backoff_probs.get, explicit_probs)), 1e-300
        )
        probs = {
            symbol: explicit_probs.get(symbol, p * backoff_weight)
            for symbol, p in backoff_probs.items()
        }
        assert sum(probs.values()) == pytest.approx(1)
        gain = next_counts.total() * sum(
            p * math.log(p / backoff_probs[symbol]) for symbol, p in probs.items()
        )
        return (
            probs
            if explicit_probs and gain >= settings.min_gain * len(explicit_probs)
            else backoff_probs
        )

    def score(text):
        sequence, total = to_symbols(text), 0.0
        for end, token in enumerate(tokenize(text), 1):
            p = get_distribution(sequence[max(0, end - settings.max_depth) : end])[
                sequence[end]
            ]
            total += math.log10(
                p
                * ((word_counts[token] + 1) / weights[RARE]) ** (sequence[end] == RARE)
            )
        return total

    return score


def generate_context_dependent_text(seed):
    """Generate text in which the word after "of the" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "top of the hill",
        "end of the day",
        "Cat",
        "dog dog",
        f"rare{rng.randrange(400)}",
    ]
    return " ".join(rng.choices(phrases, [4, 4, 3, 3, 1], k=rng.randrange(12)))


def test_unigram_columns_match_brute_force(corpus):
    docs, texts = corpus
    scores = collect_by_doc_id(score_documents(docs, train_language_model(docs)))
    assert_unigram_columns(scores, texts, texts.values())


def test_scores_match_reference_and_improve_with_longer_contexts(spark, tiny_batches):
    train_texts = {i: generate_context_dependent_text(i) for i in range(300)}
    eval_texts = {i: generate_context_dependent_text(i) for i in range(300, 360)}
    totals = []
    for depth in (1, 3):
        settings = TreeSettings(max_depth=depth, prior=5.0)
        model = train_language_model(create_documents_df(spark, train_texts), settings)
        scores = collect_by_doc_id(
            score_documents(create_documents_df(spark, eval_texts), model)
        )
        reference_scorer = build_reference_tree_scorer(train_texts.values(), settings)
        assert {i: row["score"] for i, row in scores.items()} == pytest.approx(
            {i: reference_scorer(text) for i, text in eval_texts.items()}
        )
        totals.append(sum(row["score"] for row in scores.values()))
    assert (
        sum(row["base_score"] for row in scores.values()) < totals[0] < totals[1] - 40
    )


@pytest.mark.parametrize("most", [(0, 0, 1), (2_000, 9, 4)])
def test_scores_are_independent_of_broadcast_sizes(spark, tiny_batches, most):
    train_texts = {i: generate_context_dependent_text(i) for i in range(300)}
    eval_texts = {i: generate_context_dependent_text(i) for i in range(300, 360)}
    settings = TreeSettings(prior=5.0)
    sizes = lm_scoring.BroadcastSizes(*most)
    model = train_language_model(
        create_documents_df(spark, train_texts), settings, sizes
    )
    scores = collect_by_doc_id(
        score_documents(create_documents_df(spark, eval_texts), model, sizes)
    )
    reference_scorer = build_reference_tree_scorer(train_texts.values(), settings)
    assert_unigram_columns(scores, eval_texts, train_texts.values())
    assert {i: row["score"] for i, row in scores.items()} == pytest.approx(
        {i: reference_scorer(text) for i, text in eval_texts.items()}
    )


def test_non_broadcast_lookups_do_not_explode_tokens(spark, monkeypatch):
    docs = create_documents_df(
        spark, {i: generate_context_dependent_text(i) for i in range(100)}
    )
    model = train_language_model(docs, TreeSettings(max_depth=1, prior=5.0))
    plans = []
    original_write = workspace._write_and_read

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df, path)

    monkeypatch.setattr(workspace, "_write_and_read", record_plan_and_write)
    scores = score_documents(docs, model, lm_scoring.BroadcastSizes(0, 0, 1))
    assert scores.filter("score > base_score").count() > 80
    assert plans and not any("Generate" in plan for plan in plans)


def test_learns_rare_phrase_in_large_unrelated_corpus(spark):
    # Synthetic corpus: eight copies of a phrase among nine million filler tokens.
    phrase = "quick brown fox jumps"
    text = when(col("id") < 8, phrase).otherwise(repeat(lit("a "), 9_000))
    docs = spark.range(1_008).select(col("id").alias("doc_id"), text.alias("text"))
    model = train_language_model(docs, TreeSettings(prior=5.0))
    scores = collect_by_doc_id(
        score_documents(
            create_documents_df(spark, {1: phrase, 2: "fox quick jumps brown"}), model
        )
    )
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert scores[1]["score"] > scores[2]["score"] + 10


def test_prunes_uninformative_contexts(spark):
    rng = random.Random(0)
    texts = {i: " ".join(rng.choices("abcde", k=2_000)) for i in range(5)}
    assert train_language_model(create_documents_df(spark, texts)).tree.n_states == 1


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(create_documents_df(spark, {}))
    (row,) = score_documents(
        create_documents_df(spark, {1: "two words"}), model
    ).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0)


def test_tree_outperforms_unigram_model_on_held_out_documents(spark, data_dir):
    texts = load_document_column(data_dir)
    scores = collect_by_doc_id(suffix_tree_scores(spark, data_dir))
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    train_texts = [text for i, text in texts.items() if i not in held_out]
    assert_unigram_columns(scores, texts, train_texts)
    assert {i for i, row in scores.items() if row["held_out"]} == held_out
    assert {row["train_tokens"] for row in scores.values()} == {
        sum(len(tokenize(t)) for t in train_texts)
    }
    assert sum(
        scores[i]["score"] > scores[i]["base_score"] for i in held_out
    ) > 0.8 * len(held_out)
