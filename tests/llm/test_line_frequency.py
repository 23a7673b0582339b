import re
from collections import Counter, defaultdict

from pointrail.llm.line_frequency import (
    QualityRules,
    filter_documents,
    evaluate_document_quality,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    lower,
    generate_text,
    split_words,
)

# Synthetic boilerplate footer.
FOOTER = "Page 12 of the Example Gazette"


def brute_force_line_frequency(texts, sources, rules=QualityRules()):
    def normalize_line(line):
        return tuple(split_words(re.sub("[0-9]", "0", lower(line))))

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for doc_id, text in texts.items():
        texts_by_host[sources.get(doc_id)].add(text)
        for line in (text or "").split("\n"):
            texts_by_host_line[sources.get(doc_id), normalize_line(line)].add(text)

    for doc_id, text in texts.items():
        words, lines, host = (
            split_words(text),
            (text or "").split("\n"),
            sources.get(doc_id),
        )
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
        scaled_threshold = rules.max_line_share * len(texts_by_host[host])
        threshold = max(
            rules.min_line_documents, min(scaled_threshold, rules.max_line_documents)
        )
        nonblank_lines = {n: line for n, line in enumerate(lines) if split_words(line)}
        removed_lines = [
            n
            for n, line in nonblank_lines.items()
            if len(texts_by_host_line[host, normalize_line(line)]) > threshold
        ]
        n_words_left = len(words) - sum(
            len(split_words(lines[n])) for n in removed_lines
        )
        base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        too_few_words_left = bool(removed_lines) and (
            n_words_left < 10 or 5 * n_words_left < len(words)
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
            "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines.values())),
            "n_repeat_words": len(repeated_positions),
            "base_failed": base_failed,
            "kept": not base_failed and not too_few_words_left,
            "removed_lines": removed_lines,
            "n_words_left": n_words_left,
            "depleted": too_few_words_left,
        }


def test_quality_results_match_brute_force(corpus):
    docs_df, texts = corpus
    sources = dict(docs_df.select("doc_id", "source").collect())
    expected = {
        row["doc_id"]: row for row in brute_force_line_frequency(texts, sources)
    }
    assert collect_by_doc_id(evaluate_document_quality(docs_df)) == expected


def test_removes_footer_only_on_host_where_it_is_frequent(spark, tiny_batches):
    texts = {i: f"{generate_text(i, 30)}\n\n{FOOTER}" for i in range(12)}
    texts[0] = f"  PAGE 97 of\tthe example gazette\r\n{generate_text(0, 30)}"
    texts[1] = f"{FOOTER}\nonly five words are left"
    sources = {i: "busy" if i < 7 else "calm" for i in texts}
    filtered_docs = collect_by_doc_id(
        filter_documents(create_documents_df(spark, texts, sources))
    )
    assert set(filtered_docs) == set(texts) - {1}
    assert filtered_docs[0]["text"] == generate_text(0, 30)
    assert filtered_docs[2]["text"] == generate_text(2, 30) + "\n"
    assert filtered_docs[2]["n_chars"] == len(filtered_docs[2]["text"])
    assert all(filtered_docs[i]["text"] == texts[i] for i in range(7, 12))


def test_duplicate_texts_count_once(spark):
    results = collect_by_doc_id(
        evaluate_document_quality(
            create_documents_df(spark, {i: generate_text(0, 30) for i in range(50)})
        )
    )
    assert all(row["kept"] and not row["removed_lines"] for row in results.values())


def test_threshold_scales_with_host_size_within_bounds(spark):
    rules = QualityRules(
        max_line_share=0.25, min_line_documents=2, max_line_documents=8
    )
    footer_and_doc_counts = [(2, 4), (3, 4), (5, 20), (6, 20), (8, 60), (9, 60)]
    texts, sources = {}, {}
    for host, (n_with_footer, n_docs) in enumerate(footer_and_doc_counts):
        for index in range(n_docs):
            doc_id = 100 * host + index
            texts[doc_id] = generate_text(doc_id, 20) + f"\n{FOOTER}" * (
                index < n_with_footer
            )
            sources[doc_id] = str(host)
    results = collect_by_doc_id(
        evaluate_document_quality(create_documents_df(spark, texts, sources), rules)
    )
    assert [results[100 * host]["removed_lines"] for host in range(6)] == [[], [1]] * 3
