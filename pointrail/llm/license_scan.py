"""Detect licence statements using ordered signature rules.

Each batch is prefiltered by comparing word hashes with the rules' keyword hashes, so a pattern runs
only on texts that contain all of its keywords. Matches nested inside a longer match are
suppressed. Remaining overlaps are resolved by highest priority, then longest match, then earliest
rule. Rows are scanned independently, so the scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pointrail.llm.batches import Batches, split_batches
from pointrail.llm.corpus import select_id_and_text, ensure_parallelism
from pointrail.llm.license_rules import NO_LICENSE, RULES, Rule
from pointrail.llm.words import Words, build_translation_table

_PUNCTUATION = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
_NORMALIZATION_TABLE = build_translation_table(_PUNCTUATION, lower_case=True)

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "rule": pa.int32(),
        "confidence": pa.float64(),
        "pinned": pa.bool_(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class Match(NamedTuple):
    """A word span ``[start, end)`` matched by the rule at index ``rule``."""

    start: int
    end: int
    rule: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect the licences declared in each document.

    Returns ``doc_id``, ``n_words``, ``detections`` (in text order: ``label``, the word offsets
    ``start`` and ``end``, ``rule``, ``confidence``, ``pinned``), ``labels`` (distinct, sorted,
    comma-separated) and ``score`` (the highest confidence, or 0). Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased.

    Null or empty texts have no detections. Texts are never truncated, other columns are ignored,
    and empty input produces empty output. Null ids and duplicate rows are preserved.
    """
    texts = ensure_parallelism(select_id_and_text(docs))
    return texts.mapInArrow(
        partial(_scan_batches, rules), from_arrow_schema(_SCAN_SCHEMA)
    ).withColumns(
        {
            "labels": format_labels(col("detections")),
            "score": zeroifnull(array_max("detections.confidence")),
        }
    )


def format_labels(detections: Column) -> Column:
    """Format the distinct detection labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(detections["label"])), ",")


def resolve_overlaps(matches: Iterable[Match], rules: Sequence[Rule]) -> list[Match]:
    """Resolve overlaps and return the remaining matches in text order.

    Pinned matches are never suppressed and do not suppress other matches.
    """

    def precedence_key(match: Match) -> tuple[int, ...]:
        return (
            -rules[match.rule].priority,
            match.start - match.end,
            match.rule,
            match.start,
        )

    selected, outermost, max_end = [], [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, precedence_key(match))
    ):
        if rules[match.rule].pinned:
            selected.append(match)
        elif match.end > max_end:
            outermost.append(match)
            max_end = match.end
    covered_positions: set[int] = set()
    for match in sorted(outermost, key=precedence_key):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            covered_positions.update(range(match.start, match.end))
            selected.append(match)
    return sorted(match for match in selected if rules[match.rule].label != NO_LICENSE)


class Scanner:
    """Applies ``rules`` to batches of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        keywords = sorted({word for rule in rules for word in rule.keywords})
        keyword_to_id = {word: keyword_id for keyword_id, word in enumerate(keywords)}
        self._keywords = pd.Index(Words(pa.array(keywords, pa.string())).hashes)
        # Index each rule by its longest keyword, which tends to be the most selective.
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            required = {keyword_to_id[word] for word in rule.keywords}
            self._gates[keyword_to_id[max(rule.keywords, key=len)]].append(
                (rule_id, required)
            )
        self._pattern = cache(
            lambda rule_id: re.compile(
                rf"(?<![^ ])(?:{rules[rule_id].pattern.lower()})(?![^ ])"
            )
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Return the word count and detections for each text."""
        words = Words(texts, _NORMALIZATION_TABLE)
        detections: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, candidate_rule_ids in self._open_rules(words).items():
            text = words.data[words.text_offsets[row] : words.text_offsets[row + 1]]
            matches = resolve_overlaps(
                self._matches(text, candidate_rule_ids), self._rules
            )
            detections[row] = list(map(self._detection, matches))
        return words.counts, detections

    def _open_rules(self, words: Words) -> dict[int, list[int]]:
        """Map each row to the rules whose keywords are all present, omitting rows with none."""
        keyword_ids = self._keywords.get_indexer(words.hashes)
        hits = np.flatnonzero(keyword_ids >= 0)
        rows = np.searchsorted(words.offsets, hits, "right") - 1
        keywords_by_row = defaultdict(set)
        for packed_pair in pd.unique(rows << 32 | keyword_ids[hits]).tolist():
            keywords_by_row[packed_pair >> 32].add(packed_pair & 0xFFFFFFFF)
        candidates_by_row = {
            row: [
                rule_id
                for keyword_id in found
                for rule_id, required in self._gates[keyword_id]
                if required <= found
            ]
            for row, found in keywords_by_row.items()
        }
        return {
            row: rule_ids for row, rule_ids in candidates_by_row.items() if rule_ids
        }

    def _matches(self, text: bytes, rules: Iterable[int]) -> list[Match]:
        words = [word.decode(errors="replace") for word in text.split()]
        word_starts = np.fromiter(
            accumulate((len(word) + 1 for word in words), initial=0), np.int64
        )
        normalized_text = " ".join(words)
        return [
            Match(*np.searchsorted(word_starts, regex_match.span()).tolist(), rule_id)
            for rule_id in rules
            for regex_match in self._pattern(rule_id).finditer(normalized_text)
        ]

    def _detection(self, match: Match) -> dict:
        rule = self._rules[match.rule]
        rule_fields = {
            "label": rule.label,
            "confidence": rule.confidence,
            "pinned": rule.pinned,
        }
        return rule_fields | match._asdict()


def _scan_batches(rules: Sequence[Rule], batches: Batches) -> Batches:
    scanner = Scanner(rules)
    for batch in split_batches(batches):
        yield pa.record_batch(
            [batch["doc_id"], *scanner.scan(batch["text"])], schema=_SCAN_SCHEMA
        )
