"""The license notices in this file are synthetic test data; none applies to this code."""

import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pointrail.llm.license_rules import NO_LICENSE, RULES, Rule
from pointrail.llm.license_scan import Match, Scanner, resolve_overlaps, scan_licenses
from pointrail.llm.queries import license_report
from tests.llm.corpora import collect_by_doc_id, load_document_column, lower
from tests.support import rows

SCANNER = Scanner(RULES)
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def labels(text):
    return [detection["label"] for detection in SCANNER.scan(pa.array([text]))[1][0]]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2"}),
        ("SPDX-License-Identifier: MIT-0", {"mit-0"}),
        ("under the GNU General Public License, version 3.", {"gpl-3"}),
        ("the GNU Lesser General Public License v3", {"lgpl-3"}),
        ("the GNU Affero General Public License", {"agpl"}),
        ("Licensed under the Apache\nLicense, Version 2.0", {"apache-2"}),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", {"cc-by-nc-sa"}),
        ("creativecommons.org/licenses/by-nd/4.0/", {"cc-by-nd"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("CC BY-NC-ND", {"cc-by-nc", "cc-by-nc-nd"}),
        ("Dual: the 3-clause BSD license, or MPL 2.0.", {"bsd-3", "mpl-2"}),
        ("Tous droits réservés.", {"all-rights-reserved"}),
        ("This work is in the public domain.", {"public-domain"}),
        ("This work is not released into the public domain.", set()),
        ("It is compatible with the GNU GPL v3.", set()),
        ("not released under the MIT license", {"mit"}),
        ("Er kam mit Lizenz; submit license forms; acc by nc; cc by ncé", set()),
    ],
)
def test_detects_license_notices(text, expected):
    assert set(labels(text)) == expected


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("part", range(10))
def test_every_rule_passes_its_keyword_prefilter(part, data):
    for rule in RULES[part::10]:
        pattern = rule.pattern.lower().replace("[^ ]+", "[a-z]{1,5}")
        text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
        assert rule.keywords <= set(text.split()), rule
        assert bool(labels(text)) or rule.label == NO_LICENSE, rule


def test_resolves_overlaps_by_containment_then_priority_then_rule_order():
    rules = [
        Rule(label, "ANY", priority, 1.0) for label, priority in zip("abc", (1, 9, 9))
    ]
    assert resolve_overlaps([Match(0, 5, 0), Match(1, 3, 1)], rules) == [Match(0, 5, 0)]
    assert resolve_overlaps([Match(0, 5, 0), Match(4, 6, 1)], rules) == [Match(4, 6, 1)]
    assert resolve_overlaps(
        [Match(0, 2, 2), Match(0, 2, 1), Match(0, 2, 0)], rules
    ) == [Match(0, 2, 1)]
    assert len(resolve_overlaps([Match(0, 2, 0), Match(2, 4, 1)], rules)) == 2


def test_every_row_is_scanned(corpus):
    docs_df, _ = corpus
    expected = [
        (doc_id, len(split_license_words(text)))
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]
    assert rows(scan_licenses(docs_df), "doc_id", "n_words") == rows(expected)


def test_reports_offsets_of_notices_at_end_of_long_text():
    _, (detections,) = SCANNER.scan(
        pa.array(["wörter, " * 300_000 + "CC-BY-NC cc by nc"])
    )
    assert [(hit["start"], hit["end"]) for hit in detections] == [
        (300_000, 300_003),
        (300_003, 300_006),
    ]


def test_report_matches_reference_phrase_offsets_and_labels(spark, data_dir):
    report = collect_by_doc_id(license_report(spark, data_dir))
    for doc_id, text in load_document_column(data_dir).items():
        normalized, row = f" {' '.join(split_license_words(text))} ", report[doc_id]
        labels_by_offset = {
            normalized.count(" ", 0, match.start()): label
            for phrase, label in PHRASES.items()
            for match in re.finditer(f"(?= {phrase} )", normalized)
        }
        assert row["n_base"] == len(labels_by_offset)
        assert row["first_word"] == min(labels_by_offset, default=None)
        assert row["last_word"] == max(labels_by_offset, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        extra_phrases = {
            "gpl-3": "general public license",
            "all-rights-reserved": "rights reserved",
        }
        expected_labels = {
            *labels_by_offset.values(),
            *(label for label, phrase in extra_phrases.items() if phrase in normalized),
        }
        assert row["labels"] == ",".join(sorted(expected_labels))
        assert (0 < row["score"] <= 1) if expected_labels else row["score"] == 0
