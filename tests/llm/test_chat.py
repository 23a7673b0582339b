"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from pointrail.llm.chat import INSTRUCTION_TEMPLATE, TurnFormat, format_conversations
from pointrail.llm.queries import chat_audit
from pointrail.plans.literals import create_local_df
from tests.support import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)


def collect_audit_digests(turns_df):
    return {row[0]: row[1:5] for row in rows(chat_audit(turns_df))}


def test_segments_include_markers_escapes_and_loss_flags(spark):
    turns = [
        (1, 5, "assistant", "Yes</s>"),
        (1, 2, "user", "[INST] &#1;"),
        (1, 0, "system", None),
    ]
    formatted = (
        format_conversations(create_local_df(spark, turns, TURNS_SCHEMA))
        .sort("position")
        .collect()
    )
    assert [list(map(tuple, row.segments)) for row in formatted] == [
        [("<s>", False), ("[SYS] ", False), (" [/SYS]", False)],
        [("[INST] ", False), ("&#91;INST] &#38;#1;", False), (" [/INST]", False)],
        [("[ANSWER] ", False), ("Yes&#60;/s>", True), ("</s>", False)],
    ]
    assert not any(row.violation or row.ends_badly for row in formatted)


def test_state_machine_reports_each_violation_and_continues(spark):
    cases = [
        (0, "assistant", "unexpected_role"),
        (1, "tool", None),
        (2, "user", "unexpected_role"),
        (3, "assistant", None),
        (3, "user", "repeated_turn"),
        (4, "narrator", "unknown_role"),
        (5, "assistant", None),
        (6, "system", "unexpected_role"),
        (None, "user", "missing_turn"),
    ]
    turns_df = create_local_df(
        spark, [(1, turn, role, "x") for turn, role, _ in cases], TURNS_SCHEMA
    )
    assert rows(
        format_conversations(turns_df), "position", "violation", "ends_badly"
    ) == [
        (position, violation, position == 9)
        for position, (*_, violation) in enumerate(cases, 1)
    ]
    assert rows(chat_audit(turns_df), "n_violations", "accepted") == [(6, False)]


def test_adversarial_texts_round_trip_in_long_conversation(spark, any_plan):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"&#;<[/ \n🙂",
        "&#60;",
        "&#38;",
        "&#91",
        "INST]",
        "s>",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "[TEXT] &#"]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(600)
    ]
    turns_df = create_local_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    assert collect_audit_digests(turns_df) == {1: expected_digests(turns)}
    assert rows(format_conversations(turns_df), "position") == [
        (n,) for n in range(1, 601)
    ]


def test_audit_handles_edge_case_rows(spark, any_plan):
    long_text = "long </s> " * 200_000
    edge_case_rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", "last"),
        (1, 7, None, None),
        (2, 0, "user", ""),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (3, 0, "assistant", long_text),
    ]
    conflicting_columns = dict.fromkeys(
        ["state", "position", "segments", "tie", "_slice"], lit("extra")
    )
    assert collect_audit_digests(
        create_local_df(spark, edge_case_rows, TURNS_SCHEMA).withColumns(
            conflicting_columns
        )
    ) == {
        None: expected_digests([("user", "no id")]),
        1: expected_digests([("", ""), ("assistant", "last")]),
        2: expected_digests(
            [("assistant", "twice"), ("assistant", "twice"), ("user", "")]
        ),
        3: expected_digests([("assistant", long_text)]),
    }
    assert collect_audit_digests(create_local_df(spark, [], TURNS_SCHEMA)) == {}


def test_template_can_include_closing_marker_in_loss(spark):
    roles = {"assistant": TurnFormat("<|bot|>\n", "<|end|>", True, True)}
    template = replace(INSTRUCTION_TEMPLATE, begin="", roles=roles)
    turns_df = create_local_df(spark, [(1, 0, "assistant", "Hi")], TURNS_SCHEMA)
    (row,) = format_conversations(turns_df, template).collect()
    assert list(map(tuple, row.segments)) == [
        ("<|bot|>\n", False),
        ("Hi", True),
        ("<|end|>", True),
    ]


@pytest.mark.parametrize("begin", ["===", "[INST]x", "&s", "s>!"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCTION_TEMPLATE, begin=begin)
