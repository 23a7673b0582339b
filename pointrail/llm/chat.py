"""Format conversations for training with a role state machine, a chat template and a loss mask.

Each turn stays in its own row and depends only on adjacent turns, so even a conversation that makes
up a large share of the table is formatted in parallel across tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pointrail.llm.batches import Batches
from pointrail.plans.slicing import Slicing

# The initial state, and the state after a turn whose role is not defined in the template.
START = "<start>"
UNKNOWN = "<unknown>"

_ROWS_PER_BATCH = 4_096
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_violations": pa.int64(),
        "accepted": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TurnFormat:
    """The markers around one role's text, and which parts contribute to the training loss."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and its allowed role transitions.

    ``begin`` precedes the first turn. A role missing from ``roles`` uses the three ``other_role``
    markers: a role prefix, a text prefix and a suffix. The state machine tracks the role of the
    latest turn; ``transitions`` lists the roles allowed next, and ``accepting`` lists the valid
    final states.

    A marker inside a text is escaped by replacing its first character with a numeric character
    reference such as ``&#60;``. An ``&`` that could start such a reference is escaped the same way.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Sequence[str]]
    accepting: Sequence[str]

    def __post_init__(self) -> None:
        openings = [self.other_role[0], *(fmt.opening for fmt in self.roles.values())]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening marker of its own")
        if any(re.search(r"[&#;]|^\d|^$", marker) for marker in self.markers):
            raise ValueError(
                "A marker must not be empty, start with a digit, or contain & # ;"
            )
        for a, b in product(self.markers, repeat=2):
            if (a != b and b in a) or any(
                b.startswith(a[start:]) for start in range(1, len(a))
            ):
                raise ValueError(f"The markers {a!r} and {b!r} can overlap")

    @property
    def markers(self) -> list[str]:
        """The template's distinct markers, stripped of surrounding whitespace."""
        role_markers = (
            part for fmt in self.roles.values() for part in (fmt.opening, fmt.closing)
        )
        parts = *filter(None, [self.begin]), *self.other_role, *role_markers
        return sorted({part.strip() for part in parts})

    def escape(self, text: Column) -> Column:
        """Escape all template markers in ``text``."""
        for marker in ("&#", *self.markers):
            text = replace(text, lit(marker), lit(f"&#{ord(marker[0])};{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        for char in (*sorted({marker[0] for marker in self.markers}), "&"):
            text = replace(text, lit(f"&#{ord(char)};"), lit(char))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text by its markers into an array of (role, text) structs."""
        role_prefix, text_prefix, suffix = map(re.escape, self.other_role)
        openings = "|".join(re.escape(fmt.opening) for fmt in self.roles.values())
        closings = "|".join(re.escape(fmt.closing) for fmt in self.roles.values())
        pattern = f"(?s)(?:({openings})|{role_prefix}(.*?){text_prefix})(.*?)(?:{closings}|{suffix})"
        role_by_opening = {fmt.opening: role for role, fmt in self.roles.items()}

        def parse_turn(turn: Column) -> Column:
            opening, name, text = (
                regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            role = coalesce(_map_lookup(opening, role_by_opening), self.unescape(name))
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYS] ", " [/SYS]"),
        "user": TurnFormat("[INST] ", " [/INST]"),
        "assistant": TurnFormat("[ANSWER] ", "</s>", loss_on_text=True),
        "tool": TurnFormat("[TOOL] ", " [/TOOL]"),
    },
    other_role=("[ROLE] ", " [TEXT] ", " [/ROLE]"),
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
        UNKNOWN: ("user", "assistant", "tool"),
    },
    accepting=("assistant",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate and format conversation turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``position`` (1-based), ``segments`` (an array of
    ``text`` and ``loss`` structs whose texts concatenate to the conversation), ``violation`` and
    ``ends_badly`` (true for a final turn in a non-accepting state). A violation is one of
    ``unknown_role``, ``missing_turn``, ``repeated_turn`` or ``unexpected_role``. Invalid turns are
    still formatted, and the state machine continues from their role.

    A null text or role is treated as empty, and null is a valid ``conv_id``. Null turns sort last.
    Rows sharing a turn number are all kept, including duplicates, ordered by role and text hash.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    df = turns.select(
        col("conv_id").cast("long"),
        col("turn").isNull().cast("int").alias("is_unnumbered"),
        zeroifnull(col("turn").cast("long")).alias("turn"),
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")),
    ).withColumn("tie", xxhash64("text"))
    sort_keys = ["is_unnumbered", "turn", "role", "tie"]
    slicing = Slicing.plan(df, ["conv_id"], sort_keys, before=1, after=1)
    role = col("role")
    df = slicing.with_neighbours(
        df.withColumn(
            "state", when(role.isin(*template.roles), role).otherwise(UNKNOWN)
        ),
        state_before=coalesce(slicing.lag("state"), lit(START)),
        turn_before=slicing.lag("turn"),
        is_last=slicing.lag("state", -1).isNull(),
    )
    allowed_roles = {
        state: list(roles) for state, roles in template.transitions.items()
    }
    is_allowed = array_contains(_map_lookup(col("state_before"), allowed_roles), role)
    violation = (
        when(col("state") == UNKNOWN, "unknown_role")
        .when(col("is_unnumbered") == 1, "missing_turn")
        .when(col("turn") == col("turn_before"), "repeated_turn")
        .when(~is_allowed.eqNullSafe(True), "unexpected_role")
    )
    return slicing.numbered(df, "position").select(
        "conv_id",
        "position",
        _build_segments(template).alias("segments"),
        violation.alias("violation"),
        (col("is_last") & ~col("state").isin(*template.accepting)).alias("ends_badly"),
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute digests of :func:`format_conversations` output for auditing against its source.

    Returns per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline
    for each turn), both derived by parsing the markers; ``loss_chars`` and ``loss_sha256`` of the
    unescaped text that contributes to the loss; ``formatted_chars``; ``n_violations``; and whether
    the state machine ``accepted`` it. Hashing is sequential, so each conversation streams through
    a single task, without being buffered in full.
    """
    formatted_text = array_join("segments.text", "")
    loss_texts = transform(
        F.filter("segments", lambda segment: segment["loss"]),
        lambda segment: template.unescape(segment["text"]),
    )
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select(
            "conv_id",
            template.parse(formatted_text).alias("turns"),
            array_join(loss_texts, "").alias("trained"),
            length(formatted_text).alias("n_chars"),
            "violation",
            "ends_badly",
        )
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _build_segments(template: ChatTemplate) -> Column:
    role, (role_prefix, text_prefix, suffix) = col("role"), map(
        lit, template.other_role
    )

    def get_setting(setting: str, default: Column) -> Column:
        values = {name: getattr(fmt, setting) for name, fmt in template.roles.items()}
        return coalesce(_map_lookup(role, values), default)

    no_loss = lit(False)
    parts = (
        (when(col("state_before") == START, template.begin).otherwise(""), no_loss),
        (
            get_setting(
                "opening", concat(role_prefix, template.escape(role), text_prefix)
            ),
            no_loss,
        ),
        (template.escape(col("text")), get_setting("loss_on_text", no_loss)),
        (get_setting("closing", suffix), get_setting("loss_on_closing", no_loss)),
    )
    segments = array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )
    return F.filter(segments, lambda segment: segment["text"] != "")


def _map_lookup(key: Column, values: Mapping[str, object]) -> Column:
    return try_element_at(
        create_map(*(lit(x) for pair in values.items() for x in pair)), key
    )


def _digest_batches(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    has_invalid_ending = False
    for row in rows:
        for turn in row["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(row["trained"].encode())
        n_turns += len(row["turns"])
        loss_chars += len(row["trained"])
        formatted_chars += row["n_chars"]
        n_violations += row["violation"] is not None
        has_invalid_ending |= row["ends_badly"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_violations": n_violations,
        "accepted": not n_violations and not has_invalid_ending,
    }
