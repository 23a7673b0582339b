"""Tests comparing payload decoding with Python's JSON parser. All payloads are synthetic."""

import json
import random
from itertools import product

from pointrail.operators.decoding import (
    MAX_TIMESTAMP_MS,
    decode_gestures,
    decode_positions,
)
from pointrail.plans.literals import create_local_df
from pointrail.sources.inputs import MESSAGES_SCHEMA
from tests.support import at, rows

JSON_VALUES = [
    *(
        "0",
        "-0",
        "7",
        "-7",
        "07",
        "+7",
        "7.",
        "7.0",
        "7e0",
        "1E999",
        "0x7",
        '"7"',
        '""',
        "null",
    ),
    *(
        "true",
        "tru",
        "NaN",
        "-Infinity",
        "[7]",
        "[7,]",
        '{"x": 7}',
        '{"a": 1, "a": 2}',
        "'7'",
    ),
    *(
        str(n)
        for n in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**63, 10**40)
    ),
    *(
        str(MAX_TIMESTAMP_MS),
        str(MAX_TIMESTAMP_MS + 1),
        '"a\tb"',
        r'"\q"',
        r'"é"',
        '"é二"',
    ),
    '[{"a": {"b": 1, "b": 2}, "y": 8}]',
]
VALID_PAYLOAD = '{"timestamp": 1, "x": 2, "y": 3}'
PAYLOAD_WRAPPERS = [
    *(
        "%s junk",
        "%s{}",
        "%s,%s",
        "%s,",
        "[%s]",
        " \r\n\t%s\n",
        "\ufeff%s",
        "%s\x00",
        "%s // c",
    ),
    *("%s]", '%s],"checksum":0}', "\x0c%s", "\xa0%s"),
]


def parse_strict_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def expected_position(payload):
    body = parse_strict_json_object(payload or b"")

    def get_int_field(name, bits):
        value = (body or {}).get(name)
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    ts_ms = get_int_field("timestamp", 63)
    x = get_int_field("x", 31)
    y = get_int_field("y", 31)
    errors = {
        "empty": not payload,
        "malformed": body is None,
        "bad_timestamp": ts_ms is None or not 0 <= ts_ms <= MAX_TIMESTAMP_MS,
        "bad_position": None in (x, y),
    }
    return (
        ts_ms,
        x,
        y,
        next((reason for reason, applies in errors.items() if applies), None),
    )


def create_messages_df(spark, payloads):
    return create_local_df(
        spark,
        [(n, None, at(0), p, None) for n, p in enumerate(payloads)],
        MESSAGES_SCHEMA,
    )


def check_positions(spark, payloads):
    messages_df = create_messages_df(spark, payloads)
    decoded_rows = rows(
        decode_positions(messages_df), "seq", "ts_ms", "x", "y", "reason"
    )
    for payload, row in zip(payloads, decoded_rows, strict=True):
        assert row[1:] == expected_position(payload), payload


def test_handles_field_types_duplicate_keys_and_surrounding_text(spark):
    templates = [
        '{"timestamp": %s, "x": 2, "y": 3}',
        '{"timestamp":1,"x":%s,"y":3}',
        '{"y": %s, "x": 2, "timestamp": 1}',
        '{"timestamp": 1, "x": 7, "x": %s, "y": 3}',
        '{"timestamp": 1, "x": %s, "x": 7, "y": 3}',
        '{"timestamp": 1, "extra": %s, "x": 2, "y": 3}',
        '{"timestamp": 1, "X": 5, "\\u0078": %s, "y": 3}',
        "%s",
    ]
    texts = [template % value for template in templates for value in JSON_VALUES]
    texts += [wrapper.replace("%s", VALID_PAYLOAD) for wrapper in PAYLOAD_WRAPPERS] + [
        "",
        " ",
        "{}",
    ]
    non_utf8_payloads = [
        b'{"timestamp": 1, "x": 2, "y": 3, "z": "\xff"}',
        VALID_PAYLOAD.encode("utf-16"),
        None,
    ]
    check_positions(spark, [text.encode() for text in texts] + non_utf8_payloads)


def test_rejects_trailing_json_fragments(spark):
    closings = ["", "]", "]}", "}", ",{}]", ',{"seal":"0"}]', ',{"seal":"0"}]}']
    separators = ["", ",", ',"junk":', ',"body":', '{"body":', ',"corrupt":', ',{"a":']
    openings = [
        "",
        "[",
        "[1",
        "[{}",
        f"[{VALID_PAYLOAD}",
        f"[{{}},{VALID_PAYLOAD}",
        '"',
        '["',
        "{",
        "[[1",
    ]
    suffixes = map("".join, product(closings, separators, openings))
    check_positions(spark, [(VALID_PAYLOAD + suffix).encode() for suffix in suffixes])


def test_rejects_gesture_injection_via_duplicate_body_key(spark):
    original = '{"type":"other","gesture":"a","timestamp":5}'
    injected = '{"type":"gesture","gesture":"forged"}'
    payloads = [
        f"{original}{sep}{injected}".encode()
        for sep in ('],"body":[', ',{}],"body":[{},')
    ]
    decoded_df = decode_gestures(create_messages_df(spark, payloads))
    assert rows(decoded_df, "gesture", "reason") == [(None, "malformed")] * 2


def test_fuzzed_payloads_match_reference_parser(spark):
    rng, payloads = random.Random(11), []
    seed_payloads = [
        VALID_PAYLOAD,
        '{"a": {"x": [1, "}"]}, "timestamp": 1712900000123, "y": -40, "x": 640}',
    ]
    for _ in range(20_000):
        mutated = bytearray(rng.choice(seed_payloads).encode())
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(mutated))
            replacement = rng.sample(b'{}[]",:-.e09 \\', rng.randint(0, 2))
            mutated[offset : offset + rng.randint(0, 2)] = replacement
        payloads.append(bytes(mutated))
    check_positions(spark, payloads)


def test_gesture_messages_are_validated_field_by_field(spark):
    def make_payload(name, kind="gesture", ts_ms=5, **options):
        return json.dumps(
            {"type": kind, "gesture": name, "timestamp": ts_ms}, **options
        ).encode()

    cases = [
        (make_payload("étoile"), "étoile", None),
        (make_payload(" 渦巻き", ensure_ascii=False), " 渦巻き", None),
        (make_payload('a"\\\n'), 'a"\\\n', None),
        (make_payload("𝒪" * 50), "𝒪" * 50, None),
        (make_payload("x" * 51), "x" * 51, "bad_name"),
        (make_payload(""), "", "bad_name"),
        (make_payload(7), None, "bad_name"),
        (make_payload(["circle"]), None, "bad_name"),
        (make_payload("circle", "Gesture"), "circle", "other_type"),
        (make_payload("circle", ts_ms="5"), "circle", "bad_timestamp"),
        (make_payload("circle")[:-1], None, "malformed"),
    ]
    decoded_df = decode_gestures(
        create_messages_df(spark, [payload for payload, *_ in cases])
    )
    expected = [(n, 0, name, reason) for n, (_, name, reason) in enumerate(cases)]
    assert rows(decoded_df, "seq", "source_id", "gesture", "reason") == expected
