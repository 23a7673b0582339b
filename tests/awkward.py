"""Generate a small synthetic dataset of edge cases for the tests.

It covers data skew (one source has over a third of the rows), a heavily duplicated sample,
repeated and out-of-order timestamps, coordinates at both int32 limits, and time gaps at and
around every threshold.
"""

from __future__ import annotations

import json
import math
import random

from tests.support import START_MS, at, write_tables

LOW, HIGH = -(2**31), 2**31 - 1

# 10 March 2024, 06:59:50 UTC: ten seconds before the DST transition in New York.
_BEGIN_MS = 1_710_053_990_000 - START_MS
_GAPS_MS = [100] * 30 + [
    0,
    0,
    1,
    99,
    200,
    201,
    1_000,
    1_001,
    5_000,
    30_000,
    30_001,
    -350,
    -12_000,
]


def circle(size: int = 50, radius: int = 200) -> list[tuple[int, int]]:
    angles = (2 * math.pi * i / (size - 1) for i in range(size))
    return [
        (round(900 + radius * math.cos(a)), round(500 + radius * math.sin(a)))
        for a in angles
    ]


def square(size: int = 50, side: int = 400) -> list[tuple[int, int]]:
    def compute_offset(phase: float) -> int:
        return round(side * (min(max(phase, 0), 1) - min(max(phase - 2, 0), 1)))

    phases = (4 * i / (size - 1) for i in range(size))
    return [
        (700 + compute_offset(phase), 300 + compute_offset(phase - 1))
        for phase in phases
    ]


def zigzag(size: int = 50, side: int = 400) -> list[tuple[int, int]]:
    fractions = (i / (size - 1) for i in range(size))
    return [
        (round(side * u), round(side * (1 - abs(8 * u % 2 - 1)))) for u in fractions
    ]


def position_payload(offset_ms: int, x, y) -> bytes:
    return json.dumps({"timestamp": START_MS + offset_ms, "x": x, "y": y}).encode()


def gesture_payload(offset_ms: int, name, message_type: str = "gesture") -> bytes:
    return json.dumps(
        {"type": message_type, "gesture": name, "timestamp": START_MS + offset_ms}
    ).encode()


def write_edge_case_tables(data_dir) -> str:
    rng = random.Random(7)
    samples = _generate_samples(rng)
    events = _build_gesture_events(rng, samples)
    messages = _build_position_messages(rng, samples)
    tables = {
        "pointer_positions": _generate_positions(rng, samples),
        "position_messages": messages,
        "position_samples": _build_device_logs(rng, samples),
        "gesture_events": [
            (7 * n, *event[:1], at(event[1]), *event[2:]) for n, event in events
        ],
        "gesture_messages": _build_gesture_messages(rng, events),
        "labeled_strokes": _build_strokes(rng),
        "template_library": [
            (5, " Circle", *_split_coordinates(circle(30))),
            (2, "ring", *_split_coordinates(circle(30))),
            (9, "square", *_split_coordinates(square(41))),
            (11, "zigzag", *_split_coordinates(zigzag(25))),
            (12, "none", [4], [4]),
            (1, "empty", [], []),
            (3, "gappy", [1, None], [1, 2]),
        ],
        "devices": [
            (1, "mouse", 2560, 1440, "America/New_York"),
            (2, "pen", 0, 1080, "europe/paris"),
            (3, None, None, None, "+02:00"),
            (5, "script", 800, 600, "Asia/Kathmandu"),
            (-4, "mouse", HIGH, 1, " UTC"),
            (99, "pen", 1920, 1080, None),
        ],
        "screen_zones": [
            (1, "all", LOW, LOW, HIGH, HIGH),
            (2, "left", 0, 0, 900, 1080),
            (3, None, 256, 256, 512, 512),
            (4, "flat", 700, 0, 700, 1080),
            (5, "inverted", 1200, 900, 100, 100),
            (6, "left", -40_000, -40_000, -10_000, 0),
        ],
        "reader_offsets": [
            (1, "a/b", at(0), messages[900][0]),
            (2, "a/b", at(0), messages[300][0]),
            (3, "A/B", at(0), 10**15),
            (4, "", at(0), 5),
            (5, "", at(0), None),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _split_coordinates(path) -> tuple[list, list]:
    return [x for x, _ in path], [y for _, y in path]


def _generate_samples(rng: random.Random) -> list[tuple]:
    """Return (source_id, offset_ms, x, y) tuples in arrival order."""

    def generate_random_points(size: int) -> list:
        return [(rng.randint(-130, 1_000), rng.randint(-5, 600)) for _ in range(size)]

    extreme_points = [
        (LOW, HIGH),
        (HIGH, LOW),
        (0, 0),
        (HIGH, HIGH),
        (-32_000, -32_000),
        (LOW, LOW),
    ]
    scripted_path = [(3 * i + i % 3, 200 * (i % 7)) for i in range(60)]
    paths = {
        1: circle()[:-1] * 5
        + generate_random_points(90)
        + [(5, 5)] * 130
        + square(70)
        + zigzag()
        + scripted_path,
        2: generate_random_points(30)
        + extreme_points
        + circle(35)
        + [(x - 9, y + 4) for x, y in scripted_path],
        3: [(rng.randint(0, 4), rng.randint(0, 4)) for _ in range(120)],
        0: square() + generate_random_points(40),
        5: zigzag() + extreme_points + generate_random_points(49),
        -4: generate_random_points(49),
        2**62: [(-1, -1)],
    }
    tracks = []
    for source_id, path in paths.items():
        offset_ms, track = _BEGIN_MS, []
        for index, (x, y) in enumerate(path):
            offset_ms += (
                100
                if index >= len(path) - 60 and source_id in (1, 2)
                else rng.choice(_GAPS_MS)
            )
            offset_ms += 40_000 if index == len(path) - 60 else 0
            track.append((source_id, offset_ms, x, y))
        tracks.append(track)
    tracks.append([(10, _BEGIN_MS, 300, 300)] * 200)
    arrival_order = [track for track in tracks for _ in track]
    rng.shuffle(arrival_order)
    return [track.pop(0) for track in arrival_order]


def _inject_nulls(rng: random.Random, *values) -> list:
    return [None if rng.random() < 0.01 else value for value in values]


def _generate_positions(rng: random.Random, samples: list) -> list[tuple]:
    rows = []
    for n, (source_id, offset_ms, x, y) in enumerate(samples):
        rows.append(
            (n * n * 2 - 50, source_id, at(offset_ms + rng.choice((0, 0, 0.999))), x, y)
        )
        if rng.random() < 0.05:
            incomplete_values = rng.choice(
                [(None, x, y), (at(offset_ms), None, y), (at(offset_ms), None, None)]
            )
            rows.append(
                (n * n * 2 - 49, rng.choice((source_id, 77)), *incomplete_values)
            )
    return rows


def _build_position_messages(rng: random.Random, samples: list) -> list[tuple]:
    # Synthetic payloads, deliberately malformed for the tests.
    malformed_payloads = [
        None,
        b"",
        b"\xc3(",
        b'{"timestamp": 17',
        b"[1, 2, 3]",
        b'{"x": 1, "y": 2}',
    ]
    rows, received_ms = [], _BEGIN_MS
    for n, (source_id, offset_ms, x, y) in enumerate(samples):
        received_ms += rng.choice((0, 0, 0, 7, 40.5, 900, -120))
        metadata = (10 * n, source_id or None, at(received_ms))
        n_copies = 1_100 if n == 700 else rng.choice([1] * 40 + [2])
        rows += [(*metadata, position_payload(offset_ms, x, y), None)] * n_copies
        if rng.random() < 0.06:
            invalid_payloads = [
                position_payload(offset_ms, "7", y),
                position_payload(offset_ms, x, 2**31),
                *malformed_payloads,
            ]
            payload = rng.choice(invalid_payloads)
            error_code = None
            if rng.random() < 0.3:
                payload = position_payload(-START_MS + n, x, y)
                error_code = rng.choice((None, "", "E"))
            rows += [(10 * n + 1, *metadata[1:], payload, error_code)] * rng.choice(
                (1, 3)
            )
    return rows


def _build_device_logs(rng: random.Random, samples: list) -> list[tuple]:
    rows = []
    for n, (source_id, offset_ms, x, y) in enumerate(samples[:900]):
        values = at(offset_ms + rng.choice((0, 0.4, 37))), rng.choice((x, x, x // 2)), y
        rows += [(3 * n, source_id, *_inject_nulls(rng, *values))] * rng.choice(
            [1] * 20 + [3]
        )
    return rows


def _build_gesture_events(rng: random.Random, samples: list) -> list[tuple]:
    events = []
    for source_id, offset_ms, _, _ in rng.sample(samples, 60):
        name = rng.choice(("circle", "circle", "Circle", "circle ", "étoile"))
        for delay_ms in rng.sample((-1, 0, 1_000, 2_000.001, 4_999, 5_000, 5_001), 4):
            confidence = rng.choice((rng.random(), math.nan, None))
            events.append(
                (source_id, *_inject_nulls(rng, offset_ms + delay_ms, name), confidence)
            )
    return list(enumerate([*events, (1, None, "circle", 0.5), (404, 0, "circle", 0.5)]))


def _build_gesture_messages(rng: random.Random, events: list) -> list[tuple]:
    rows = []
    for n, (source_id, offset_ms, name, _) in events:
        name = rng.choice([name] * 8 + ["", "𝒪" * 50, "x" * 51, 7, "new"])
        payload = gesture_payload(
            int(offset_ms or 0), name, rng.choice(["gesture"] * 15 + ["Gesture"])
        )
        for seq in rng.choice([[n]] * 5 + [[n, n], [n, n + 1_000]]):
            rows.append(
                (seq, source_id or None, at(n), payload, "E" if n % 31 == 0 else None)
            )
    return rows


def _build_strokes(rng: random.Random) -> list[tuple]:
    strokes = []
    for _ in range(40):
        shape = rng.choice((circle, square, zigzag))
        path = shape(rng.choice((9, 33, 50, 64, 65, 90, 300)), rng.randint(40, 400))
        path = [(x + rng.randint(-4, 4), y + rng.randint(-4, 4)) for x, y in path]
        label = rng.choice(
            [shape.__name__] * 5 + [f" {shape.__name__.upper()} ", "none", None]
        )
        strokes.append((label, *_split_coordinates(path[:: rng.choice((1, 1, 1, -1))])))
    strokes += [strokes[0]] * 25 + [
        ("dot", [3], [4]),
        ("", [7, 7, 7], [1, 1, 1]),
        ("wide", [LOW, HIGH, HIGH], [HIGH, HIGH, LOW]),
        ("circle", None, [1]),
        ("circle", [], []),
        ("circle", [1, 2], [1]),
        ("circle", [1, 2], [1, None]),
    ]
    return [(n - 5, 1, None, *stroke) for n, stroke in enumerate(strokes)]
