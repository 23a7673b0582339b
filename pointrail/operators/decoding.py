"""Convert between raw topic messages and typed rows, for both batch and streaming DataFrames.

An invalid message never fails a job: it gets a ``reason`` and can be quarantined with its payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    octet_length,
    unix_millis,
    when,
)

from pointrail.defaults import GESTURE_NAME_LENGTH
from pointrail.functions import payloads
from pointrail.operators.points import is_complete

# The last millisecond of the year 9999.
MAX_TIMESTAMP_MS = 253_402_300_799_999

# Default source id for messages sent without a key.
UNKEYED_SOURCE = 0

TYPED_POSITIONS_SCHEMA = (
    "source_id bigint, ts_ms bigint, x int, y int, seq bigint, received_at timestamp"
)
REJECTED_SCHEMA = (
    "seq bigint, source_id bigint, reason string, payload binary, n_copies bigint"
)


def decode_positions(messages: DataFrame) -> DataFrame:
    """Add ``ts_ms``, ``x``, ``y`` and a rejection ``reason`` (null for valid messages)."""
    decoded = _normalize_messages(payloads.with_position(messages))
    reason = (
        _decode_error_reason()
        .when(~has_valid_time(), "bad_timestamp")
        .when(col("x").isNull() | col("y").isNull(), "bad_position")
    )
    return decoded.withColumn("reason", reason)


def decode_gestures(messages: DataFrame) -> DataFrame:
    """Add ``type``, ``gesture``, ``ts_ms`` and a rejection ``reason`` (null for valid messages)."""
    decoded = _normalize_messages(
        payloads.decode_payloads(messages, payloads.GESTURE_PAYLOAD_SCHEMA)
    )
    has_valid_name = (
        char_length("gesture").between(1, GESTURE_NAME_LENGTH).eqNullSafe(True)
    )
    reason = (
        _decode_error_reason()
        .when(~col("type").eqNullSafe(payloads.GESTURE_MESSAGE_TYPE), "other_type")
        .when(~has_valid_name, "bad_name")
        .when(~has_valid_time(), "bad_timestamp")
    )
    return decoded.withColumn("reason", reason)


def has_valid_time() -> Column:
    """Check that ``ts_ms`` falls in the years 1970 to 9999. The result is never null."""
    return col("ts_ms").between(0, MAX_TIMESTAMP_MS).eqNullSafe(True)


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages without the raw payload and error columns."""
    return decoded.filter(col("reason").isNull()).drop(
        "payload", "error_code", "reason"
    )


def rejected(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated rejected messages with their raw payload and delivery count."""
    return (
        decoded.filter(col("reason").isNotNull())
        .groupBy("seq", "source_id", "reason", "payload", *extra_cols)
        .agg(count("*").alias("n_copies"))
    )


def drop_decoded_payloads(decoded: DataFrame) -> DataFrame:
    """Null out successfully decoded payloads before caching, as they make up most of the data."""
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def encode_samples(samples: DataFrame) -> DataFrame:
    """Filter to complete samples and add each one's position message as ``payload``."""
    payload = payloads.encode_position(unix_millis("captured_at"), col("x"), col("y"))
    return samples.filter(is_complete("captured_at")).withColumn("payload", payload)


def encode_gestures(events: DataFrame) -> DataFrame:
    """Add a gesture message ``payload`` encoded from ``gesture`` and ``ts_ms``."""
    return events.withColumn(
        "payload", payloads.encode_gesture(col("gesture"), col("ts_ms"))
    )


def _normalize_messages(decoded: DataFrame) -> DataFrame:
    return decoded.fillna({"source_id": UNKEYED_SOURCE}).withColumnRenamed(
        "timestamp", "ts_ms"
    )


def _decode_error_reason() -> Column:
    return (
        when(col("error_code").isNotNull(), "transport_error")
        .when(col("payload").isNull() | (octet_length("payload") == 0), "empty")
        .when(~col("is_object"), "malformed")
    )
