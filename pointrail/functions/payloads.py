"""Encoding and strictly typed decoding of the position and gesture topics' JSON payloads.

``from_json`` on its own is lenient. It ignores text after the first value, reads both the number 7
and the string "7" into a string field, and keeps an earlier value when a duplicate field
has the wrong type. The decoders here handle these cases without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, struct, to_json, when

# Payload schemas: field names and types, in serialisation order.
POSITION_PAYLOAD_SCHEMA = {"timestamp": "bigint", "x": "int", "y": "int"}
GESTURE_PAYLOAD_SCHEMA = {"type": "string", "gesture": "string", "timestamp": "bigint"}
GESTURE_MESSAGE_TYPE = "gesture"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Fast path: a regex for positions in the standard device format, with digit counts limited to
# prevent overflow, and the SQL expressions that extract the fields of a matching payload.
_FAST_PATH_PATTERN = (
    r'\A\{"timestamp": ?[1-9][0-9]{0,17}, ?'
    r'"x": ?-?(?:0|[1-9][0-9]{0,8}), ?"y": ?-?(?:0|[1-9][0-9]{0,8})\}\z'
)
_FAST_PATH_FIELDS = {
    "is_object": "true",
    "timestamp": "bigint(substring_index(substr(payload, instr(payload, ':') + 1), ',', 1))",
    "x": "int(substring_index(substring_index(payload, ':', -2), ',', 1))",
    "y": "int(substring_index(substring_index(payload, ':', -1), '}', 1))",
}


def encode_position(ts_ms: Column, x: Column, y: Column) -> Column:
    """Encode a position as UTF-8 JSON."""
    return _encode(POSITION_PAYLOAD_SCHEMA, ts_ms, x, y)


def encode_gesture(gesture: Column, ts_ms: Column) -> Column:
    """Encode a gesture event as UTF-8 JSON."""
    return _encode(GESTURE_PAYLOAD_SCHEMA, lit(GESTURE_MESSAGE_TYPE), gesture, ts_ms)


def with_position(messages: DataFrame) -> DataFrame:
    """Decode position payloads like :func:`decode_payloads`, with a fast path.

    Nearly all payloads use the standard device format. Their values are extracted with string
    functions, which is many times cheaper than starting a JSON parser.
    """
    parsed_cols, field_exprs = _strict_parse_exprs(POSITION_PAYLOAD_SCHEMA)
    parsed_cols = {
        name: when(F.expr("_usual IS FALSE"), col) for name, col in parsed_cols.items()
    }
    field_exprs = {
        name: f"if(_usual, {_FAST_PATH_FIELDS[name]}, {expr})"
        for name, expr in field_exprs.items()
    }
    flagged = messages.selectExpr(
        "*", f"string(payload) RLIKE r'{_FAST_PATH_PATTERN}' AS _usual"
    )
    return _add_fields(flagged, parsed_cols, field_exprs).drop("_usual")


def decode_payloads(messages: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Decode the binary ``payload`` into ``is_object`` and a column for each field of ``schema``.

    ``is_object`` is true if the payload is exactly one strict UTF-8 JSON object. A field is null
    unless ``is_object`` is true and the field's last occurrence has the declared type: a string,
    or an in-range integer without quotes, fraction or exponent.
    """
    return _add_fields(messages, *_strict_parse_exprs(schema))


def _strict_parse_exprs(schema: Mapping[str, str]) -> tuple[dict, dict]:
    """Build the ``from_json`` columns and the SQL expressions that extract fields from them."""

    # Parse the payload as the middle element of an array, between two sentinels ("seal") holding
    # its own SHA-256, which it cannot contain. Both sentinels end up in the same three-element
    # array only if the payload is a single value with balanced brackets.
    def parse(body: str, names: list[str]) -> Column:
        sentinel = """'{"seal":"' || sha2(payload, 256) || '"}'"""
        envelope = f"""'{{"body":[' || {sentinel} || ',' || {body} || ',' || {sentinel} || ']}}'"""
        fields_ddl = ", ".join(f"`{name}` string" for name in ["seal", *names])
        envelope_schema = f"body array<struct<{fields_ddl}>>, corrupt string"
        return from_json(F.expr(envelope), envelope_schema, _STRICT_JSON_OPTIONS)

    # Inserting a space after every quote does not change whether the JSON is valid. It gives every
    # key and string value a leading space, which distinguishes strings from numbers.
    text = "try_validate_utf8(string(payload))"
    parsed_cols = {
        "_spaced": parse(
            f"""replace({text}, '"', '" ')""", [f" {name}" for name in schema]
        )
    }
    is_object = """(
        _spaced.corrupt IS NULL AND size(_spaced.body) = 3 AND get(_spaced.body, 1) IS NOT NULL
        AND get(_spaced.body, 0).seal = get(_spaced.body, 2).seal
        AND get(_spaced.body, 0).seal = sha2(payload, 256)
    ) IS TRUE"""
    field_exprs = {"is_object": is_object}
    for name, data_type in schema.items():
        token = f"get(_spaced.body, 1).` {name}`"
        if data_type == "string":
            type_check = f"startswith({token}, ' ')"
            value = f"get(_plain.body, 1).`{name}`"
        else:
            type_check = f"{token} RLIKE '^-?[0-9]+$'"
            value = f"try_cast({token} AS {data_type})"
        field_exprs[name] = f"if({is_object} AND {type_check}, {value}, NULL)"
    if "string" in schema.values():
        parsed_cols["_plain"] = parse(text, list(schema))
    return parsed_cols, field_exprs


def _add_fields(messages: DataFrame, parsed_cols: dict, field_exprs: dict) -> DataFrame:
    # The generator blocks predicate pushdown, so the payload is parsed once per message
    # rather than once for every predicate on a decoded field.
    struct_fields = ", ".join(
        f"{expr} AS `{name}`" for name, expr in field_exprs.items()
    )
    parsed = messages.withColumns(parsed_cols)
    return parsed.selectExpr("*", f"inline(array(struct({struct_fields})))").drop(
        *parsed_cols
    )


def _encode(schema: Mapping[str, str], *values: Column) -> Column:
    fields = [value.alias(name) for value, name in zip(values, schema, strict=True)]
    return to_json(struct(*fields)).cast("binary")
