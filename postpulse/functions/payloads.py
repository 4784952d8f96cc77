"""Strict JSON parsing and serialization for stored responses and message payloads.

When reading JSON values as strings, Spark cannot distinguish ``"true"`` from ``true`` and
normalizes ``1.50`` to ``1.5``. Where that matters, the JSON is *tagged* first: strings are prefixed
with ``s``, and numbers become strings prefixed with ``n``. A value's first character then
identifies its type, and numbers keep their original formatting.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import evaluate_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomized so that input data cannot spoof it.
SENTINEL = f"seal_{uuid.uuid4().hex[-12:]}"
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def answered() -> Column:
    """Return whether a stored request has ``http_status`` 200. Timeouts yield false."""
    return F.col("http_status").eqNullSafe(HTTPStatus.OK.value)


def decode_payload(payload: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one valid JSON object into a struct of ``fields_ddl``; otherwise null."""
    data_type = f"struct<{fields_ddl}, {SENTINEL}: boolean>"
    parsed = _parse_strict_json(
        text, data_type, f'{{"{SENTINEL}":true}}', lambda x: x[SENTINEL]
    )
    return evaluate_once(parsed, lambda value: value.dropFields(SENTINEL))


def parse_string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse string fields with ``parse_object``, keeping non-string values as raw JSON text."""

    def preserve_raw_values(parsed: Column) -> Column:
        first_chars = F.concat_ws("", *(F.left(parsed[key], F.lit(1)) for key in keys))
        reparsed = evaluate_once(
            tagged_fields(F.regexp_replace(_tag_json(text), r"\A\s+", ""), keys),
            untag_fields,
        )
        return F.when(first_chars.rlike(r'[-\d\[{"]'), reparsed).otherwise(parsed)

    def untag_fields(fields: Column) -> Column:
        return F.struct(*(untag(fields[key]).alias(key) for key in keys))

    # Reparse only the few objects that may contain a non-string value.
    return evaluate_once(
        parse_object(text, ", ".join(f"{key}: string" for key in keys)),
        preserve_raw_values,
    )


def parse_tagged(text: Column) -> Column:
    """Parse exactly one valid JSON value into its tagged form; otherwise null."""
    return _parse_strict_json(
        _tag_json(text), "string", f'"{SENTINEL}"', lambda x: x == SENTINEL
    )


def parse_tagged_array(text: Column) -> Column:
    """Parse exactly one valid JSON array into tagged elements; otherwise null."""
    return _parse_strict_json(
        _tag_json(text),
        "array<string>",
        f'["{SENTINEL}"]',
        lambda x: F.get(x, 0) == SENTINEL,
    )


def tagged_elements(value: Column) -> Column:
    """Return the tagged elements of a tagged array, or null for any other value."""
    return F.from_json(_if_starts_with(value, "["), "array<string>")


def tagged_fields(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a tagged object as a struct of tagged values; null for non-objects."""
    parsed = F.from_json(
        _if_starts_with(value, "{"), ", ".join(f"s{key} string" for key in keys)
    )
    return parsed.cast(f"struct<{', '.join(f'{key}: string' for key in keys)}>")


def untag(value: Column) -> Column:
    """Remove type tags, returning strings as plain text and other values as JSON text."""
    untagged_json = F.regexp_replace(
        value, f'"n([^"]*+)"|(")s({STRING_TAIL_PATTERN})', "$1$2$3"
    )
    return F.when(F.left(value, F.lit(1)).isin("s", "n"), _strip_tag(value)).otherwise(
        untagged_json
    )


def tagged_as_string(value: Column) -> Column:
    """Return a tagged string or integer as text, or null for any other value."""
    return F.when(value.startswith("s") | _is_integer(value), _strip_tag(value))


def tagged_as_int(value: Column) -> Column:
    """Cast a tagged integer to a 32-bit int, returning null on overflow or for other types."""
    return F.when(_is_integer(value), _strip_tag(value).try_cast("int"))


def encode_payload(fields: Sequence[str], keep_nulls: bool) -> Column:
    """Serialize the named columns as a UTF-8 JSON object, with keys in the given order."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*fields), options).cast("binary")


def _parse_strict_json(
    text: Column,
    data_type: str,
    sentinel_json: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse ``text`` with ``from_json``, returning null unless it is exactly one valid value.

    Plain ``from_json`` ignores trailing content and returns partial results on error. To detect
    both, the text is wrapped in an array and followed by a sentinel of the same type. If the text
    contains multiple values or closes the array early, the sentinel is not the second element.
    """
    wrapped = F.concat(F.lit(f'{{"{SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope["corrupt"].isNull() & is_sentinel(
            F.get(envelope[SENTINEL], 1)
        )
        return F.when(is_valid, F.get(envelope[SENTINEL], 0))

    return evaluate_once(
        F.from_json(
            wrapped,
            f"{SENTINEL} array<{data_type}>, corrupt string",
            STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _tag_json(text: Column) -> Column:
    """Add type tags without changing the JSON's validity. Numbers used as keys stay unquoted."""
    strings_tagged = F.regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')
    next_number_pattern = (
        rf'(?s)\G((?:[^"\d-]++|"{STRING_TAIL_PATTERN})*+)({NUMBER_PATTERN})(?!\s*+:)'
    )
    return F.regexp_replace(strings_tagged, next_number_pattern, '$1"n$2"')


def _if_starts_with(value: Column, prefix: str) -> Column:
    return evaluate_once(value, lambda x: F.when(x.startswith(prefix), x))


def _is_integer(value: Column) -> Column:
    return value.rlike(r"\An-?\d+\z")


def _strip_tag(value: Column) -> Column:
    return F.substr(value, F.lit(2))
