"""Strict parsing of JSON string columns, evaluated in the JVM.

`from_json` stops at the end of the first value and returns partial results for malformed
documents. These helpers accept a document only if it is entirely well formed, while still
parsing a valid document just once.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Input is wrapped in an array that ends with this sentinel. The sentinel is the second element only
# if the input is complete and has no trailing content. It is random so that input cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Maps variant types to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once however often it is referenced."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_END_SENTINEL)


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object with the DDL `schema`, returning null for any other input.

    Missing fields and fields with a mismatched type are null.
    """
    wrapped = F.from_json(
        F.concat(
            F.lit(f'{{"{_END_SENTINEL}":['),
            text,
            F.lit(f',{{"{_END_SENTINEL}":true}}]}}'),
        ),
        f"{_END_SENTINEL} array<struct<{schema}, {_END_SENTINEL} boolean>>, flaw string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = F.get(wrapper[_END_SENTINEL], 1)[_END_SENTINEL] & (
            wrapper["flaw"].isNull() | is_json(text)
        )
        return F.when(
            is_valid, F.get(wrapper[_END_SENTINEL], 0).dropFields(_END_SENTINEL)
        )

    return evaluate_once(wrapped, unwrap)


def parse_object_with_array_length(
    text: Column, schema: str, array_field: str
) -> Column:
    """Parse like `parse_object`, adding a field `array_field` that holds that array's length.

    Objects in the array are skipped rather than copied. The text is parsed again only if that
    fails because the array contains non-object elements.
    """

    def parse_with_length(element_type: str) -> Column:
        return evaluate_once(
            parse_object(text, f"{schema}, {array_field} array<{element_type}>"),
            lambda parsed: parsed.withField(
                array_field, F.array_size(parsed[array_field]).cast("bigint")
            ),
        )

    fast_path = evaluate_once(
        parse_with_length("struct<>"),
        lambda parsed: F.when(parsed[array_field].isNotNull(), parsed),
    )
    return F.coalesce(fast_path, parse_with_length("string"))


def field_text(text: Column, field: str) -> Column:
    """Extract a field's raw JSON text from a well-formed object, using the last duplicate key.

    This is the only helper that runs in Python, because Spark's parsers reserialize numbers and
    lose precision.
    """

    def extract_raw_value(
        document: str, decoder: json.JSONDecoder, separator: re.Pattern
    ) -> str | None:
        raw_value = None
        pos = separator.match(document, document.index("{") + 1).end()
        while document[pos] != "}":
            key, pos = decoder.raw_decode(document, pos)
            start = separator.match(document, pos).end()
            _, end = decoder.raw_decode(document, start)
            raw_value = document[start:end] if key == field else raw_value
            pos = separator.match(document, end).end()
        return raw_value

    def extract_batch(documents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder()
        separator = re.compile(r"[\s,:]*")
        return pa.array(
            [
                extract_raw_value(doc, decoder, separator)
                for doc in documents.to_pylist()
            ],
            pa.string(),
        )

    return F.arrow_udf(extract_batch, "string")(F.make_valid_utf8(text))


def extract_array_elements(text: Column, field: str) -> Column:
    """Return an array field's elements as JSON text; null if the object or array is invalid."""
    strings = parse_object(text, f"{field} array<string>")[field]
    variants = F.from_json(text, f"{field} array<variant>", _STRICT_JSON_OPTIONS)[field]

    def restore_quotes(item: Column, variant: Column) -> Column:
        return F.when(json_type(variant) == "string", F.to_json(variant)).otherwise(
            item
        )

    return evaluate_once(
        strings,
        lambda items: F.coalesce(F.zip_with(items, variants, restore_quotes), items),
    )


def parse_array(text: Column, field: str, element_type: str) -> Column:
    """Parse an array field into structs or maps; null if the object or array is missing or invalid.

    Non-object elements become null and keep their position. Spark fails to parse the whole array
    in that case, so only those arrays are parsed again, element by element.
    """
    fast_path = parse_object(text, f"{field} array<{element_type}>")[field]
    fallback = F.transform(
        extract_array_elements(text, field),
        lambda item: F.when(
            item.startswith("{"), F.from_json(item, element_type, _STRICT_JSON_OPTIONS)
        ),
    )
    return F.coalesce(fast_path, fallback)


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    variant_type = F.coalesce(
        F.substring_index(F.schema_of_variant(variant), "<", 1), F.lit("VOID")
    )
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))


def object_fields(record: Column) -> Column:
    """Return the (key, value) entries of an object parsed as a map, keeping the last per key."""
    entries = F.map_entries(record)
    keys = F.map_keys(record)
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.array_size(keys) - index,
    )
    has_unique_keys = F.array_size(F.array_distinct(keys)) == F.array_size(keys)
    return F.when(has_unique_keys, entries).otherwise(deduplicated)


def get_last_field(record: Column, name: str, ignore_case: bool) -> Column:
    """Return the value of the last field called `name` in an object parsed as a map."""

    def matches_name(entry: Column) -> Column:
        return (
            F.lower(entry["key"]) == name.lower()
            if ignore_case
            else entry["key"] == name
        )

    return F.try_element_at(F.filter(F.map_entries(record), matches_name), F.lit(-1))[
        "value"
    ]


def canonicalize_elements(text: Column, field: str) -> Column:
    """Serialize an array field's elements so that strings match exactly when JSON values do.

    Variants sort fields by key and decode strings, but reject objects with duplicate keys.
    Arrays that contain such an object are rebuilt, keeping the last value for each key.
    """

    def canonicalize_element(item: Column) -> Column:
        record = F.from_json(item, "map<string, variant>", _STRICT_JSON_OPTIONS)
        deduplicated = F.to_json(
            F.map_from_entries(evaluate_once(record, object_fields))
        )
        variant = F.coalesce(F.try_parse_json(item), F.try_parse_json(deduplicated))
        return F.coalesce(F.to_json(variant), item, F.lit("null"))

    variants = parse_object(text, f"{field} array<variant>")[field]
    return F.coalesce(
        F.transform(
            variants, lambda variant: F.coalesce(F.to_json(variant), F.lit("null"))
        ),
        F.transform(extract_array_elements(text, field), canonicalize_element),
    )
