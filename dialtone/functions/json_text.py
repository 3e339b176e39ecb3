"""Strict JSON parsing that preserves the type of each value."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Sentinel keys are random so that input cannot forge them. Results do not depend on their values.
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def parse_strict(text: Column, value_type: str) -> Column:
    """Parse ``text`` as ``value_type``; return null unless it is exactly one such JSON value.

    ``from_json`` alone stops after the first value and returns partial results for malformed input.
    Parsing the text inside a wrapper object detects both trailing text and corrupt records. Where
    ``value_type`` expects a string, any other JSON value is returned as compact JSON text.
    """
    wrapper = F.from_json(
        F.concat(
            F.lit(f'{{"sealed":{{"{_OPENING}":'), text, F.lit(f',"{_CLOSING}":null}}}}')
        ),
        f"sealed map<string,{value_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_value(parsed: Column) -> Column:
        keys_match = F.map_keys(parsed["sealed"]) == F.lit([_OPENING, _CLOSING])
        return F.when(
            parsed["damage"].isNull() & keys_match, F.map_values(parsed["sealed"])[0]
        )

    # Binding the wrapper to a lambda variable keeps Spark from reparsing it on every reference.
    return F.transform(F.array(wrapper), unwrap_value)[0]


def restore_number_notation(value: Column, text: Column, key: str) -> Column:
    """Undo scientific notation that the parser added to ``value``, using ``key`` in ``text``."""
    original = F.regexp_extract(text, rf'"{key}"\s*+:\s*+(-?[0-9][0-9.eE+-]*+)', 1)
    has_exponent = value.contains("E") & value.rlike(r"\A-?[0-9]\.[0-9]++E-?[0-9]++\z")
    is_reformatted = has_exponent & (
        original.try_cast("double") == value.try_cast("double")
    )
    return F.when(is_reformatted, original).otherwise(value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or ``'absent'`` if the key was missing."""
    types = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_map = F.create_map(*[F.lit(item) for pair in types.items() for item in pair])
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 4)
    )
    return F.when(value.isNull(), "absent").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))


def object_entries(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variants; null for any other text."""
    return parse_strict(text, "map<string,variant>")


def drop_json_keys(text: Column, keys: Iterable[str]) -> Column:
    """Remove the given top-level keys from the JSON object ``text``."""
    return F.to_json(
        F.map_filter(object_entries(text), lambda key, _: ~key.isin(*keys))
    )


def merge_json_objects(first: Column, second: Column) -> Column:
    """Concatenate the members of two compact JSON objects. ``second`` may be null or empty."""
    merged = F.concat(
        F.substring(first, 1, F.length(first) - 1),
        F.lit(","),
        F.substr(second, F.lit(2)),
    )
    return F.when(second != "{}", merged).otherwise(first)
