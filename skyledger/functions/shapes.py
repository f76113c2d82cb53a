"""Infer the path and type of every value in a JSON object, inside the JVM.

Strings and numbers are first replaced with type placeholders, so the 40 slots of a forecast
deduplicate to a few distinct ones. The normalized JSON is then traversed breadth-first. Objects
are parsed as string maps, which preserve duplicate keys and number formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    concat,
    flatten,
    from_json,
    instr,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

# Separates an entry's head (a value's text or type) from its path. Cannot occur in JSON text.
_DELIMITER = "\x00"

_CHARACTERS = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_KEY = rf'"{_CHARACTERS}"\s*+:'
_STRING = rf'("){_CHARACTERS}"'
_NUMBER = r"-?\d++([.eE]?)[-+\deE]*+"
_OTHER = r'[^"\d-]*+'
# Capture groups: text before the value, a string's quote, and a number's point or exponent marker.
_NEXT_VALUE = rf"\G({_OTHER}(?:{_KEY}{_OTHER})*+)(?:{_STRING}|{_NUMBER})"
# Integers become 11, floats 1.1 or 1e1, and strings " 11" (distinguished by the leading space).
_PLACEHOLDER = r"$1$2 1$3\1$2"


def _make_entry(head: Column, *path: Column) -> Column:
    return concat(coalesce(head, lit("null")), lit(_DELIMITER), *path)


def _split_entry(entry: Column) -> Column:
    return split(entry, _DELIMITER, 2)


def _path(parts: Column) -> Column:
    return parts[1]


def _get_head(parts: Column) -> Column:
    return parts[0]


def _get_child_entries(parts: Column) -> Column:
    text, path = _get_head(parts), _path(parts)

    def make_member_entry(pair: Column) -> Column:
        return _make_entry(pair["value"], path, lit("."), pair["key"])

    def make_element_entry(value: Column) -> Column:
        return _make_entry(value, path, lit("[]"))

    members = transform(
        map_entries(from_json(text, "MAP<STRING, STRING>")), make_member_entry
    )
    elements = transform(
        array_distinct(from_json(text, "ARRAY<STRING>")), make_element_entry
    )
    return when(text.startswith("{"), members).when(text.startswith("["), elements)


def _to_typed_entry(parts: Column) -> Column:
    text = _get_head(parts)
    json_type = (
        when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text == "11", "integer")
        .when(text == " 11", "string")
        .when(text == "null", "null")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("fraction")
    )
    return _make_entry(json_type, _path(parts))


def infer_json_shape(text: Column) -> Column:
    """Return a sorted array of the distinct path and type entries in a well-formed JSON object."""
    normalized_json = regexp_replace(
        substr(text, instr(text, "{")), _NEXT_VALUE, _PLACEHOLDER
    )

    # Each level stores pre-split entries, so long text is scanned for the delimiter only once.
    def expand_level(acc: Column, _: Column) -> Column:
        children = array_distinct(
            flatten(array_compact(transform(acc.level, _get_child_entries)))
        )
        typed_entries = array_union(acc.found, transform(acc.level, _to_typed_entry))
        next_acc = struct(
            transform(children, _split_entry).alias("level"),
            typed_entries.alias("found"),
        )
        return when(size(acc.level) > 0, next_acc).otherwise(acc)

    initial_acc = struct(array(array(normalized_json, lit(""))), array())
    initial_acc = initial_acc.cast(
        "STRUCT<level ARRAY<ARRAY<STRING>>, found ARRAY<STRING>>"
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    stripped_text = replace(replace(text, lit("{")), lit("["))
    levels = sequence(lit(0), octet_length(text) - octet_length(stripped_text))
    typed_entries = aggregate(levels, initial_acc, expand_level).found
    return sort_array(array_remove(typed_entries, f"object{_DELIMITER}"))


def split_path_and_type(entry: Column) -> tuple[Column, Column]:
    """Split an entry from `infer_json_shape` into `path` and `kind` columns."""
    parts = _split_entry(entry)
    return substr(_path(parts), lit(2)).alias("path"), _get_head(parts).alias("kind")
