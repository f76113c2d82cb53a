"""Strict JSON parsing inside the JVM.

`from_json` is lenient by default: it accepts single quotes and NaN, and ignores anything after the
first value, so two concatenated responses would parse as one. This module wraps the text in an
array whose second element is a sentinel, which is found only if the text is exactly one value.
The sentinel holds a random value so that input text cannot spoof it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)

# This schema matches every JSON object because a string field accepts any value.
ANY_OBJECT_SCHEMA = "anything STRING"

_SENTINEL_FIELD = "end_of_enclosed_text"
_SENTINEL_VALUE = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse the JSON document in `text` into a struct with the given DDL `schema`.

    Returns null unless the text is exactly one well-formed JSON object in which each declared
    number, struct and array is absent, null or of the declared type. Undeclared fields are ignored.
    """
    sentinel_suffix = f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]}}'
    wrapped = concat(lit('{"enclosed":['), text, lit(sentinel_suffix))
    wrapper_schema = (
        f"enclosed ARRAY<STRUCT<{schema}, {_SENTINEL_FIELD} STRING>>, unreadable STRING"
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        document, sentinel = (get(parsed["enclosed"], index) for index in (0, 1))
        is_valid = parsed["unreadable"].isNull() & (
            sentinel[_SENTINEL_FIELD] == _SENTINEL_VALUE
        )
        return when(is_valid, document.dropFields(_SENTINEL_FIELD))

    # Bind the result to a lambda variable so the text is parsed once, not once per reference.
    return get(
        transform(
            array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
            unwrap_if_valid,
        ),
        0,
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object, regardless of its fields."""
    return parse_json_strict(text, ANY_OBJECT_SCHEMA).isNotNull()


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so the optimizer reuses it instead of inlining it into downstream filters."""
    return explode(array(value))
