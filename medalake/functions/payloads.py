"""Strict JSON payload parsing and two strategies for repairing double-encoded objects."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that a payload cannot spoof the end of the wrapper array.
_END_SENTINEL = f"end{secrets.token_hex(6)}"

# JSON type by the first character of a `parse_type_tagged_fields` value. Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def parse_json(text: Column, data_type: str) -> Column:
    """Parse JSON as a struct, map or string, returning null if it is malformed or another type.

    In a struct, a missing or mistyped field becomes null without affecting the others. Spark
    ignores trailing content after a top-level value, so the text is parsed as the first element of
    a two-element array, and the second must be the appended sentinel.
    """
    is_string = data_type == "string"
    is_struct = data_type.startswith("struct<")
    sentinel_json = f'"{_END_SENTINEL}"' if is_string else f'{{"{_END_SENTINEL}":""}}'
    element_type = (
        f"{data_type[:-1]}, {_END_SENTINEL} string>" if is_struct else data_type
    )
    array_json = F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]"))
    elements = F.from_json(array_json, f"array<{element_type}>", _STRICT_JSON)

    def is_valid(parsed: Column) -> Column:
        last = F.get(parsed, 1)
        return (F.size(parsed) == 2) & (
            last == _END_SENTINEL if is_string else last[_END_SENTINEL].isNotNull()
        )

    valid = F.filter(F.array(elements), is_valid)
    return F.get(
        F.transform(
            valid, lambda v: v[0].dropFields(_END_SENTINEL) if is_struct else v[0]
        ),
        0,
    )


def unwrap(text: Column) -> Column:
    """Decode a payload that is encoded as a JSON string. Other payloads are returned unchanged."""
    is_string = ~text.startswith("{") & text.rlike(r'\A\s*+"')
    return F.when(is_string, parse_json(text, "string")).otherwise(text)


def strip_backslashes(text: Column) -> Column:
    """Remove all backslashes."""
    return F.replace(text, F.lit("\\"), F.lit(""))


def strip_outer_quotes(text: Column) -> Column:
    """Remove one leading and one trailing double quote, where present."""
    return F.regexp_replace(text, r'\A"|"\z', "")


def strip(text: Column) -> Column:
    """Undo double encoding by removing backslashes and outer quotes.

    The published averages are defined using this repair. Unlike `unwrap`, it corrupts escape
    sequences: a tab becomes ``t``, and an escaped quote invalidates the whole payload.
    """
    stripped = strip_backslashes(text)
    is_unquoted = text.startswith("{") & text.endswith("}")
    return F.when(is_unquoted, stripped).otherwise(strip_outer_quotes(stripped))


def parse_type_tagged_fields(text: Column) -> Column:
    """Parse the top-level fields of a JSON object into a map of type-tagged strings.

    Keys and string values are prefixed with ``s``. Other values remain JSON text and nulls remain
    null, so nested values do not need to be interpreted.
    """
    tagged = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1')
    return parse_json(tagged, "map<string, string>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value from `parse_type_tagged_fields`."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    fallback_type = F.when(value.isNull(), "null").otherwise("number")
    return F.coalesce(
        F.try_element_at(type_map, F.left(value, F.lit(1))), fallback_type
    )
