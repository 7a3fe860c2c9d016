"""JSON helpers for command bodies and audit images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parsed top-level object: key to value text (nested values as JSON text).
FIELDS_TYPE = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Everything up to the next number outside a string, then that number.
_NEXT_NUMBER = (r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d\-]++)*+)'
                r'(-?\d+(?:\.\d+)?(?:[eE][+\-]?\d+)?)')


# A number as JSON spells it, and everything before it that lies outside strings.
_SPELLED_NUMBER = (r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\d\-]++)*+)'
                   r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+\-]?\d++)?)(?![\d.eE+\-])')
# Marks texts that were numbers; a code point that no text may hold.
_MARK = "\uFDD0"
# The reader would accept these, but they aren't JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_objects(c: Column | str, fields: str) -> Column:
    """Struct of a JSON object's ``fields``, null unless the whole text is one JSON object.

    ``fields`` are strings or maps of strings. Strings keep their text, JSON
    null is null, other values are JSON text with numbers spelled as given.
    Read them through :func:`as_spelled`.
    """
    marked = F.regexp_replace(_col(c), _SPELLED_NUMBER, f'$1"{_MARK}$2{_MARK}"')
    # A second item shows whether anything follows the first.
    pair = F.from_json(F.concat(F.lit("["), marked, F.lit(",{}]")), f"array<struct<{fields}>>", _STRICT)
    return F.when(_col(c).rlike(r"^[ \t\r\n]*\{") & (F.size(pair) == 2), F.get(pair, F.lit(0)))


def as_spelled(value: Column) -> Column:
    """Text of a value that :func:`read_objects` found."""
    return F.regexp_replace(value, f'^{_MARK}|{_MARK}$|"{_MARK}|{_MARK}"', "")


def is_json_object(c: Column | str) -> Column:
    """True when the whole text is exactly one well-formed JSON object.

    The parser ignores what follows a complete value, so the text is parsed as
    the first of two array items: only a single value leaves the zero second.
    """
    v = F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    pair = F.try_parse_json(F.concat(F.lit("["), v, F.lit(",0]")))
    return F.coalesce(v.startswith("{") & v.endswith("}")
                      & (F.try_variant_get(pair, "$[1]", "int") == 0), F.lit(False))


def number_texts(c: Column | str) -> Column:
    """Map of top-level keys to value text with every number spelled as in the JSON text.

    Numbers inside nested values come back quoted; use those from elsewhere.
    """
    return F.from_json(F.regexp_replace(_col(c), _NEXT_NUMBER, '$1"$2"'), FIELDS_TYPE)


def parse_object(c: Column | str) -> Column:
    """Map of top-level keys to value text, or null when the text is not one JSON object.

    Strings keep their text, nested values their JSON text and a JSON null
    becomes null. Numbers keep their value but not always their spelling.
    """
    return F.when(is_json_object(c), F.from_json(_col(c), FIELDS_TYPE))


def with_number_texts(fields: Column, spelled: Column) -> Column:
    """A parsed object's ``fields`` with numbers spelled as in :func:`number_texts`."""
    return F.transform_values(fields, lambda k, v: F.when(v.rlike(r"^-?\d"), spelled[k])
                              .otherwise(v))


def without_secret_keys(m: Column) -> Column:
    """Drop every key that contains 'password' in any case."""
    return F.map_filter(m, lambda k, _: ~F.lower(k).contains("password"))


def secret_keys(m: Column) -> Column:
    """The keys that contain 'password' in any case."""
    return F.filter(F.map_keys(m), lambda k: F.lower(k).contains("password"))
