"""Strict parsing of strings into typed values. Malformed input yields null rather than an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"-?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Regex for the canonical string format of each SQL type.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE}[ T]{_TIME}",
}


def cast_if_matches(text: Column, pattern: str, kind: str) -> Column:
    """Cast ``text`` to the SQL type ``kind`` if it fully matches ``pattern``; otherwise return null.

    Spark's built-in casts are lenient: they trim whitespace and accept ``2024`` as a date. The pattern prevents
    that, and the cast then rejects well-formed but invalid values, such as 30 February or a 22-digit ID.
    """
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))


def parse_exact(text: Column, kind: str) -> Column:
    """Parse a string in the canonical format of the SQL type ``kind``. Padding is not allowed."""
    if kind == "string":
        return text
    if decimal_match := re.fullmatch(r"decimal\([0-9]+, *([0-9]+)\)", kind):
        scale = int(decimal_match[1])
        return cast_if_matches(
            text, _INTEGER + (rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""), kind
        )
    if kind not in _TYPE_PATTERNS:
        raise ValueError(f"no text form is defined for {kind}")
    return cast_if_matches(text, _TYPE_PATTERNS[kind], kind)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, allowing surrounding spaces."""
    return cast_if_matches(text, f" *{_DATE} *", "date")


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format."""
    return parse_exact(F.array_join(F.reverse(F.split(text, "-")), "-"), "date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp in UTC, allowing surrounding spaces, fractional seconds and a ``Z`` suffix."""
    return cast_if_matches(
        text, rf" *{_DATE}[ T]{_TIME}(?:\.[0-9]{{1,6}})?Z? *", "timestamp_ntz"
    )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map. Return null unless the input is one complete object.

    The JSON parser ignores anything after the object's closing brace. To reject trailing content, the input is
    parsed as the first of two array elements. The second is a sentinel: a hash of the input, which it cannot spoof.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"seal":'), sentinel, F.lit("}]"))
    elements = F.from_json(wrapped_json, "array<map<string,string>>", strict_options)
    return F.when(F.get(elements, 1)["seal"] == sentinel, F.get(elements, 0))
