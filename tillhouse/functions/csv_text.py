"""Expressions for splitting CSV text whose column count and order are not known in advance.

Spark's CSV reader binds fields to a schema by position, so one file with an extra or reordered column shifts
every value. These expressions return the fields as an array, to be matched against the file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After a comma, match the contents of a quoted field that ends at the next delimiter, or else an unquoted field.
_QUOTED_FIELD = r'(?<=,")(?:[^"]++|"")*+(?="(?:,|\z))'
_UNQUOTED_FIELD = r"(?<=,)[^,]*"
_FIELD = f',"?({_QUOTED_FIELD}|{_UNQUOTED_FIELD})'


def split_fields(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields. Only lines containing a quote incur the regex cost."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    # A line never contains a newline, so use one as a temporary delimiter to unescape all doubled quotes at once.
    unescaped = F.split(
        F.replace(F.array_join(fields, "\n"), F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(line.contains('"'), unescaped).otherwise(F.split(line, ","))


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark."""
    return F.array_remove(F.split(text, r"\A\x{FEFF}|\r?\n"), "")


def first_line(text: Column) -> Column:
    """Return the first non-empty line of the file contents, or null if there is none."""
    return F.nullif(
        F.regexp_extract(text, r"(?d)\A\x{FEFF}?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1),
        F.lit(""),
    )
