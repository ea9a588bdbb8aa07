"""Cleaning rules that normalize free text from the source systems into silver values.

The numeric rules run on every order line, so they use a fast path for the common format at about half the cost.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.parsing import cast_if_matches

# Quantities that the point-of-sale systems send as words.
QUANTITY_WORDS = {"two": 2}
# Channel codes mapped to their reporting names.
CHANNEL_NAMES = {"web": "website", "app": "mobile"}


def map_values(text: Column, mapping: Mapping[str, object], default: Column) -> Column:
    """Look up ``text`` in ``mapping`` by exact match, falling back to ``default``."""
    return F.coalesce(
        *(F.when(text == source, F.lit(target)) for source, target in mapping.items()),
        default,
    )


def clean_quantity(text: Column, words: Mapping[str, int] = QUANTITY_WORDS) -> Column:
    """Parse a quantity from a known word (case-insensitive) or a number of up to nine digits, truncating decimals."""
    is_one_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    is_number = text.rlike(r"\A *[+-]?[0-9]{1,9}(?:\.[0-9]+)? *\z")
    word_value = map_values(F.lower(text), words, F.lit(None))
    return F.when(
        is_one_digit | is_number, F.substring_index(text, ".", 1).try_cast("int")
    ).otherwise(word_value)


def digits_only_number(text: Column) -> Column:
    """Strip non-digits and parse up to nine digits, for feeds that use whole units: ``₹1,250`` becomes 1250.

    Decimal points and minus signs are stripped like any other symbol, so ``$12.50`` also becomes 1250.
    """
    fast_path = F.substring_index(text, "%", 1).try_cast("int")
    fallback = F.try_to_number(
        F.regexp_replace(text, "[^0-9]+", ""), F.lit("999999999")
    )
    return F.when(
        text.rlike(r"\A[0-9]{1,9}%?\z"), fast_path.cast(MONEY_TYPE)
    ).otherwise(fallback.cast(MONEY_TYPE))


def signed_decimal_number(text: Column) -> Column:
    """Parse a signed decimal after stripping symbols and grouping separators: ``$12.50`` becomes 12.5."""
    return cast_if_matches(
        F.regexp_replace(text, "[^0-9.-]", ""),
        r"-?[0-9]{1,9}(\.[0-9]{1,2})?",
        MONEY_TYPE,
    )


def clean_channel(text: Column, names: Mapping[str, str] = CHANNEL_NAMES) -> Column:
    """Map a channel code to its reporting name. Unmapped codes are lowercased."""
    return map_values(text, names, F.lower(text))


def clean_coupon(text: Column) -> Column:
    """Lowercase a coupon code without trimming it. An empty string still counts as a coupon."""
    return F.lower(text)


def clean_label(text: Column) -> Column:
    """Trim and uppercase a label. Empty strings are preserved to distinguish them from nulls."""
    return F.upper(F.trim(text))


def trim_to_null(text: Column) -> Column:
    """Trim a string, returning null if it is blank."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it is blank. The address is not validated."""
    return F.lower(trim_to_null(text))


def clean_code(text: Column) -> Column:
    """Trim and uppercase a master-data code, returning null if it is blank."""
    return F.upper(trim_to_null(text))
