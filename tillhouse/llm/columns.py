"""Column expressions shared by the corpus operators.

Documents are identified by ``DOC_KEY``, a composite key of the id and a hash of the text, so results join back to the
correct row even when ids are null or duplicated. Null ids sort last: they are stored as the maximum id with a
non-negative hash, while all other ids have a negative hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ("id", "variant")
_MAX_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit(""))).alias(col_name)


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOC_KEY`` and the given columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    variant = F.when(F.col("doc_id").isNull(), text_hash).otherwise(
        F.bitwise_not(text_hash)
    )
    return docs.select(doc_id.alias("id"), variant.alias("variant"), *columns)


def doc_id_from_key(key: Column) -> Column:
    """Extract the original, possibly null, document id from a ``DOC_KEY`` struct."""
    return F.when(key["variant"] < 0, key["id"])


def nest_rows_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select_with_key``, but also nest all input columns in a ``row`` struct to avoid name collisions."""
    return select_with_key(docs, F.struct("*").alias("row"), *columns)


def digest(col_name: str) -> dict[str, Column]:
    """Return two independent 64-bit hashes, ``high`` and ``low``, that fingerprint a value too large to shuffle."""
    return {"high": F.xxhash64(col_name), "low": F.xxhash64(F.lit(1), col_name)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
