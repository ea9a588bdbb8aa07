"""Helpers for testing the training-data operators on small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n",
    "x",
    "12 34",
    "ÄÖÜ ß İ ǅ",
    "日本語 🙂 é",
    "a\x00b\x1fc\xa0d e\x85f",
]
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_NAMES = (
    "ID variant row count shard data first last chunks content node size home high low stratum kept words lines draw "
    "block slot weight turns docs host vector rank score template copy start length n_bytes quality a.b `c`"
).split()
# Disable automatic broadcast joins to simulate cluster-scale tables that are too large to broadcast.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    defaults = {"lang": "en", "source": "web"}
    records = [
        {
            **defaults,
            **dict(zip(_DOCUMENT_SCHEMA.names, row)),
            "n_chars": len(row[1] or ""),
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_NAMES))


def read_input_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def prose(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(random_words(rng, count, alphabet))


def components_by_node(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, which includes the node itself."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
