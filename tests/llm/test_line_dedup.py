"""Test deduplication of repeated line chunks against a sequential reference implementation."""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import pairwise
from unittest.mock import patch

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import line_dedup, queries
from tillhouse.llm.line_dedup import remove_repeated_chunks

SPARK_HASH_SEED = 42


def split_into_chunks(text: str) -> list[list[str]]:
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    rolling = [
        (curr ^ (prev << 1 | prev >> 63) ^ 2**63) % 2**64
        for prev, curr in pairwise([0, *hashes])
    ]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling[i] < min(rolling[i - 1], rolling[i + 1])
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def lines_in_repeated_windows(text: str, seen_windows: set[tuple]) -> set[int]:
    lines = text.split("\n")
    duplicate_indices = set()
    first_end_by_window = {}
    for first, last in pairwise(
        i for i, line in enumerate(lines) if line.encode().strip()
    ):
        window = tuple(lines[first : last + 1])
        first_occurrence_end = (
            0
            if window in seen_windows
            else first_end_by_window.setdefault(window, last + 1)
        )
        duplicate_indices.update(range(max(first, first_occurrence_end), last + 1))
    seen_windows.update(first_end_by_window)
    return duplicate_indices


def brute_force(rows: Sequence[tuple]) -> list[tuple]:
    seen_chunks = set()
    seen_windows = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        duplicate_indices, offset = (
            lines_in_repeated_windows(text or "", seen_windows),
            0,
        )
        for chunk in split_into_chunks(text or ""):
            if (
                tuple(chunk) in seen_chunks
                and sum(bool(line.encode().strip()) for line in chunk) > 1
            ):
                duplicate_indices.update(range(offset, offset + len(chunk)))
            offset += len(chunk)
            seen_chunks.add(tuple(chunk))
        retained_lines = [
            line
            for i, line in enumerate((text or "").split("\n"))
            if i not in duplicate_indices
        ]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(duplicate_indices),
        )
    return sort_rows(results[row] for row in rows)


def lines(chance: random.Random, count: int) -> list[str]:
    return [prose(chance, 5) for _ in range(count)]


@pytest.fixture
def corpus(chance) -> list[tuple]:
    passage = lines(chance, 30)
    footer = lines(chance, 2)
    texts = [
        *(
            "\n".join(lines(chance, offset) + passage + lines(chance, 3))
            for offset in range(6)
        ),
        "\n".join(lines(chance, 20_000) + passage),
        "\n".join(lines(chance, 12) * 4),
        "\r\n".join(passage),
        "same line\n" * 500,
        *["\n".join(footer)] * 1200,
        *EDGE_CASE_TEXTS * 2,
    ]
    return [*enumerate(texts, start=-3), (2, texts[5]), (None, texts[0])]


def test_edge_cases_and_skewed_chunks_match_brute_force(
    spark, corpus, without_broadcasts
):
    docs_df = with_conflicting_columns(make_documents(spark, corpus))
    deduped_df = remove_repeated_chunks(docs_df)

    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    rows = deduped_df.collect()
    assert sort_rows(
        (row.doc_id, row.text, row.removed_lines) for row in rows
    ) == brute_force(corpus)
    assert {row[name] for row in rows for name in CONFLICTING_NAMES} == {"extra"}


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, corpus):
    with patch.object(line_dedup, "fingerprint", lambda content: F.length(content) % 3):
        deduped_df = remove_repeated_chunks(make_documents(spark, corpus))
    assert collect_sorted(deduped_df, "doc_id", "text", "removed_lines") == brute_force(
        corpus
    )


def test_detects_repeated_passage_at_any_offset_and_keeps_surrounding_lines(
    spark, chance
):
    passage = lines(chance, 40)
    unique_lines = [lines(chance, offset + 2) for offset in range(10)]
    docs_df = make_documents(
        spark,
        enumerate(
            "\n".join(context[2:] + passage + context[:2]) for context in unique_lines
        ),
    )
    first, *rest = collect_sorted(
        remove_repeated_chunks(docs_df), "doc_id", "text", "removed_lines"
    )

    assert first[2] == 0
    assert all(
        removed >= 28 and set(unique_lines[doc_id]) <= set(text.split("\n"))
        for doc_id, text, removed in rest
    )


@pytest.mark.parametrize(("min_lines", "gap"), [(2, "\n"), (2, "\n\n"), (3, "\n")])
def test_fully_removes_short_repeated_passages_regardless_of_chunk_boundaries(
    spark, chance, min_lines, gap
):
    texts, expected = [], []
    for num_lines in [*range(1, 9)] * 10:
        passage = gap.join(lines(chance, num_lines))
        for should_remove in (False, num_lines >= min_lines):
            before = lines(chance, chance.randint(0, 4))
            after = lines(chance, chance.randint(0, 4))
            texts.append("\n".join([*before, passage, *after]))
            expected.append("\n".join(before + after) if should_remove else texts[-1])
    deduped_df = remove_repeated_chunks(
        make_documents(spark, enumerate(texts)), min_lines=min_lines
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_only_first_window_of_consecutive_identical_lines(spark):
    deduped_df = remove_repeated_chunks(
        make_documents(
            spark, [(1, "same\n" * 500 + "end"), (2, "start" + "\nsame" * 3)]
        )
    )
    assert collect_sorted(deduped_df, "doc_id", "text", "removed_lines") == [
        (1, "same\nsame\nend", 498),
        (2, "start", 3),
    ]


def test_deduplicates_passage_across_documents_with_same_id(spark, chance):
    passage = lines(chance, 20)
    docs_df = make_documents(
        spark, [(1, "\n".join(passage + lines(chance, 5))) for _ in range(2)]
    )
    (min_removed,), (max_removed,) = collect_sorted(
        remove_repeated_chunks(docs_df), "removed_lines"
    )
    assert min_removed == 0 < max_removed


def test_scales_linearly_with_line_count(spark):
    half = "\n".join(map(str, range(300_000)))
    ((removed,),) = collect_sorted(
        remove_repeated_chunks(make_documents(spark, [(1, f"{half}\n{half}")])),
        "removed_lines",
    )
    assert 299_980 < removed <= 300_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_archive):
    expected = brute_force(
        read_input_rows(small_archive, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted(
            queries.line_dedup(spark, small_archive), "doc_id", "text", "removed_lines"
        )
        == expected
    )
    assert any(removed for _, _, removed in expected)
