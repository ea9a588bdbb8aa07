"""Tests for suffix arrays against a naive sort, and for substring deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.substring_dedup import CHUNK_WINDOWS, remove_repeated_substrings
from tillhouse.llm.suffix_array import adjacent_common_prefixes, sort_suffixes


def brute_force(rows: Sequence[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for data in texts
        for start in range(len(data) - length + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                list(map(tuple, spans)),
                np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sort_rows(results)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80).map(bytes),
    st.sampled_from([8, 13, 100]),
)
def test_two_stage_sorting_orders_every_suffix(data, depth):
    order = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]

    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    lcp_lengths = adjacent_common_prefixes(np.frombuffer(data, np.uint8), order, depth)
    assert lcp_lengths.tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_edge_case_rows_match_brute_force(spark, chance):
    at_threshold, below_threshold, cross_chunk, self_repeated = (
        prose(chance, 100, "abcdefgh")[:size] for size in (200, 199, 260, 230)
    )
    chunk_padding = prose(chance, 50_000, "abcdefgh")[: CHUNK_WINDOWS - 30]
    texts = [
        f"1{at_threshold}2{below_threshold}3",
        f"4{below_threshold}5{at_threshold}6",
        f"{self_repeated}7{self_repeated}",
        f"é{at_threshold[::-1]}é",
        f"©{at_threshold[::-1]}è",
        chunk_padding + cross_chunk + prose(chance, 500),
        cross_chunk,
        "z" * 200,
        "y" * 201,
        "ab " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    duplicate_row = (90, prose(chance, 60))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (0, prose(chance, 60)),
        (None, f"8{at_threshold}"),
    ]
    deduped_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents(spark, rows))
    )

    assert collect_sorted(deduped_df) == brute_force(rows, 200)


@pytest.mark.parametrize(("length", "anchor_bytes"), [(40, 8), (200, 64)])
def test_passages_with_skewed_anchors_match_brute_force(
    spark, chance, without_broadcasts, length, anchor_bytes
):
    passages = [prose(chance, count, "abc") for count in (3, 6, 25, 40, 120)]

    def sample_excerpt() -> str:
        passage = chance.choice(passages)
        return passage[
            chance.randrange(len(passage) // 3) : len(passage)
            - chance.randrange(len(passage) // 3)
        ]

    texts = [
        " ".join(f"{prose(chance, 8, 'abc')} {sample_excerpt()}" for _ in range(3))
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, *[texts[0][:300]] * 1100]))
    deduped_df = remove_repeated_substrings(
        make_documents(spark, rows), length, anchor_bytes, crowd=6
    )

    assert collect_sorted(deduped_df) == brute_force(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_archive):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(
            read_input_rows(small_archive, "documents", "doc_id", "text"), 200
        )
    ]
    assert collect_sorted(queries.suffix_array_dedup(spark, small_archive)) == expected
