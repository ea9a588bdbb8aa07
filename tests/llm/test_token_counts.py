"""Tests that token counts match the ``tokenizers`` library."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import queries, token_counts
from tillhouse.llm.__main__ import main
from tillhouse.llm.token_counts import TokenCounter, count_tokens, merged_length
from tillhouse.llm.tokenizing import read_tokenizer, resolve_tokenizer_path

FRAGMENTS = [
    *"ae'sT1. \n\t\r\x0b\x1c\x85\xa0᠎ é日🙂",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path) -> TokenCounter:
    return TokenCounter(read_tokenizer(path))


@pytest.fixture(scope="module")
def true_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merged_length("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert merged_length("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert merged_length("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2


@settings(max_examples=1500, deadline=None)
@given(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
)
def test_count_matches_reference_tokenizer_for_arbitrary_text(
    counter, true_count, text
):
    assert counter.count(text) == true_count(text)


def test_full_word_cache_stays_bounded_and_counts_correctly(path, true_count, chance):
    counter = TokenCounter(read_tokenizer(path))
    text = prose(chance, 500)
    with patch.object(token_counts, "CACHED_WORDS", 40):
        assert counter.count(text) == true_count(text)
    assert len(counter) <= 40


def test_edge_case_rows_are_counted_without_truncation(spark, path, true_count, chance):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(chance, 40_000), "a" * 100_000, " " * 5000]
        ),
        (4, "x"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)), path
    )
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), true_count(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, path):
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_query_matches_reference_tokenizer(spark, small_archive, true_count):
    rows = read_input_rows(small_archive, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), count := true_count(text), count > 512)
        for doc_id, text in rows
    ]
    assert collect_sorted(queries.token_counts(spark, small_archive)) == sort_rows(
        expected
    )


def test_cli_writes_query_result_to_parquet(spark, small_archive, tmp_path):
    main(["token_counts", small_archive, str(tmp_path / "counts")])
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "counts"))
    ) == collect_sorted(queries.token_counts(spark, small_archive))
