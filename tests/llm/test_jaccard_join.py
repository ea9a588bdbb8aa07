"""Test DivideSkip and the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    components_by_node,
    sort_rows,
    smallest_id,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_table, collect_sorted, run_sql
from tillhouse.llm import queries, statements
from tillhouse.llm.divide_skip import InvertedIndex, join_components
from tillhouse.llm.jaccard_join import drop_near_duplicates, group_near_duplicates

SMALL_SETS = st.lists(
    st.frozensets(st.integers(0, 14), min_size=1), min_size=2, max_size=25
)


def similar_pairs(
    sets: Sequence[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def brute_force(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    def get_shingles(text: str | None) -> frozenset:
        words = tuple((text or "").encode().lower().split())
        return frozenset(
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = components_by_node(
        range(len(rows)), similar_pairs(shingle_sets, Fraction(threshold))
    )
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[i]),
            smallest_id(rows[member][0] for member in components[i]),
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for word in random_words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def as_arrays(sets: Sequence[frozenset]) -> list[np.ndarray]:
    return [np.array(sorted(members), np.uint64) for members in sets]


@settings(max_examples=300, deadline=None)
@given(SMALL_SETS, st.integers(1, 8))
def test_search_finds_sets_meeting_min_overlap(sets, min_overlap):
    index = InvertedIndex(as_arrays([*sets, sets[0]]))
    query_id = len(sets)
    matches = index.search(
        query_id, np.full(query_id, min_overlap), np.ones(query_id, bool)
    )
    assert list(matches) == [
        i for i, members in enumerate(sets) if len(members & sets[0]) >= min_overlap
    ]


@settings(max_examples=300, deadline=None)
@given(SMALL_SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_shard_join_finds_exact_connected_components(sets, threshold):
    components = components_by_node(range(len(sets)), similar_pairs(sets, threshold))
    labels = join_components(as_arrays(sets), np.arange(len(sets)), threshold)
    assert labels.tolist() == [min(components[i]) for i in range(len(sets))]


def test_edge_cases_chains_and_threshold_ties_match_brute_force(spark, chance):
    chain_words, long_doc, at_threshold, below_threshold = (
        random_words(chance, n) for n in (400, 60_000, 102, 102)
    )
    texts = [
        *(" ".join(chain_words[offset : offset + 200]) for offset in range(0, 200, 8)),
        " ".join(long_doc),
        " ".join(apply_random_edits(chance, long_doc, 300)),
        " ".join(long_doc[:30_000] + random_words(chance, 30_000)),
        " ".join(at_threshold),
        " ".join(at_threshold[:92]),
        " ".join(below_threshold),
        " ".join(below_threshold[:91]),
        "Two\tWORDS",
        " two words\n",
        "É b c",
        "é b c",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(chance.sample(range(-50, 50), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "another text under a used id"),
        (None, texts[2]),
        (None, "no id and no partner"),
    ]
    rows += [(2**63 - 1, "the greatest id"), (None, "the greatest id")]
    groups_df = group_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)),
        shingle_words=3,
        similarity=0.9,
    )

    assert collect_sorted(groups_df) == brute_force(rows, 3, "0.9")


def test_component_larger_than_shard_matches_brute_force(
    spark, chance, without_broadcasts
):
    variants = [random_words(chance, 150)]
    for _ in range(220):
        variants.append(
            apply_random_edits(
                chance,
                chance.choice([variants[0], chance.choice(variants)]),
                chance.randint(0, 6),
            )
        )
    rows = list(enumerate(map(" ".join, chance.sample(variants, len(variants)))))
    expected = brute_force(rows, 5, "0.8")

    assert 10 < len({component for _, _, component in expected}) < 150
    assert (
        collect_sorted(
            group_near_duplicates(make_documents(spark, rows), shard_shingles=3000)
        )
        == expected
    )


def test_dedup_keeps_one_row_per_group_with_all_columns(spark, chance):
    original = random_words(chance, 300)
    near_dup = " ".join(apply_random_edits(chance, original, 2))
    unrelated = " ".join(random_words(chance, 300))
    rows = [
        (5, " ".join(original)),
        (3, near_dup),
        (3, near_dup),
        (9, near_dup),
        (4, unrelated),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (3, near_dup),
        (4, unrelated),
        (7, None),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0, 1.5])
def test_rejects_out_of_range_similarity(spark, similarity):
    with pytest.raises(ValueError, match="similarity"):
        group_near_duplicates(make_documents(spark, []), similarity=similarity)


def test_query_matches_reference_sql(spark, small_archive):
    expected = run_sql(small_archive, statements.SHINGLE_GROUPS_SQL)
    assert expected["doc_id"] != expected["component_id"]
    assert_same_table(queries.jaccard_join(spark, small_archive), expected)
