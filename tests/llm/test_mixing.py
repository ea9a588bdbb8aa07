"""Test source mixing against a slot-by-slot simulation, and check the bound on deviation from target shares."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    MixPolicy,
    mix_documents,
    plan_period,
    schedule_mix,
    tempered_weights,
)


def earliest_deadline_first(
    weights: Mapping[str, int], block_counts: Mapping[str, int]
) -> list[tuple]:
    """Return ``(slot, source, block, release, deadline)`` per slot, until the scheduled source has no blocks left."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    served, schedule = Counter(), []
    while True:
        windows = [
            (math.ceil((served[src] + 1) / share), src, served[src] // share)
            for src, share in shares.items()
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= len(schedule)
        )
        if served[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, served[source], release, deadline))
        served[source] += 1


def make_source_rows(doc_counts: Mapping[str | None, int]) -> list[tuple]:
    return [
        (doc_id, f"text {doc_id}", "en", source)
        for doc_id, source in enumerate(Counter(doc_counts).elements())
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_deviation_from_target_share_is_less_than_one_block(weights):
    period = sum(weights)
    slots_by_source = plan_period(weights)

    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for weight, slots in zip(weights, slots_by_source):
        assert all(
            abs(sum(slot < t for slot in slots) * period - t * weight) < period
            for t in range(period + 1)
        )


def test_schedule_matches_simulation_regardless_of_partitioning(
    spark, without_broadcasts
):
    weights = {"books": 3, "code": 2, "web": 6}
    docs_df = make_documents(
        spark, make_source_rows({"books": 200, "code": 101, "web": 3000})
    )
    schedule_df = schedule_mix(docs_df, weights, MixPolicy(block_size=4))
    assignments = collect_sorted(
        schedule_df.filter("selected"), "slot", "source", "block", "release", "deadline"
    )

    assert sorted(set(assignments)) == earliest_deadline_first(
        weights, {"books": 50, "code": 26, "web": 750}
    )
    assert (
        sorted(Counter(assignments).values())[:2] == [1, 4]
        and max(Counter(assignments).values()) == 4
    )
    assert collect_sorted(
        schedule_mix(docs_df.repartition(5), weights, MixPolicy(block_size=4))
    ) == collect_sorted(schedule_df)


def test_preserves_edge_case_rows_and_continues_after_tiny_source_is_exhausted(spark):
    rows = make_source_rows(
        {None: 100, "web": 100 - len(EDGE_CASE_TEXTS) - 2, "stray": 1, "unwanted": 5}
    )
    rows += [
        (-i, text, None, "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000], start=1)
    ]
    rows += [(None, "no id", None, "web"), rows[0]]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    weights = {None: 10, "web": 10, "stray": 1, "unwanted": 0}
    mixed_df = mix_documents(docs_df, weights, MixPolicy(block_size=1, tolerance=0.05))

    assert mixed_df.columns == docs_df.columns
    assert collect_sorted(mixed_df) == collect_sorted(
        docs_df.filter("source IS DISTINCT FROM 'unwanted'")
    )


def test_mixes_sources_by_document_size(spark, chance):
    rows = [(i, "x" * chance.randint(1, 10), "en", "posts") for i in range(2000)]
    rows += [(-i, "x" * chance.randint(50, 100), "en", "books") for i in range(1, 400)]
    docs_df = make_documents(spark, rows)
    policy = MixPolicy(size="n_chars", block_size=200)
    mixed_df = mix_documents(docs_df, {"posts": 1, "books": 2}, policy)

    char_counts = dict(mixed_df.groupBy("source").sum("n_chars").collect())
    assert (
        char_counts["posts"] > 10_000
        and abs(char_counts["books"] - 2 * char_counts["posts"]) < 4 * policy.block_size
    )


def test_tempered_weights_scale_with_square_root_of_source_size(spark):
    docs_df = make_documents(spark, make_source_rows({"web": 900, None: 100}))
    assert tempered_weights(docs_df, parts=100) == {"web": 75, None: 25}
    assert tempered_weights(docs_df, exponent=1, parts=100) == {"web": 90, None: 10}


def test_tempered_weights_preserve_ratios_with_thousands_of_sources(spark):
    doc_counts = {f"host{i}": 4 if i % 2 else 1 for i in range(5000)}
    weights = tempered_weights(make_documents(spark, make_source_rows(doc_counts)))
    assert weights["host1"] / weights["host0"] == pytest.approx(2, rel=0.01)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert (
        schedule_mix(docs_df, tempered_weights(docs_df)).collect()
        == mix_documents(docs_df, {"web": 1}).collect()
        == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        schedule_mix(make_documents(spark, []), {"web": -1})


def test_query_schedules_every_document_between_release_and_deadline(
    spark, small_archive
):
    schedule = queries.source_mixing(spark, small_archive).collect()

    assert sorted(row[:2] for row in schedule) == sorted(
        read_input_rows(small_archive, "documents", "doc_id", "source")
    )
    assert len({(row.slot, row.place) for row in schedule}) == len(schedule)
    assert all(row.release <= row.slot < row.deadline for row in schedule)
