"""Compare distributed operators with brute-force results on small random inputs with hot keys, nulls and ties."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import collect_sorted, run_reference_query
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import hot_keys, join_as_of, lookup_join
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.sessions import sessionize
from tillhouse.plans import analytics
from tillhouse.reports import products
from tillhouse.session import configured

START = datetime(2025, 1, 1)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.fixture
def frame(spark):
    def create_df(rows: Iterable[Sequence], *columns: str) -> DataFrame:
        return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns))

    return create_df


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate cluster-scale tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


def expected_components(groups: Iterable[Iterable[int]]) -> set[frozenset[int]]:
    components: set[frozenset[int]] = set()
    for group in map(frozenset, groups):
        overlapping = {component for component in components if component & group}
        components = components - overlapping | {group.union(*overlapping)}
    return components


def expected_frequent_itemsets(
    baskets: Sequence[set[int]], min_count: int
) -> dict[tuple, int]:
    counts, level = {}, {(): baskets}
    while level:
        candidates = defaultdict(list)
        for items, matches in level.items():
            for basket in matches:
                for item in (item for item in basket if not items or item > items[-1]):
                    candidates[(*items, item)].append(basket)
        level = {
            items: matches
            for items, matches in candidates.items()
            if len(matches) >= min_count
        }
        counts.update(
            {items: len(matches) for items, matches in level.items() if len(items) > 1}
        )
    return counts


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_and_matches_left_join(
    spark, without_broadcasts, hot_key
):
    fact_df = spark.range(0, 12_000, numPartitions=8).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    dimension_df = spark.range(9000).selectExpr("int(id) AS key", "-id AS value")
    joined = lookup_join(fact_df, dimension_df, ["key"])

    assert collect_sorted(joined) == collect_sorted(
        fact_df.join(dimension_df, "key", "left")
    )
    assert max(Counter(joined.select(F.spark_partition_id()).collect()).values()) < 6000


def test_lookup_join_distributes_hot_key_from_single_partition(
    spark, without_broadcasts
):
    fact_df = spark.range(0, 8000, numPartitions=1).selectExpr("id", "7L AS key")
    joined = lookup_join(fact_df, spark.range(10).toDF("key"), ["key"])
    assert max(Counter(joined.select(F.spark_partition_id()).collect()).values()) < 4000


def test_hot_keys_detects_only_high_frequency_keys(spark):
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, -1, id) AS key"
    )
    assert hot_keys(df, ["key"]) == [spark.sql("SELECT xxhash64(-1L)").first()[0]]
    assert hot_keys(df, ["id"]) == []


def test_as_of_join_selects_effective_version(frame, chance, without_broadcasts):
    def random_timestamp() -> datetime:
        return START + timedelta(hours=chance.randrange(200))

    versions = [
        (
            chance.choice([1, 1, 2, None]),
            random_timestamp(),
            n,
            chance.choice([n, n, None]),
        )
        for n in range(150)
    ]
    events = [
        (n, chance.choice([1, 2, 3, None]), random_timestamp() - timedelta(hours=5))
        for n in range(300)
    ]
    history = frame(versions, "key", "since", "number", "price")
    joined = join_as_of(
        frame(events, "id", "key", "at"),
        history,
        ["key"],
        "at",
        ["since", "number"],
        ["price"],
    )

    def get_price_as_of(key: int | None, ts: datetime) -> int | None:
        candidates = [
            version[1:]
            for version in versions
            if key is not None and version[0] == key and version[1] <= ts
        ]
        return max(candidates)[-1] if candidates else None

    assert collect_sorted(joined, "id", "price") == [
        (event_id, get_price_as_of(key, ts)) for event_id, key, ts in events
    ]


def test_running_totals_accumulate_across_partitions(frame, chance, without_broadcasts):
    rows = [
        (index, chance.choice(["a", "a", "a", "b", None]), chance.randrange(-5, 50))
        for index in range(400)
    ]
    totals = running_totals(
        frame(rows, "number", "shelf", "amount"), ["shelf"], ["number"], ["amount"]
    )

    def prefix_sum(key: str | None, end: int) -> int:
        return sum(amount for _, row_key, amount in rows[:end] if row_key == key)

    expected = [
        (index, prefix_sum(key, index), prefix_sum(key, len(rows)))
        for index, key, _ in rows
    ]
    assert collect_sorted(totals, "number", "amount_before", "amount_total") == expected


def test_sessionize_splits_only_when_gap_is_exceeded(frame, chance):
    gap = timedelta(minutes=30)
    events = sorted(
        (chance.randrange(2), START + gap / 3 * chance.randrange(400), n % 4)
        for n in range(300)
    )
    sessions = [[events[0]]]
    for event in events[1:]:
        if event[0] != sessions[-1][-1][0] or event[1] - sessions[-1][-1][1] > gap:
            sessions.append([])
        sessions[-1].append(event)
    expected = [
        (s[0][0], s[0][1], s[-1][1], len(s), len({event[2] for event in s}))
        for s in sessions
    ]
    assert (
        collect_sorted(
            sessionize(frame(events, "key", "at", "kind"), ["key"], "at", gap, "kind")
        )
        == expected
    )


def test_connected_components_handles_long_chain_and_star_graph(frame, chance):
    chain = chance.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(2000, 2200)),
        (1, 2),
        (2, 1),
        (1, 2),
        (2, 2),
    ]
    members = defaultdict(set)
    for node, component in connected_components(frame(edges, "a", "b")).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == expected_components(edges)


def test_identity_clusters_link_shared_contacts_transitively(spark, mixed_archive):
    ids_by_contact = defaultdict(set)
    for customer in run_reference_query(mixed_archive, "dim_customers").to_pylist():
        customer_id = customer["customer_id"]
        email = customer["email"]
        address = customer["shipping_address"]
        ids_by_contact["email", email if email and "@" in email else customer_id].add(
            customer_id
        )
        ids_by_contact["address", address.lower() if address else customer_id].add(
            customer_id
        )
    expected = [
        (member, min(ids), len(ids))
        for ids in expected_components(ids_by_contact.values())
        for member in ids
    ]
    assert collect_sorted(
        analytics.customer_identity_clusters(spark, mixed_archive)
    ) == sorted(expected)


def test_pair_and_bundle_counts_include_all_basket_sizes(
    frame, chance, without_broadcasts
):
    baskets = [
        {chance.randrange(10) for _ in range(chance.randint(1, 6))} for _ in range(150)
    ]
    baskets += [set(range(300)), set(range(8, 200)), *[{400, 401, 402, 403, 404}] * 4]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, min(basket), None]
    ]
    lines = frame(rows, "transaction_id", "product_id")

    companions = defaultdict(list)
    for (item, other), count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        companions[item] += [(-count, other)] if count >= 2 else []
    top_pairs = [
        (item, other, -count)
        for item, candidates in companions.items()
        for count, other in sorted(candidates)[:5]
    ]
    assert collect_sorted(
        products.frequently_bought_together(lines),
        "product_id",
        "companion_id",
        "pair_count",
    ) == sorted(top_pairs)

    bundles = products.frequent_bundles(
        lines, min_support=Fraction(4, len(baskets))
    ).collect()
    assert {
        tuple(row.product_ids): row.basket_count for row in bundles
    } == expected_frequent_itemsets(baskets, 4)
    assert set(combinations(range(400, 405), 4)) <= {
        tuple(row.product_ids) for row in bundles
    }


def test_frequent_product_sets_match_brute_force_on_archive(spark, mixed_archive):
    baskets = defaultdict(set)
    for line in run_reference_query(mixed_archive, "fact_order_items").to_pylist():
        if line["product_id"] is not None:
            baskets[line["transaction_id"]].add(line["product_id"])
    counts = expected_frequent_itemsets(
        list(baskets.values()), max(3, len(baskets) / 1000)
    )
    expected = sorted(
        (list(items), len(items), count, count / len(baskets))
        for items, count in counts.items()
    )
    assert (
        collect_sorted(analytics.frequent_product_sets(spark, mixed_archive))
        == expected
    )
