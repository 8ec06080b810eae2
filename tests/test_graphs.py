"""Test graph traversal and the overlap join against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cardflow.analytics.merchants import compute_merchant_affinity
from cardflow.operators.graphs import connected_components, find_roots
from cardflow.operators.overlap import overlapping_pairs
from cardflow.schemas import CARDS, TRANSACTIONS
from tests.support import (
    make_df,
    make_bigint_df,
    collect_sorted_rows,
    collect_stage_metrics,
)


def test_find_roots_handles_long_chain_wide_star_and_cycles(spark):
    chain = {n: n - 1 for n in range(1, 700)}
    star = dict.fromkeys(range(1000, 1300), 5)
    cycles = {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2001}
    roots = find_roots(
        make_bigint_df(spark, "node parent", (chain | star | cycles).items())
    )
    expected = (
        [(n, 0, n) for n in chain]
        + [(n, 0, 6) for n in star]
        + [(n, None, None) for n in cycles]
    )
    assert collect_sorted_rows(roots, "node", "root", "depth") == expected


def test_connected_components_with_edges_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    path = rng.sample(range(-200, 200), 400)
    edges = [*zip(path, path[1:]), *((1500, n) for n in range(1000, 1200))]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)] * 2

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    edges_df = make_bigint_df(
        spark, "high low", [(max(edge), min(edge)) for edge in edges]
    ).repartition(8)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(1, 4), (3, 4), (6, 1), (6, 100)]
)
def test_overlaps_are_exact_for_any_block_size(spark, min_shared, block_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 12, 25])))
        for _ in range(40)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    memberships_df = make_bigint_df(
        spark,
        "member item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert (
        collect_sorted_rows(overlapping_pairs(memberships_df, min_shared, block_size))
        == expected
    )


def test_members_with_all_items_are_counted_without_pair_explosion(spark):
    # These two members would produce ten billion pairs.
    skewed_df = spark.range(200_000).selectExpr("id % 2 AS member", "id DIV 2 AS item")
    regular_df = make_bigint_df(spark, "member item", [(7, 5), (7, 9)])
    assert collect_sorted_rows(
        overlapping_pairs(skewed_df.union(regular_df), min_shared=3)
    ) == [(5, 9, 3)]


def make_memberships_df(spark, baskets):
    return make_bigint_df(
        spark,
        "member item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )


def compute_expected_overlaps(baskets, min_shared):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


@pytest.mark.usefixtures("as_if_large")
def test_overlaps_are_exact_for_large_baskets_of_mostly_rare_items(spark):
    rng = random.Random(6)
    baskets = [rng.sample(range(120), size) for size in (120, 100, 80, 40)]
    baskets += [
        rng.sample(range(6), 3) + rng.sample(range(6, 120), 2) for _ in range(150)
    ]
    pairs = overlapping_pairs(
        make_memberships_df(spark, baskets), min_shared=4, block_size=8
    )
    assert collect_sorted_rows(pairs) == compute_expected_overlaps(baskets, 4)


def test_baskets_just_over_block_size_add_at_most_two_shuffle_records_per_pair(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    regular_baskets = [rng.sample(range(100), 12) for _ in range(1500)]
    oversized_baskets = [rng.sample(range(100), 13) for _ in range(60)]

    def count_shuffle_records(baskets):
        actual = []
        memberships_df = make_memberships_df(spark, baskets)
        stages = collect_stage_metrics(
            spark,
            lambda: actual.extend(
                collect_sorted_rows(
                    overlapping_pairs(memberships_df, 10, block_size=12)
                )
            ),
        )
        assert actual == compute_expected_overlaps(baskets, 10)
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert (
        count_shuffle_records(regular_baskets + oversized_baskets)
        - count_shuffle_records(regular_baskets)
        <= len(oversized_baskets) * 13 * 12
    )


def test_overlaps_ignore_null_members_and_items(spark):
    memberships_df = make_bigint_df(
        spark, "member item", [(None, 1), (None, 2), (1, None), (1, 1), (1, 3)]
    )
    assert collect_sorted_rows(overlapping_pairs(memberships_df, min_shared=1)) == [
        (1, 3, 1)
    ]


def test_affinity_ignores_duplicates_and_rows_without_customer_merchant_or_charge(
    spark,
):
    card_owners = [(1, 1), (1, 1), (2, 2), (3, 3), (4, None), (None, 5)]
    cards_df = make_df(
        spark,
        CARDS,
        [
            {"card_id": card_id, "customer_id": customer_id}
            for card_id, customer_id in card_owners
        ],
    )
    rows = [
        (card_id, merchant, 5)
        for card_id in (1, 1, 2, 4, 9, None)
        for merchant in ("A", " a", "b", " ", None)
    ]
    rows += [(3, "a", None), (3, "b", -5), (3, "c", 5)]
    transactions_df = make_df(
        spark,
        TRANSACTIONS,
        [dict(zip(("card_id", "merchant_name", "amount"), row)) for row in rows],
    )
    assert collect_sorted_rows(
        compute_merchant_affinity(transactions_df, cards_df, min_shared=2)
    ) == [("a", "b", 2, 1.5)]
    assert (
        collect_sorted_rows(
            compute_merchant_affinity(transactions_df.limit(0), cards_df, min_shared=2)
        )
        == []
    )
