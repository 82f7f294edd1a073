"""Test fuzzy matching, connected components and market basket analysis against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from ordermart.operators import baskets, communities
from ordermart.operators.baskets import (
    Baskets,
    frequent_itemsets,
    neighbour_counts,
    page_rank,
)
from ordermart.operators.components import lowest_connected
from ordermart.operators.similarity import SHORT_TEXT_LENGTH, find_similar_pairs
from ordermart.operators.sizing import HOT_KEY_ROWS_SETTING
from ordermart.session import override_settings
from tests.support import get_final_plan, collect_sorted_rows


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.mark.parametrize("crowded_block", [1, 1000])
def test_similar_pairs_match_brute_force(spark, crowded_block):
    # The names and their typos are synthetic test data.
    rng, alphabet = random.Random(1), "abcé🙂 "

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = (
        1,
        2,
        4,
        6,
        7,
        11,
        13,
        SHORT_TEXT_LENGTH,
        SHORT_TEXT_LENGTH + 2,
        SHORT_TEXT_LENGTH + 7,
    )
    names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    texts = sorted(
        {add_typos(name) for name in names * 30}, key=lambda text: (len(text), text)
    )
    pairs = ((1, a, b, edit_distance(a, b)) for a, b in combinations(texts, 2))
    expected = sorted(pair for pair in pairs if pair[3] <= 2)

    rows = [(1, text) for text in texts] + [(2, texts[5])]
    df = spark.createDataFrame(rows, "block int, text string")
    assert collect_sorted_rows(find_similar_pairs(df, crowded_block)) == expected


def test_finds_connected_components_in_chain_star_and_ring_graphs(spark):
    ids = random.Random(2).sample(range(-500, 500), 400)
    chain = ids[:300]
    star = ids[300:390]
    ring = ids[390:]
    edges = [*zip(chain, chain[1:]), *((star[0], n) for n in star[1:])]
    edges += [*zip(ring, ring[1:]), (ring[0], ring[-1]), (ring[0], ring[-1])]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, lower long"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(lowest_connected(edges_df)) == sorted(expected)


@pytest.fixture(scope="module")
def orders():
    """Return orders of 1 to 25 products, with a best-seller in half of them."""
    rng = random.Random(3)
    sizes = [1, 1, 2, 3, 4] * 12 + [9, 14, 14, 24] * 4
    random_baskets = [set(rng.sample(range(1, 41), size)) for size in sizes]
    return [
        items | {0} if n % 2 else items for n, items in enumerate(random_baskets)
    ] + [{99}]


def make_baskets(spark, orders, bulk):
    rows = [(n, item) for n, items in enumerate(orders) for item in items]
    edge_case_rows = [(None, 1), (None, 2), (0, None), *rows[:30]]
    return Baskets.of(
        spark.createDataFrame(rows + edge_case_rows, "o long, p long"), "o", "p", bulk
    )


@pytest.mark.parametrize("bulk", [3, 10, 100])
def test_frequent_itemsets_are_exact_for_any_bulk_threshold(spark, orders, bulk):
    counts = Counter(
        s for o in orders for n in (1, 2, 3) for s in combinations(sorted(o), n)
    )
    expected = [(s, count) for s, count in counts.items() if len(s) > 1 and count >= 4]
    actual = collect_sorted_rows(
        frequent_itemsets(make_baskets(spark, orders, bulk), min_support=4)
    )
    assert sorted(
        (tuple(sorted(items)), count) for items, _, count in actual
    ) == sorted(expected)
    for items, supports, _ in actual:
        assert supports == [counts[(item,)] for item in items]


@pytest.mark.parametrize("bulk", [3, 100])
def test_neighbour_counts_are_exact_for_any_bulk_threshold(spark, orders, bulk):
    edges = {edge for items in orders for edge in permutations(items, 2)}
    expected = Counter(src for src, _ in edges)
    assert collect_sorted_rows(
        neighbour_counts(make_baskets(spark, orders, bulk))
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("hot_key_rows", "broadcast_items"), [(1000, 1000), (1000, 0), (5, 0)]
)
def test_page_rank_matches_edge_list_reference(
    spark, orders, monkeypatch, hot_key_rows, broadcast_items
):
    edges = [edge for items in orders for edge in permutations(items, 2)]
    out_degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(out_degrees, 1 / len(out_degrees))
    for _ in range(7):
        contributions = defaultdict(float)
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            item: 0.15 / len(out_degrees) + 0.85 * contributions[item]
            for item in out_degrees
        }

    monkeypatch.setattr(baskets, "BROADCAST_ITEMS", broadcast_items)
    with override_settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        actual = collect_sorted_rows(
            page_rank(make_baskets(spark, orders, bulk=100), 0.85, iterations=7)
        )
    assert dict(actual) == pytest.approx(scores, rel=1e-9)


@pytest.mark.parametrize(("bulk", "hot_key_rows"), [(3, 1000), (10, 5)])
def test_non_broadcast_page_rank_aggregates_bulk_baskets(
    spark, orders, monkeypatch, bulk, hot_key_rows
):
    expected = dict(
        collect_sorted_rows(
            page_rank(make_baskets(spark, orders, bulk=100), 0.85, iterations=2)
        )
    )
    monkeypatch.setattr(baskets, "BROADCAST_ITEMS", 0)
    with override_settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        actual = collect_sorted_rows(
            page_rank(make_baskets(spark, orders, bulk), 0.85, iterations=2)
        )
    assert dict(actual) == pytest.approx(expected, rel=1e-9)


def test_non_broadcast_page_rank_iteration_shuffles_only_contributions(
    spark, orders, monkeypatch
):
    order_baskets = make_baskets(spark, orders, bulk=100)
    plans = []
    materialize = baskets.materialize

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(baskets, "BROADCAST_ITEMS", 0)
    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        page_rank(order_baskets, 0.85, iterations=2)
    join_plan, cache_scan, _ = plans[-1].partition("InMemoryTableScan")
    assert cache_scan and "ShuffledHashJoin" in join_plan
    assert join_plan.count("Exchange") == 1


def test_community_detection_shuffles_by_basket_once_and_matches_hot_key_result(
    spark, orders, monkeypatch
):
    order_baskets = make_baskets(spark, orders, bulk=100)
    plans = []
    materialize = communities.materialize
    with override_settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        expected = collect_sorted_rows(
            communities.detect_communities(order_baskets, steps=2)
        )

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(communities, "materialize", materialize_spy)
    assert (
        collect_sorted_rows(communities.detect_communities(order_baskets, steps=2))
        == expected
    )
    assert plans[-1].count("Exchange hashpartitioning(basket") == 1
