"""Tests for pairs, itemsets, association rules and graph metrics against reference results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.catalog import get_jobs
from larder.functions.ratios import Ratio, wide
from larder.operators import baskets as basket_operators
from larder.operators import graph, rules
from larder.operators.pairs import count_pairs
from tests.helpers import (
    assert_same_rows,
    expected_result,
    create_df,
    sorted_rows,
    sample_data_dir,
)

PAIR_COUNTS_SCHEMA = dict.fromkeys(
    ["item_a", "item_b", "pair_count", "count_a", "count_b", "baskets"], "bigint"
)


@pytest.mark.parametrize("tile_side", [1, 3, 256])
def test_tiles_cover_each_pair_once(spark, tile_side):
    rng = random.Random(tile_side)
    basket_items = [
        rng.sample(range(-5, 15), size) for size in [0, 1, 2, 3, 4, 6, 7, 9, 20] * 3
    ]
    rows = [(items, rng.randint(0, len(items))) for items in basket_items]
    baskets = create_df(spark, rows, "items array<bigint>, added int")

    def reference_pair_counts(item_lists) -> Counter:
        return Counter(
            pair for items in item_lists for pair in combinations(sorted(items), 2)
        )

    def to_rows(counts: Counter) -> list[tuple]:
        return sorted((*pair, count) for pair, count in counts.items())

    assert sorted_rows(count_pairs(baskets, tile_side=tile_side)) == to_rows(
        reference_pair_counts(basket_items)
    )
    count_deltas = reference_pair_counts(basket_items) - reference_pair_counts(
        items[added:] for items, added in rows
    )
    assert sorted_rows(count_pairs(baskets, (), F.col("added"), tile_side)) == to_rows(
        count_deltas
    )


def test_pairs_are_unchanged_when_frequent_items_exceed_list_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(basket_operators, "MAX_LISTED_ITEMS", 3)
    expected = expected_result(awkward_dir, "product_pairs")
    assert_same_rows(get_jobs()["product_pairs"](spark, awkward_dir), expected)


@pytest.mark.parametrize("scale", [1, 10**11 + 3])
def test_rule_thresholds_are_exact_at_any_scale(spark, scale):
    counts = {
        1: (3 * scale, 10 * scale, 20 * scale, 100 * scale),
        2: (3 * scale, 10 * scale, 20 * scale + 1, 100 * scale),
        3: (2 * scale, 10 * scale, 2 * scale, 100 * scale),
        4: (2 * scale, 10 * scale + 1, 2 * scale, 100 * scale),
    }
    pairs = create_df(
        spark, [(item, 9, *row) for item, row in counts.items()], PAIR_COUNTS_SCHEMA
    )
    filtered_rules = rules.filter_rules(rules.compute_rule_metrics(pairs))
    rules_by_product = {row.product_a_id: row for row in filtered_rules.collect()}
    assert sorted(rules_by_product) == [1, 3]
    assert (
        rules_by_product[1].lift < 1.5
    ), "the double falls short where the fraction does not"


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**12
    rows = [
        (big, big, big),
        (big, big - 1, big + 1),
        (2 * big, 2 * big, big),
        (1, 3, 1),
        (7, 2, 1),
    ]
    key = Ratio("n", wide("a") * F.col("b")).sort_key()
    keyed_rows = (
        create_df(spark, rows, "n bigint, a bigint, b bigint")
        .withColumn("key", key)
        .collect()
    )
    for left, right in combinations(keyed_rows, 2):
        diff = Fraction(left.n, left.a * left.b) - Fraction(right.n, right.a * right.b)
        assert (left.key < right.key, left.key == right.key) == (diff < 0, diff == 0)


def reference_frequent_itemsets(data_dir: str) -> tuple[dict[tuple, int], int]:
    """Return frequent itemset support counts (by intersecting order IDs) and the basket total."""
    orders_by_product = defaultdict(set)
    for order, _, product in sorted_rows(expected_result(data_dir, "basket_items")):
        orders_by_product[product].add(order)
    num_baskets = len(set().union(*orders_by_product.values()))
    support_counts = {}

    def extend_prefix(prefix: tuple, extensions: list[tuple[int, set]]) -> None:
        frequent = [
            entry
            for entry in extensions
            if len(entry[1]) >= max(20, num_baskets / 1000)
        ]
        for position, (product, orders) in enumerate(frequent):
            support_counts[*prefix, product] = len(orders)
            extend_prefix(
                (*prefix, product),
                [(p, orders & o) for p, o in frequent[position + 1 :]],
            )

    extend_prefix((), sorted(orders_by_product.items()))
    return support_counts, num_baskets


def format_itemset(items) -> str:
    return ",".join(map(str, items))


def test_itemsets_match_brute_force(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        counts, num_baskets = reference_frequent_itemsets(input_dir)
        expected = [
            (format_itemset(items), len(items), n, n / num_baskets)
            for items, n in counts.items()
        ]
        assert expected and sorted_rows(
            get_jobs()["frequent_itemsets"](spark, input_dir)
        ) == sorted(expected)


def test_multi_product_rules_match_brute_force(spark, data_dir):
    (counts, num_baskets), expected = reference_frequent_itemsets(data_dir), []
    for items, count in counts.items():
        for consequent in items if len(items) >= 3 else ():
            antecedent = tuple(item for item in items if item != consequent)
            confidence = Fraction(count, counts[antecedent])
            lift = confidence / Fraction(counts[(consequent,)], num_baskets)
            if confidence >= Fraction(1, 5) and lift >= Fraction(3, 2):
                metrics = (
                    count / num_baskets,
                    float(confidence),
                    pytest.approx(float(lift)),
                )
                expected.append(
                    (format_itemset(antecedent), consequent, count, *metrics)
                )
    assert sorted_rows(get_jobs()["multi_product_rules"](spark, data_dir)) == sorted(
        expected
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    shuffled = random.Random(3).sample(range(100, 300), 200)
    chains = [shuffled, [*range(400, 440)], [2**62, -7, 2**62 + 1, 2**62]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(leaf, 999) for leaf in range(900, 950)]
    groups = [*chains, [*range(900, 950), 999]]
    actual = graph.connected_components(create_df(spark, edges, "a bigint, b bigint"))
    assert sorted_rows(actual) == sorted(
        {(node, min(group)) for group in groups for node in group}
    )


def assert_is_pagerank(actual, edges: list[tuple]) -> None:
    """Assert that the result matches the direct solution of the PageRank linear system."""
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )
    ids, degrees, strengths, ranks = map(list, zip(*sorted_rows(actual)))
    assert ids == nodes
    assert degrees == list((weights > 0).sum(axis=0))
    assert strengths == list(weights.sum(axis=0))
    np.testing.assert_allclose(ranks, expected_ranks, rtol=graph.RANK_TOLERANCE)


def test_centrality_solves_pagerank_equations(spark):
    input_dir = sample_data_dir("sf0.001")
    edges = sorted_rows(expected_result(input_dir, "pair_counts"))
    assert_is_pagerank(get_jobs()["product_centrality"](spark, input_dir), edges)


def test_pagerank_converges_on_slow_mixing_graphs(spark):
    star = [(0, leaf, leaf) for leaf in range(1, 30)]
    chain = [(node, node + 1, 3 ** (node - 100)) for node in range(100, 112)]
    edges = [*star, *chain, (200, 201, 1)]
    actual = graph.weighted_pagerank(
        create_df(spark, edges, "a bigint, b bigint, weight bigint")
    )
    assert_is_pagerank(actual, edges)
