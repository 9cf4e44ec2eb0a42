"""Test association rules against hand-computed values, and itemset mining and graph ranking against brute force."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.shops import LINE_SCHEMA, make_dataframe, line
from tests.support import assert_same_rows, sql_rows
from tillscope import Settings
from tillscope.operators import baskets, cross_sell, graph
from tillscope.plans.baskets import jobs
from tillscope.scaling.pairs import ITEMS_PER_CHUNK, count_pairs

SKU_BASKETS_SQL = "SELECT list(item ORDER BY item) FROM level_baskets WHERE hierarchy_level = 'sku' GROUP BY transaction_id"


@pytest.mark.parametrize(("lotion_only", "gaps"), [(6, 0), (5, 5)])
def test_cross_sell_uses_strict_thresholds_and_excludes_existing_buyers(
    spark, lotion_only, gaps
):
    basket_items = [["L", "B", "B"]] * 6 + [["L"]] * lotion_only
    rows = [
        line(f"#{customer_id}", sku, email=str(customer_id))
        for customer_id, skus in enumerate(basket_items)
        for sku in skus
    ]
    lines = make_dataframe(spark, LINE_SCHEMA, rows)
    catalog = spark.createDataFrame(
        [("L", "LOTION"), ("B", "BALM")], "sku string, hier1_type string"
    )
    rules = baskets.basket_correlations(lines, catalog)
    order_count = len(basket_items)
    assert_same_rows(
        rules,
        [
            ("LOTION", order_count, "LOTION", order_count, 1.0),
            ("LOTION", order_count, "BALM", 6, 6 / order_count),
            ("BALM", 6, "LOTION", 6, 1.0),
            ("BALM", 6, "BALM", 6, 1.0),
        ],
    )
    purchased_groups = cross_sell.customer_groups(lines, catalog, "hier1_type")
    candidates = cross_sell.cross_sell_candidates(
        purchased_groups, baskets.strong_rules(rules)
    )
    assert cross_sell.drop_already_bought(candidates).count() == gaps


def test_hierarchy_level_is_configurable(spark, awkward_dir):
    brand_rules = jobs.basket_correlations(
        spark, awkward_dir, settings=Settings(hierarchy_level="product_line")
    )
    query = "SELECT * EXCLUDE (hierarchy_level, dep_count) FROM level_rules WHERE hierarchy_level = 'product_line'"
    assert_same_rows(brand_rules, sql_rows(awkward_dir, query))


def test_count_pairs_handles_itemsets_larger_than_one_chunk(spark):
    itemsets = [
        list(range(size))
        for size in (
            0,
            1,
            ITEMS_PER_CHUNK,
            ITEMS_PER_CHUNK + 1,
            ITEMS_PER_CHUNK + 1,
            2 * ITEMS_PER_CHUNK + 5,
        )
    ]
    expected = Counter(
        pair for items in itemsets for pair in itertools.product(items, repeat=2)
    )
    counts = count_pairs(
        spark.createDataFrame([(items,) for items in itemsets], "items array<int>")
    )
    assert_same_rows(counts, [(*pair, count) for pair, count in expected.items()])


def test_frequent_itemsets_match_brute_force(spark, awkward_dir):
    basket_items = [items for (items,) in sql_rows(awkward_dir, SKU_BASKETS_SQL)]
    counts = Counter(
        subset
        for items in basket_items
        for size in range(len(items))
        for subset in itertools.combinations(items, size + 1)
    )
    expected = [
        (list(skus), len(skus), count, count / len(basket_items))
        for skus, count in counts.items()
        if count > 5
    ]
    assert max(size for _, size, _, _ in expected) > 2
    assert_same_rows(jobs.frequent_sku_sets(spark, awkward_dir), expected)


def test_frequent_itemsets_require_minimum_relative_support(spark):
    skus = ["A"] * 7 + ["B"] * 6 + ["C"] * 48
    lines = make_dataframe(
        spark,
        LINE_SCHEMA,
        [line(f"#{order_id}", sku) for order_id, sku in enumerate(skus)],
    )
    catalog = make_dataframe(spark, "product_catalog", [{"sku": sku} for sku in "ABC"])
    assert_same_rows(
        baskets.frequent_sku_sets(lines, catalog, one_basket_in=10).select("skus"),
        [(["A"],), (["C"],)],
    )


@pytest.mark.parametrize(
    "contents",
    [["AB", "AB", "BC", "CDE", "F", "GH", "HI", "J"], ["A", "B"]],
    ids=["components and loners", "no edges"],
)
def test_affinity_rank_matches_closed_form_pagerank(spark, contents):
    skus = sorted(set("".join(contents)))
    weights = np.array(
        [
            [
                sum(a != b and a in basket and b in basket for basket in contents)
                for b in skus
            ]
            for a in skus
        ]
    )
    transition_matrix = np.array(
        [
            edges / edges.sum() if edges.any() else np.full(len(skus), 1 / len(skus))
            for edges in weights
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(skus)) - 0.85 * transition_matrix.T,
        np.full(len(skus), 0.15 / len(skus)),
    )
    pairs = count_pairs(
        spark.createDataFrame(
            [(list(basket),) for basket in contents], "items array<string>"
        )
    )
    assert_same_rows(
        graph.product_affinity_rank(pairs),
        zip(skus, (weights > 0).sum(axis=1).tolist(), scores.tolist()),
    )


def test_highest_confidence_path_can_differ_from_shortest_path(spark):
    node_count = 20
    edges = [(node, (node + 1) % node_count, 0.99) for node in range(node_count)] + [
        (0, node_count - 1, 0.51)
    ]
    chains = graph.cross_sell_chains(
        spark.createDataFrame(edges, "ind_item int, dep_item int, confidence double")
    )
    actual = {
        (start, end): (hops, confidence)
        for start, end, hops, confidence in chains.collect()
    }
    assert len(actual) == node_count * (node_count - 1)
    assert (actual[0, node_count - 1][0], actual[1, 0][0]) == (1, node_count - 1)
    assert all(
        math.isclose(max_confidence, 0.99 ** ((end - start) % node_count))
        for (start, end), (_, max_confidence) in actual.items()
    )
