"""Test the edit-distance join against a brute-force comparison of all pairs. All names are fictitious."""

import random
from itertools import combinations, product

import pytest

from tests.shops import make_dataframe, row
from tests.support import assert_same_rows, data_dir, sql_rows
from tillscope import Shop
from tillscope.operators.identity import misspelled_billing_names
from tillscope.scaling.edit_distance import generate_candidate_pairs, find_similar_pairs


def distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def brute_force_near_pairs(texts, max_distance):
    sorted_texts = sorted(set(texts), key=lambda text: (len(text), text))
    candidates = (
        (b, a)
        for a, b in combinations(sorted_texts, 2)
        if len(b) - len(a) <= max_distance >= len(set(b) - set(a))
    )
    return [
        (*pair, edits)
        for pair in candidates
        if (edits := distance(*pair)) <= max_distance
    ]


@pytest.mark.parametrize(
    "limit, intact, tile_texts", [(2, 4, 500), (1, 1, 3), (3, 2, 7)]
)
def test_candidate_filter_has_no_false_negatives(spark, limit, intact, tile_texts):
    rng = random.Random(limit)
    texts = [
        "".join(chars) for length in range(6) for chars in product("a😀", repeat=length)
    ]
    for length in (6, 7, 9, 13, 20, 61):
        variants = ["".join(rng.choices("abé😀 ", k=length))]
        for _ in range(25):
            text, position = rng.choice(variants), rng.randrange(length)
            variants.append(
                text[:position]
                + rng.choice(["", *"abé😀"])
                + text[position + rng.randrange(2) :]
            )
        texts += variants
    df = spark.createDataFrame(
        [(text,) for text in [*texts, None]], "`the.name` string"
    )
    assert_same_rows(
        find_similar_pairs(df, "the.name", limit, intact, tile_texts),
        brute_force_near_pairs(texts, limit),
    )


def test_nearest_name_is_ranked_by_distance_then_frequency_then_name(spark):
    long_name = "x" * 5000
    orders_by_name = {
        "Ann Lee": "12",
        " ANN\t lee": "23",
        "Ann Lea": "4",
        "Ann Leb": "5",
        "Nan Lee": [None],
    }
    orders_by_name |= {
        " ": "6",
        None: "7",
        "Bo": "8",
        long_name: "9",
        long_name + "yz": "9",
    }
    export = make_dataframe(
        spark,
        "order_export",
        [
            row(order_id, billing_name=name)
            for name in orders_by_name
            for order_id in orders_by_name[name]
        ],
    )
    assert_same_rows(
        misspelled_billing_names(export),
        [
            ("ann lee", 3, 3, "ann lea", 1),
            ("ann lea", 1, 2, "ann lee", 1),
            ("ann leb", 1, 2, "ann lee", 1),
            ("nan lee", 0, 1, "ann lee", 2),
            ("bo", 1, 0, None, None),
            (long_name, 1, 1, long_name + "yz", 2),
            (long_name + "yz", 1, 1, long_name, 2),
        ],
    )


def test_finds_all_similar_sample_names_with_few_candidate_pairs(spark):
    names = [
        name
        for (name,) in sql_rows(
            data_dir("sf0.01"), "SELECT DISTINCT billing_name FROM order_export"
        )
        if name
    ]
    export = Shop(spark, data_dir("sf0.01")).export
    assert_same_rows(
        find_similar_pairs(export, "billing_name", 2), brute_force_near_pairs(names, 2)
    )
    assert generate_candidate_pairs(export, "billing_name", 2).count() < 3 * len(names)
