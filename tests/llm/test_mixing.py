import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_rows,
    make_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir
from tillscope.llm import cube_method, queries
from tillscope.llm.mixing import WORD_PATTERN, apply_mix, cycled_weights, plan_mix


def make_corpus(spark, rows):
    ids, sources, texts = zip(*rows) if rows else ((), (), ())
    text_columns = {
        "source": pa.array(sources, pa.string()),
        "text": pa.array(texts, pa.string()),
    }
    return make_table(spark, doc_id=pa.array(ids, pa.int64()), **text_columns)


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, sum(source_sizes.values())
    while weights:
        allocations = {
            source: Fraction(budget * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_balanced(plan, rows):
    doc_sizes = [
        (doc_id, source, len(re.findall(WORD_PATTERN, text or "")))
        for doc_id, source, text in rows
    ]
    source_sizes = defaultdict(int)
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, source, size, source_sizes[source], float(targets[source]))
        for doc_id, source, size in doc_sizes
    ]
    assert_same_rows(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in plan
        ],
        expected,
    )
    for source, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == source], target / max(
            source_sizes[source], 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-3
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )


def draw(probs, sizes, seed):
    probs = np.array(probs)
    sizes = np.array(sizes, float)
    rng = np.random.default_rng(seed)
    cube_method.run_flight_in_triples(probs, sizes, rng, until=8)
    cube_method.run_flight_largest_first(probs, sizes, rng)
    return probs


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.floats(0.001, 0.999), st.sampled_from([0, 1, 1, 7, 300, 10**6])),
        max_size=40,
    )
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_undecided_units(units):
    probs, sizes = np.array(units).reshape(-1, 2).T
    updated_probs = draw(probs, sizes, seed=0)
    assert (
        len(cube_method.find_undecided_units(updated_probs)) <= 2
        and ((updated_probs >= 0) & (updated_probs <= 1)).all()
    )
    assert updated_probs.sum() == pytest.approx(probs.sum(), abs=1e-5)
    assert updated_probs @ sizes == pytest.approx(probs @ sizes, abs=0.1)


def test_flight_phase_preserves_inclusion_probabilities():
    probs = np.linspace(0.1, 0.9, 14)
    sizes = [1, 2, 3, 5, 8, 13, 21, 400, 3, 3, 0, 90, 7, 7]
    assert np.mean(
        [draw(probs, sizes, seed) for seed in range(2000)], axis=0
    ) == pytest.approx(probs, abs=0.04)


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 3 else f"s{n % 4}", "w " * int(rng.lognormvariate(3, 1)))
        for n in range(1500)
    ]
    rows += [(None, "hot", "the same row")] * 300
    docs = make_corpus(spark, rows)
    weights = cycled_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights, block_rows=40).collect()
    assert_balanced(plan, rows)
    assert_same_rows(
        plan_mix(make_corpus(spark, rows[::-1]).repartition(5), weights, block_rows=40),
        plan,
    )


def test_plans_and_applies_mix_with_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *(generate_text(seed, 900) for seed in range(30)),
    ]
    rows = [
        (n if n % 5 else None, [None, "", "é", "Z"][n % 4], text)
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        (100, "😀", "tiny"),
        (101, "￿", "small one"),
        (102, "wordless", None),
    ]
    docs = with_extra_columns(
        make_corpus(spark, rows),
        "size",
        "copies",
        "row_key",
        "weight",
        "chance",
        "source_key",
    )
    plan = plan_mix(docs, cycled_weights(docs, (5, 2, 1)))
    plan_rows = plan.collect()
    mix = apply_mix(docs, plan)
    assert_balanced(plan_rows, rows)
    copy_counts = Counter(
        (row.doc_id, len(re.findall(WORD_PATTERN, row.text or "")))
        for row in mix.collect()
    )
    assert copy_counts == Counter(
        (row.doc_id, row.size) for row in plan_rows for _ in range(row.copies)
    )
    assert mix.columns == docs.columns


def test_skips_sources_without_positive_weight_and_handles_empty_table(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("b", None), ("c", -1.0)],
        "source string, weight double",
    )
    plan = plan_mix(
        make_corpus(
            spark, [(n, source, "two words") for n, source in enumerate("abcd")]
        ),
        weights,
    )
    assert_same_rows(
        plan.select("source", "copies"), [("a", 3), ("b", 0), ("c", 0), ("d", 0)]
    )
    assert (
        plan_mix(
            make_corpus(spark, []), cycled_weights(make_corpus(spark, []), [1])
        ).collect()
        == []
    )


def test_sample_sources_meet_targets_within_tolerance(spark):
    plan = queries.source_mix(spark, data_dir("sf0.1")).collect()
    assert_balanced(
        plan,
        [
            (row["doc_id"], row["source"], row["text"])
            for row in load_sample_rows("documents", "sf0.1")
        ],
    )
    for source, target in {(row.source, row.target) for row in plan}:
        assert sum(row.taken for row in plan if row.source == source) == pytest.approx(
            target, rel=0.01
        )
