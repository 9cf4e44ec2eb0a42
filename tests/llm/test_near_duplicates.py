import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir, get_query_plan
from tillscope.llm import queries, tiles
from tillscope.llm.minhash import MinHash, JaccardVerifier, signatures_of
from tillscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, shingle_size, min_percent):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= min_percent * len(left | right):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        generate_text(0, 600),
        *(
            replace_random_words(generate_text(0, 600), seed, seed)
            for seed in range(1, 120)
        ),
    ]
    base_sig, *edited_sigs = signatures_of(
        MinHash(3).sketch(pa.array(texts)).field("signature")
    )
    base_set, *edited_sets = (shingles(text, 3) for text in texts)
    errors = [
        np.mean(base_sig == sig)
        - len(base_set & edited_set) / len(base_set | edited_set)
        for sig, edited_set in zip(edited_sigs, edited_sets)
    ]
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_jaccard_verifier_is_exact_for_common_and_rare_shingles():
    rng = np.random.default_rng(0)
    shingle_sets = [
        {*rng.integers(0, 40, 30).tolist(), *rng.integers(0, 3000, 40).tolist()}
        for _ in range(200)
    ]
    verifier = JaccardVerifier(
        [np.array(sorted(shingle_set), np.uint64) for shingle_set in shingle_sets],
        min_percent=12,
    )
    for row in range(0, 200, 9):
        expected = [
            100 * len(shingle_sets[row] & other) >= 12 * len(shingle_sets[row] | other)
            for other in shingle_sets
        ]
        assert verifier(row, np.arange(200)).tolist() == expected


@pytest.mark.parametrize(
    "size, percent, block_bytes", [(3, 85, 20_000), (5, 80, tiles.BLOCK_BYTES)]
)
def test_groups_match_brute_force_for_chains_clusters_and_near_threshold_pairs(
    spark, size, percent, block_bytes
):
    chain = [generate_text(1, 150)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 3))
    near_threshold = [
        replace_random_words(generate_text(2, 120), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    shared_passage = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, 5 + seed)}"
        for seed in range(30)
    ]
    unique_words = [f"w{i}" for i in range(19 + size)]
    boundary_cases = [
        " ".join(unique_words),
        " ".join(unique_words[: (percent - 100) // 5]),
        " ".join(unique_words[5:]),
    ]
    short_texts = [
        "Two words",
        "two\tWORDS ",
        "two",
        "words two",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *near_threshold,
        *shared_passage,
        *boundary_cases,
        *short_texts,
    ]
    texts += [chain[9]] * 100 + [
        generate_text(7, 30_000),
        replace_random_words(generate_text(7, 30_000), 0, 200),
    ]
    ids = np.random.default_rng(size).permutation(len(texts)).tolist()
    docs = with_extra_columns(
        documents(spark, texts, ids), "node", "group", "component_id", "bytes", "sketch"
    )
    actual = near_duplicate_groups(docs, MinHash(size, percent), block_bytes)
    assert_same_rows(
        actual, brute_force_duplicate_groups(dict(zip(ids, texts)), size, percent)
    )


def test_skewed_side_is_split_across_tiles_without_self_comparison(spark):
    members = spark.range(30_000).selectExpr(
        "0 AS `group`", "if(id < 5, id, -1) AS side", "id AS node", "9 AS bytes"
    )
    assignments = tiles.assign_tiles(members, tiles.BLOCK_BYTES)
    tile_sizes = [
        row["count"] for row in assignments.groupBy(tiles.TILE_KEYS).count().collect()
    ]
    assert (
        sum(tile_sizes) < 30_100
        and max(tile_sizes) < 1.2 * tiles.BLOCK_BYTES / tiles.BYTES_PER_MEMBER
    )


def test_compares_all_members_and_broadcasts_only_bitmap_filter(spark):
    members = spark.range(0, 60_000, 2, 2).selectExpr(
        "id div 200 AS `group`", "id AS side", "id AS node", "9 AS bytes"
    )
    payloads = spark.range(0, 60_000, 1, 2).selectExpr(
        "id AS node", "'same' AS payload"
    )
    match_all = tiles.Comparison(
        payloads,
        lambda texts: texts.to_pylist(),
        lambda _: lambda _, candidates: candidates >= 0,
    )
    links = tiles.find_cross_side_links(members, match_all)
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(links)
    )
    assert [re.sub(r"#\w+", "", columns) for columns in broadcast_inputs] == [
        "_word, _bits"
    ]
    assert links.count() == 300 * 99


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (None, text_a),
        (8, text_b),
        (1, None),
        (2, None),
    ]
    docs = with_extra_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "kept",
        "a.b",
    )
    deduplicated = drop_near_duplicates(docs.select("kept", "text", "doc_id", "`a.b`"))
    assert_same_rows(
        deduplicated,
        [("extra", text, doc_id, "extra") for doc_id, text in [rows[0], *rows[3:]]],
    )


def test_empty_table_has_no_duplicate_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_duplicate_groups_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    assert_same_rows(
        queries.duplicate_groups(spark, data_dir("sf0.001")),
        brute_force_duplicate_groups(texts, 3, 85),
    )
