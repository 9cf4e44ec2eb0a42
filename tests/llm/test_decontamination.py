import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_sample_rows,
    with_extra_columns,
)
from tests.support import data_dir
from tillscope.llm import decontamination, latent, queries
from tillscope.llm.decontamination import (
    LeakRules,
    weighted_lcs,
    drop_contaminated,
    with_leaks,
)
from tillscope.llm.latent import (
    LatentIndex,
    Passages,
    exact_cosines,
    compute_corpus_idf,
    randomised_svd,
    hashes_to_terms,
)

BENCHMARK_ITEMS = [generate_text(1000 + i, 16 + i % 50) for i in range(150)]


def make_benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def make_contaminated_text(seed, passage):
    return f"{generate_text(seed, 40 + seed % 37)} {passage} {generate_text(-seed - 5000, 60)}"


def find_leaked_items(docs, benchmark, rules=LeakRules()):
    rows = with_leaks(docs, benchmark, rules=rules).collect()
    return {row.doc_id: [leak.item_id for leak in row.leaks] for row in rows}


def build_unit_tfidf_vectors(passages, idf, vocabulary):
    """Return the passages' L2-normalised TF-IDF vectors as a dense matrix, keeping only the `vocabulary` columns."""
    term_counts = [Counter(terms) for terms in passages.sorted_terms().tolist()]
    norms = [
        np.linalg.norm([count * idf[term] for term, count in counts.items()])
        for counts in term_counts
    ]
    return (
        np.array(
            [[counts[term] for term in vocabulary.tolist()] for counts in term_counts]
        )
        * idf[vocabulary]
        / np.c_[norms]
    )


@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=6),
    st.lists(st.integers(1, 5), max_size=8),
)
def test_weighted_lcs_matches_brute_force(words, region):
    def is_subsequence(candidate):
        remaining = iter(region)
        return all(word in remaining for word in candidate)

    max_weight = max(
        sum(candidate)
        for size in range(len(words) + 1)
        for candidate in combinations(words, size)
        if is_subsequence(candidate)
    )
    coverage, _ = weighted_lcs(
        np.array(words), np.array(words, float), np.array(region)
    )
    assert coverage == pytest.approx(max_weight / sum(words))


def test_latent_space_approximates_exact_svd_with_high_recall(spark):
    texts = [
        make_contaminated_text(
            seed, replace_random_words(item, seed, len(item.split()) // 5)
        )
        for seed, item in enumerate(BENCHMARK_ITEMS)
    ]
    idf = compute_corpus_idf(documents(spark, texts))
    probes = Passages.of(pa.array(BENCHMARK_ITEMS))
    passages = Passages.of(pa.array(texts))
    vocabulary = np.union1d([0], probes.strides)
    vectors = randomised_svd(
        documents(spark, BENCHMARK_ITEMS).withColumn("weight", lit(1.0)),
        idf,
        vocabulary,
        rank=96,
    )

    matrix = build_unit_tfidf_vectors(probes, idf, vocabulary)
    assert (
        np.square(matrix @ vectors).sum()
        > 0.8 * np.square(np.linalg.svd(matrix, compute_uv=False)[:96]).sum()
    )
    expected = set(
        zip(
            *np.nonzero(
                build_unit_tfidf_vectors(passages, idf, vocabulary) @ matrix.T >= 0.35
            )
        )
    )
    hits = LatentIndex(probes, idf, vocabulary, vectors).search(passages, 0.3)
    assert (
        len(expected & set(zip(hits.passages, hits.probes)))
        >= 0.95 * len(expected)
        > 200
    )
    assert len(hits.passages) < 0.01 * len(passages.firsts) * len(probes.firsts)


def test_randomised_svd_matches_dense_svd_across_chunks(spark):
    texts = [generate_text(1, 20_000), "", "ka", *BENCHMARK_ITEMS]
    docs = documents(spark, texts).withColumn("weight", 1 + col("doc_id") % 3 / 2)
    idf = compute_corpus_idf(docs)
    passages = Passages.of(pa.array(texts))
    vocabulary = np.union1d([0], Passages.of(pa.array(BENCHMARK_ITEMS[:1])).strides)
    matrix = (
        build_unit_tfidf_vectors(passages, idf, vocabulary)
        * np.c_[1 + passages.owners % 3 / 2]
    )
    exact_vectors = np.linalg.svd(matrix, full_matrices=False)[2][:8]
    assert np.abs(
        exact_vectors @ randomised_svd(docs, idf, vocabulary, rank=8, passes=2)
    ) == pytest.approx(np.eye(8), abs=1e-3)


def test_svd_is_fitted_on_all_documents(spark, monkeypatch):
    fitted_texts = []

    def svd_spy(texts_df, *args):
        fitted_texts.extend(row.text for row in texts_df.filter("weight > 0").collect())
        return randomised_svd(texts_df, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    texts = [generate_text(seed, 20) for seed in range(1000)]
    decontamination.find_leaks(
        documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS[:5])
    )
    assert sorted(map(str.strip, fitted_texts)) == sorted(texts + BENCHMARK_ITEMS[:5])


def test_exact_cosines_match_dense_dot_products():
    passages = Passages.of(pa.array([generate_text(1, 300)]))
    idf = np.append(0, np.linspace(1, 9, latent.NUM_TERM_BUCKETS - 1))
    vectors = build_unit_tfidf_vectors(passages, idf, np.union1d([0], passages.strides))
    terms = passages.sorted_terms()
    assert exact_cosines(terms[1:], terms[:-1], idf) == pytest.approx(
        (vectors[1:] * vectors[:-1]).sum(axis=1)
    )


@pytest.mark.parametrize(
    "max_rows", [latent.MAX_ROWS, 900], ids=["own rows", "shared rows"]
)
def test_latent_search_alone_has_high_recall_against_all_pairs_alignment(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(decontamination.QuoteIndex, "search", lambda *_: ())
    monkeypatch.setattr(latent, "MAX_ROWS", max_rows)
    texts = [
        make_contaminated_text(
            seed, replace_random_words(item, seed, len(item.split()) // (4 + seed % 4))
        )
        for seed, item in enumerate(BENCHMARK_ITEMS)
    ]
    idf = compute_corpus_idf(documents(spark, texts))
    rules = LeakRules(paraphrase_share=1.0, quote_words=1000)
    item_passages = Passages.of(pa.array(BENCHMARK_ITEMS))
    doc_passages = Passages.of(pa.array(texts))

    def contains_item(doc_id, item_id):
        words = item_passages.words_of(item_id)
        region = doc_passages.words_of(doc_id)
        weights = idf[hashes_to_terms(words)]
        is_candidate = weights @ np.isin(words, region) >= 0.69 * weights.sum()
        return (
            is_candidate and weighted_lcs(words, weights, region)[0] >= rules.copy_share
        )

    expected = {
        (doc_id, item_id)
        for doc_id in range(150)
        for item_id in range(150)
        if contains_item(doc_id, item_id)
    }
    leaks = find_leaked_items(
        documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS), rules
    )
    actual = {
        (doc_id, item_id) for doc_id, item_ids in leaks.items() for item_id in item_ids
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 100


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(rank=48, part_bytes=20_000)],
    ids=["whole", "in parts"],
)
def test_detects_copies_and_paraphrases_but_not_fragments(spark, rules):
    copies = [item.upper().replace(" ", ",\n") for item in BENCHMARK_ITEMS]
    paraphrases = [
        replace_random_words(item, 0, len(item.split()) // 6)
        for item in BENCHMARK_ITEMS
    ]
    fragments = [" ".join(item.split()[3:9]) for item in BENCHMARK_ITEMS]
    scrambled = [" ".join(sorted(item.split())) for item in BENCHMARK_ITEMS[20:50]]
    texts = [
        make_contaminated_text(seed, passage)
        for seed, passage in enumerate(copies + paraphrases + fragments + scrambled)
    ]
    leaks = find_leaked_items(
        documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS), rules
    )
    assert all(leaks[i] == [i] for i in range(150))
    assert sum(leaks[150 + i] == [i] for i in range(150)) >= 0.9 * 150
    assert not any(leaks[i] for i in range(300, len(texts)))


def test_detects_all_minimum_length_quotes_and_short_items(spark):
    long_items = [generate_text(2000 + i, 60) for i in range(96)]
    short_items = [generate_text(3000 + i, 5 + i % 2) for i in range(96)]
    quotes = [
        " ".join(item.split()[i % 48 :][:13]) for i, item in enumerate(long_items)
    ]
    texts = [
        make_contaminated_text(seed, passage)
        for seed, passage in enumerate(quotes + short_items)
    ]
    leaks = find_leaked_items(
        documents(spark, texts), make_benchmark(spark, long_items + short_items)
    )
    assert [i for i in range(len(texts)) if i not in leaks[i]] == []


def test_very_short_items_require_exact_match_unlikely_by_chance(spark):
    items = ["q1 q2 q3 q4", "q5 q6 q7", "q8 q9", "ka lo", "q0"]
    texts = [
        make_contaminated_text(seed, passage)
        for seed, passage in enumerate([*items, "q1 q2 ka q3 q4", "q9 q8"])
    ]
    docs = documents(spark, texts + [generate_text(seed, 200) for seed in range(40)])
    leaks = find_leaked_items(docs, make_benchmark(spark, items))
    assert {doc_id: item_ids for doc_id, item_ids in leaks.items() if item_ids} == {
        0: [0],
        1: [1],
        2: [2],
    }


def test_loose_paraphrase_is_flagged_only_with_its_answer(spark):
    question = [f"q{i}" for i in range(24)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    texts = [
        make_contaminated_text(1, f"{paraphrase} so forty two"),
        make_contaminated_text(2, f"{paraphrase} so nine"),
        make_contaminated_text(3, "forty two"),
    ]
    benchmark = make_benchmark(spark, [" ".join(question)]).withColumn(
        "answer", lit("Forty-two.")
    )
    docs = documents(spark, texts + [generate_text(seed, 200) for seed in range(40)])
    assert {
        doc_id
        for doc_id, item_ids in find_leaked_items(docs, benchmark).items()
        if item_ids
    } == {0}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_text = generate_text(1, 100_000)
    long_item = generate_text(2, 1500)
    clean = [*EDGE_CASE_TEXTS, "same", "same", long_text]
    contaminated = [
        f"{long_text} {BENCHMARK_ITEMS[0]}",
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
        make_contaminated_text(5, " ".join(long_item.split()[700:740])),
    ]
    contaminated.append("buy " * 41 + BENCHMARK_ITEMS[0] + " buy" * 40)
    docs = with_extra_columns(
        documents(spark, clean + contaminated, [None] * 16),
        "leaks",
        "text_key",
        "item_id",
        "weight",
    )
    benchmark = with_extra_columns(
        make_benchmark(
            spark,
            [
                *EDGE_CASE_TEXTS[:5],
                "same",
                *BENCHMARK_ITEMS[:2],
                BENCHMARK_ITEMS[1],
                long_item,
            ],
        ),
        "doc_id",
    )
    assert (
        drop_contaminated(docs, benchmark.union(benchmark)).collect()
        == docs.collect()[: len(clean)]
    )


def test_empty_tables(spark):
    assert (
        find_leaked_items(
            documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS[:1])
        )
        == {}
    )
    for empty_items in ([], [None, "?!"]):
        assert find_leaked_items(
            documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark(spark, empty_items)
        ) == {0: []}


def test_sample_leaks_match_substring_search(spark):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalise(row["text"]) for row in load_sample_rows("benchmark", "sf0.01")]
    texts = {
        row["doc_id"]: normalise(row["text"])
        for row in load_sample_rows("documents", "sf0.01")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected and any(
        expected.values()
    )
