import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir, get_query_plan
from tillscope.llm import lexical_search, queries
from tillscope.llm.lexical_search import Bm25, CorpusStatistics, rank_documents
from tillscope.llm.term_automaton import GuardedTexts, TermAutomaton

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXT_FRAGMENTS = [*"aAb1 _-\n\x00éÉà \u0085日😀", "a" * 254, "ab"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
)


def count_terms(text):
    return Counter(TERM_PATTERN.findall((text or "").encode().lower().decode()))


def brute_force_bm25(docs, items, k):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(count_terms(text))

    def score(terms, query_terms):
        length_norm = 50 + 50 * terms.total() * n_docs // total_terms
        weights = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            weight * (10**9 * terms[term] // (1000 * terms[term] + 20 * length_norm))
            for term, weight in weights.items()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score(terms, query_terms), doc_id)
            for doc_id, terms in doc_terms
            if doc_id is not None
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        )


def table(spark, rows, id_column="doc_id"):
    docs = documents(spark, [text for _, text in rows], [row_id for row_id, _ in rows])
    return with_extra_columns(
        docs.withColumnRenamed("doc_id", id_column),
        "score",
        "rank",
        "part",
        "item",
        "pool",
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_automaton_counts_whole_terms_only(items, texts):
    automaton = TermAutomaton.of(pa.array(items, pa.string()), np.arange(len(items)))
    guarded_texts = GuardedTexts.of(pa.array(texts, pa.string()))
    assert guarded_texts.n_terms.tolist() == [
        count_terms(text).total() for text in texts
    ]
    actual = [
        (text_index, item_index, count)
        for text_index, term, count in zip(*automaton.count(guarded_texts))
        for item_index in automaton.askers_of(np.array([term]))
    ]
    expected = [
        (text_index, item_index, count)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        for term, count in count_terms(text).items()
        if term in count_terms(item)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("automaton_bytes", [lexical_search.AUTOMATON_BYTES, 600])
def test_ranking_matches_brute_force_with_edge_cases_ties_and_duplicates(
    spark, monkeypatch, automaton_bytes
):
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 300)
    long_term = "語" * 400_000
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed % 70, 40) for seed in range(200)),
                generate_text(1, 60_000),
                long_term,
            ],
            -9,
        )
    )
    docs += [docs[20], (None, generate_text(3, 40)), (500, long_term + "x")]
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 12).upper() for seed in range(8)),
                "unheard-of",
                long_term,
            ]
        )
    )
    items += [items[9], (10, "X two"), (None, "spaces")]
    actual = rank_documents(
        table(spark, docs[::-1]),
        table(spark, items, "item_id"),
        4,
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(actual, brute_force_bm25(docs, items, 4))


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs = [(doc_id, "the") for doc_id in range(600)] + [(600, "the end")]
    actual = rank_documents(
        table(spark, docs), table(spark, [(0, "the"), (1, "The end.")], "item_id"), 5
    )
    assert [(row.item_id, row.doc_id) for row in actual.collect()] == [(1, 600)]


def test_empty_tables_and_tables_without_terms(spark):
    for docs, items in [
        ([], [(0, "a")]),
        ([(0, "a")], []),
        ([(0, "...")], [(0, "a")]),
        ([(0, "a")], [(0, None)]),
    ]:
        actual = rank_documents(table(spark, docs), table(spark, items, "item_id"), 5)
        assert actual.collect() == [] and actual.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


def test_length_normalisation_does_not_overflow_on_large_corpus():
    corpus_stats = CorpusStatistics(10**11, 10**14, np.array([]))
    assert Bm25().dampings(np.array([10**8]), corpus_stats).tolist() == [
        20 * (50 + 5 * 10**6)
    ]


def test_sample_ranking_matches_reference_sql_without_join_or_explode(spark):
    actual = queries.benchmark_matches(spark, data_dir("sf0.01"))
    assert not re.search("Join|Generate", get_query_plan(actual))
    assert_same_rows(
        actual,
        run_reference_sql(
            "benchmark_matches", "documents benchmark", data_dir("sf0.01")
        ),
    )
