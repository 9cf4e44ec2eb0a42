import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import replace_random_words, generate_text
from tillscope.llm import cells
from tillscope.llm.arrays import mark_run_starts
from tillscope.llm.cells import NUM_TOP_TERMS, CosineCellIndex
from tillscope.llm.latent import (
    NUM_TERM_BUCKETS,
    Passages,
    exact_cosines,
    idf_from_counts,
)


def extract_sorted_terms(texts):
    return Passages.of(pa.array(texts, pa.string())).sorted_terms()


def compute_idf_from_terms(terms):
    counts = np.bincount(terms[mark_run_starts(terms)], minlength=NUM_TERM_BUCKETS)
    counts[0] = len(terms)
    return idf_from_counts(counts)


def find_candidate_pairs(passages, probes, idf):
    return [
        pair
        for batch in CosineCellIndex(probes, idf).neighbours(passages)
        for pair in zip(*map(list, batch))
    ]


@pytest.mark.parametrize("at_once", [7, 100_000])
def test_neighbours_are_pairs_sharing_at_least_two_top_terms(monkeypatch, at_once):
    monkeypatch.setattr(cells, "PASSAGES_AT_ONCE", at_once)
    monkeypatch.setattr(cells, "ENTRIES_AT_ONCE", at_once)
    items = [generate_text(seed, 1 + seed) for seed in range(60)] + [
        "",
        "same " * 40,
        "two words",
        "two words",
    ]
    passages = extract_sorted_terms(
        [
            f"{generate_text(500 + seed, seed % 20)} {item}"
            for seed, item in enumerate(items)
        ]
    )
    probes = extract_sorted_terms(items)
    idf = compute_idf_from_terms(passages)

    def get_top_terms(rows):
        return [
            set(
                sorted(set(row) - {0}, key=lambda term: (idf[term], term))[
                    -NUM_TOP_TERMS:
                ]
            )
            for row in rows.tolist()
        ]

    passage_terms = get_top_terms(passages)
    probe_terms = get_top_terms(probes)
    expected = [
        (row, probe)
        for row, left in enumerate(passage_terms)
        for probe, right in enumerate(probe_terms)
        if len(left & right) > 1
    ]
    assert (
        find_candidate_pairs(passages, probes, idf) == expected and len(expected) > 100
    )


def test_cell_index_has_high_recall_against_brute_force():
    items = [generate_text(1000 + seed, 16 + seed % 50) for seed in range(100)]
    edited_items = [
        replace_random_words(item, seed, len(item.split()) // 3)
        for seed, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(seed, 40 + seed % 37)} {item} {generate_text(seed + 300, 40)}"
        for seed, item in enumerate(edited_items)
    ]
    passages = extract_sorted_terms(texts)
    probes = extract_sorted_terms(items)
    idf = compute_idf_from_terms(passages)
    cosines = np.array(
        [
            exact_cosines(np.broadcast_to(row, probes.shape), probes, idf)
            for row in passages
        ]
    )
    expected = set(zip(*np.nonzero(cosines >= 0.3)))
    candidates = set(find_candidate_pairs(passages, probes, idf))
    assert len(expected & candidates) >= 0.99 * len(expected) > 200
    assert len(candidates) < 0.05 * cosines.size


def test_large_cell_returns_all_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(cells, "ENTRIES_AT_ONCE", 1000)
    terms = extract_sorted_terms(["two words"] * 300)
    batch_sizes = [
        len(rows)
        for rows, _ in CosineCellIndex(terms, compute_idf_from_terms(terms)).neighbours(
            terms
        )
    ]
    assert sum(batch_sizes) == 300 * 300 and max(batch_sizes) <= 1000 + 300


def test_no_candidates_when_either_side_is_empty():
    terms = extract_sorted_terms([generate_text(1, 50)])
    empty = extract_sorted_terms([])
    assert (
        find_candidate_pairs(terms, empty, compute_idf_from_terms(terms))
        == find_candidate_pairs(empty, terms, compute_idf_from_terms(terms))
        == []
    )
