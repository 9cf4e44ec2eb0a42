"""Latent semantic retrieval: cosine search over TF-IDF passages reduced by randomised SVD (Halko et al., 2011).

Passages are 32-word sliding windows that start every 16 words. The segment between two starts is called a stride.
Terms are deduplicated within each stride so that a repeated word cannot dominate the passage vector.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    mark_run_starts,
)
from tillscope.llm.cells import CosineCellIndex
from tillscope.llm.tasks import slice_batches, sum_batches
from tillscope.llm.words import extract_normalised_words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Words are hashed to term ids. Term 0 has zero weight; it replaces duplicates and pads the last passage of a text.
NUM_TERM_BUCKETS = 2**20
# In larger vocabularies, terms share rows of the projection matrix to keep it within 64 MB.
MAX_ROWS = 2**15
OVERSAMPLING = 10
PASSAGES_AT_ONCE = 256
PAIR_BATCH_SIZE = 1024
STRIDE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Passages:
    """Overlapping passages that cover every word in a batch of texts.

    Attributes:
        words: All word hashes; text `i` spans `offsets[i]` to `offsets[i + 1]`.
        strides: Term ids in rows of length `STRIDE`. A passage is two consecutive rows, starting at its `firsts` index.
        owners: The index of each passage's source text.
        starts: The word offset of each passage within its source text.
    """

    words: np.ndarray
    offsets: np.ndarray
    strides: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split texts into passages. A text with no words produces no passages."""
        words = extract_normalised_words(texts)
        hashes = words.hashes()
        passage_counts = np.maximum((words.lengths - 1) // STRIDE, words.lengths > 0)
        stride_offsets = lengths_to_offsets(passage_counts + (passage_counts > 0))
        terms = np.zeros(stride_offsets[-1] * STRIDE, np.int32)
        terms[concat_ranges(stride_offsets[:-1] * STRIDE, words.lengths)] = (
            hashes_to_terms(hashes)
        )
        strides = np.sort(terms.reshape(-1, STRIDE), axis=1)
        locations = (
            concat_ranges(stride_offsets[:-1], passage_counts),
            parent_indices(passage_counts),
            concat_ranges(0, passage_counts) * STRIDE,
        )
        return cls(
            hashes, words.offsets, strides * mark_run_starts(strides), *locations
        )

    def words_of(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.words[self.offsets[text] : self.offsets[text + 1]]

    def sorted_terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of sorted term ids per selected passage (all passages by default)."""
        return np.sort(
            np.hstack(
                [
                    self.strides[self.firsts[selection]],
                    self.strides[self.firsts[selection] + 1],
                ]
            ),
            axis=1,
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        return np.sqrt(_squared_norms(self.sorted_terms(), idf))


def exact_cosines(left: np.ndarray, right: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute the row-wise TF-IDF cosine similarity between two `sorted_terms` matrices."""
    left_sq_norms = _squared_norms(left, idf)
    right_sq_norms = _squared_norms(right, idf)
    dot_products = (
        _squared_norms(np.sort(np.hstack([left, right]), axis=1), idf)
        - left_sq_norms
        - right_sq_norms
    ) / 2
    return dot_products / np.sqrt(left_sq_norms * right_sq_norms)


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute each sorted row's squared TF-IDF norm, squaring term counts by summing 1, 3, 5, ... over occurrences."""
    odd_numbers = (2 * positions_in_runs(mark_run_starts(terms)) + 1).astype(np.float32)
    return np.einsum("ij,ij->i", np.square(idf[terms]), odd_numbers)


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to non-zero term ids."""
    return np.maximum(word_hashes & (NUM_TERM_BUCKETS - 1), 1).astype(np.int32)


def compute_passage_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Count the passages in the `text` column that contain each term. Index 0 holds the total passage count."""

    def accumulate_frequencies(frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in slice_batches([batch], "text"):
            terms = Passages.of(sub_batch["text"]).sorted_terms()
            np.add.at(frequencies, terms[mark_run_starts(terms) & (terms > 0)], 1.0)
            frequencies[0] += len(terms)

    return sum_batches(
        texts_df.select("text"), accumulate_frequencies, (NUM_TERM_BUCKETS,)
    )


def idf_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert `compute_passage_frequencies` output to IDF weights, which are positive except for term 0."""
    return np.append(0, np.log((counts[0] + 2) / (counts[1:] + 1))).astype(np.float32)


def compute_corpus_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute each term's IDF over all passages in the `text` column."""
    return idf_from_counts(compute_passage_frequencies(texts_df))


def _rows_of_terms(
    vocabulary: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term-to-row mapping (0 for out-of-vocabulary terms) and each row's IDF weight.

    `vocabulary` must be sorted and start with term 0. Above `MAX_ROWS`, the rarest terms share rows by similar weight.
    """
    term_to_row = np.zeros(NUM_TERM_BUCKETS, np.int32)
    row_indices = np.arange(len(vocabulary))
    if len(vocabulary) > MAX_ROWS:
        vocabulary = vocabulary[np.argsort(idf[vocabulary], kind="stable")]
        n_dedicated = MAX_ROWS // 2
        row_indices[n_dedicated:] = n_dedicated + (
            row_indices[n_dedicated:] - n_dedicated
        ) * n_dedicated // (len(row_indices) - n_dedicated)
    term_to_row[vocabulary] = row_indices
    return term_to_row, idf[vocabulary[mark_run_starts(row_indices)]]


def _scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, vectors: np.ndarray, sources: np.ndarray
) -> None:
    """Add each `vectors[source]` to `totals[target]`. `targets` must be sorted; equal-length runs are batched."""
    run_starts = np.flatnonzero(mark_run_starts(targets))
    run_lengths = np.diff(run_starts, append=len(targets))
    for length in np.unique(run_lengths).tolist():
        starts = run_starts[run_lengths == length]
        totals[targets[starts]] += vectors.take(
            sources[starts + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)


def _add_gram_product(
    product: np.ndarray, strides: np.ndarray, scales: np.ndarray, basis: np.ndarray
) -> None:
    """Add `C.T @ diag(scales) @ C @ basis` to `product`, where C holds the term counts of adjacent stride pairs."""
    stride_indices, columns = np.nonzero(strides)
    rows = strides[stride_indices, columns]
    stride_vectors = np.zeros((len(strides), basis.shape[1]), np.float32)
    _scatter_add_rows(stride_vectors, stride_indices, basis, rows)
    passage_vectors = (stride_vectors[:-1] + stride_vectors[1:]) * scales[:, None]
    stride_vectors[:-1], stride_vectors[-1] = passage_vectors, 0
    stride_vectors[1:] += passage_vectors
    order = np.argsort(rows)
    _scatter_add_rows(product, rows[order], stride_vectors, stride_indices[order])


def randomised_svd(
    texts_df: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Compute the leading right singular vectors of the passage matrix A, with a row for each term of `vocabulary`.

    Each row of A is a `text` passage's unit TF-IDF vector scaled by the text's `weight`. A is never materialised.
    In each pass, every task multiplies a thin basis by `A.T @ A` for its own passages. The final product spans the
    singular vectors, and its Nyström approximation of `A.T @ A` orders them without an extra pass.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weights = _rows_of_terms(vocabulary, idf)[1][:, None]
        weighted_basis = (basis * weights).astype(np.float32)

        def accumulate_product(product: np.ndarray, batch: pa.RecordBatch) -> None:
            term_to_row = _rows_of_terms(vocabulary, idf)[0]
            for sub_batch in slice_batches([batch], "text"):
                passages = Passages.of(sub_batch["text"])
                partial_product = np.zeros_like(weighted_basis)
                strides = term_to_row[passages.strides]
                scales = np.zeros(len(passages.strides), np.float32)
                scales[passages.firsts] = np.square(
                    sub_batch["weight"].to_numpy()[passages.owners]
                    / passages.norms(idf)
                )
                for start in range(0, len(strides) - 1, STRIDE_BATCH_SIZE):
                    chunk = slice(start, start + STRIDE_BATCH_SIZE + 1)
                    _add_gram_product(
                        partial_product,
                        strides[chunk],
                        scales[chunk][:-1],
                        weighted_basis,
                    )
                product += partial_product

        return (
            sum_batches(
                texts_df.select("text", "weight"), accumulate_product, basis.shape
            )
            * weights
        )

    n_rows = min(len(vocabulary), MAX_ROWS)
    basis = np.random.default_rng(0).standard_normal(
        (n_rows, min(rank + OVERSAMPLING, n_rows))
    )
    for _ in range(passes):
        product = multiply_by_gram(basis)
        core = basis.T @ product
        basis, r_factor = np.linalg.qr(product)
    core_pinv = np.linalg.pinv(
        (core + core.T) / 2, np.finfo(np.float32).resolution, hermitian=True
    )
    return (
        basis
        @ np.linalg.svd(r_factor @ core_pinv @ r_factor.T, hermitian=True)[0][:, :rank]
    )


class Hits(NamedTuple):
    """Matching (passage, probe) index pairs and their cosine similarities."""

    passages: np.ndarray
    probes: np.ndarray
    cosines: np.ndarray


class LatentIndex:
    """An index of probe passages in a latent space, into which other passages are projected for comparison."""

    def __init__(
        self,
        probes: Passages,
        idf: np.ndarray,
        vocabulary: np.ndarray,
        singular_vectors: np.ndarray,
    ):
        self._idf = idf
        self._probe_terms = probes.sorted_terms()
        self._rows_of_terms, weights = _rows_of_terms(vocabulary, idf)
        self._term_vectors = (singular_vectors * weights[:, None]).astype(np.float32)
        self._cells = CosineCellIndex(self._probe_terms, idf)
        self._probes = self._fold_in(self._probe_terms)
        # SVD truncation shrinks a probe's norm. Rescale so that an exact duplicate has a cosine of 1 at any rank.
        self._probes /= np.maximum(
            np.einsum("ij,ij->i", self._probes, self._probes), 1e-6
        )[:, None]

    def _fold_in(self, terms: np.ndarray) -> np.ndarray:
        """Project the unit TF-IDF vector of each `sorted_terms` row into the latent space."""
        rows = self._rows_of_terms[terms]
        embeddings = np.zeros((len(rows), self._term_vectors.shape[1]), np.float32)
        for start in range(0, len(rows), PASSAGES_AT_ONCE):
            chunk = embeddings[start : start + PASSAGES_AT_ONCE]
            for column in rows[start : start + PASSAGES_AT_ONCE].T:
                chunk += self._term_vectors.take(column, axis=0)
        embeddings /= np.sqrt(_squared_norms(terms, self._idf))[:, None]
        return embeddings

    def cosines(
        self, terms: np.ndarray, rows: np.ndarray, probe_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the latent cosine similarity between each selected `sorted_terms` row and its paired probe."""
        unique_rows, inverse_indices = np.unique(rows, return_inverse=True)
        return np.einsum(
            "ij,ij->i",
            self._fold_in(terms[unique_rows])[inverse_indices],
            self._probes[probe_indices],
        )

    def search(
        self, passages: Passages, min_cosine: float, min_exact_cosine: float = -1.0
    ) -> Hits:
        """Find (passage, probe) pairs whose latent cosine similarity is at least `min_cosine`.

        Candidate pairs come from `CosineCellIndex`. False positives increase with the number of probes in the latent
        space, so each match must also have an exact TF-IDF cosine of at least `min_exact_cosine`.
        """
        terms = passages.sorted_terms()
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for candidates in self._cells.neighbours(terms):
            for start in range(0, len(candidates[0]), PAIR_BATCH_SIZE):
                rows, probe_indices = (
                    indices[start : start + PAIR_BATCH_SIZE] for indices in candidates
                )
                cosines = self.cosines(terms, rows, probe_indices)
                matches = np.flatnonzero(cosines >= min_cosine)
                exact_scores = exact_cosines(
                    terms[rows[matches]],
                    self._probe_terms[probe_indices[matches]],
                    self._idf,
                )
                matches = matches[exact_scores >= min_exact_cosine]
                hits.append((rows[matches], probe_indices[matches], cosines[matches]))
        return Hits(*map(np.concatenate, zip(*hits)))
