"""Word shingling and MinHash signatures (Broder, 1997), with approximate and exact Jaccard similarity checks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillscope.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64,
)
from tillscope.llm.words import split_words

SKETCH_SCHEMA = "struct<n_shingles long, fingerprint binary, signature binary>"
SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BATCH_SIZE = 256
# Shingles found in at least one in this many of the compared sets use bitsets; rarer ones use an inverted index.
COMMON_ONE_IN = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter, non-empty document yields a single shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to be linked.
        hashes: Number of hash functions, i.e. the signature length.
        miss_chance: Maximum probability that a pair exactly at the threshold shares no band. The false negative rate
            is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 240
    miss_chance: float = 1e-5

    @property
    def band_size(self) -> int:
        """The largest number of hashes per band that satisfies `miss_chance`, which minimises false positives."""
        similarity = self.min_percent / 100
        sizes = range(1, self.hashes + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - similarity**n) ** (self.hashes // n) <= self.miss_chance
            ),
            default=1,
        )

    @property
    def min_agreement(self) -> int:
        """The number of matching hashes a candidate needs, for a false negative rate of at most `miss_chance / 1000`."""
        p, n = self.min_percent / 100, self.hashes
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > self.miss_chance / 1000
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Lowercases A-Z and splits on ASCII whitespace."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = padded[: len(padded) - padding]
        for offset in range(1, self.shingle_words):
            shingles = (
                shingles * SHINGLE_BASE
                + padded[offset : len(padded) - padding + offset]
            )
        shingles = splitmix64(shingles)
        starts = lengths_to_offsets(words.lengths + padding)
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        return [values[mark_run_starts(values)] for values in sorted_shingles]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set fingerprint and MinHash signature (one byte per hash function).

        The hash functions are drawn from the multiply-add-shift family, which is universal in its high-order bits.
        """
        seeds = splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        addends = (seeds >> 32).astype(np.uint32)
        sets = self.shingle_sets(texts)
        minima = np.full((len(sets), self.hashes), 2**32 - 1, np.uint32)
        buffer = np.empty((SHINGLE_BATCH_SIZE, self.hashes), np.uint32)
        for doc_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(
                    np.uint32
                )
                hashed = np.multiply(batch, multipliers, out=buffer[: len(batch)])
                hashed += addends
                np.minimum(doc_minima, hashed.min(axis=0), out=doc_minima)
        signatures = splitmix64(minima.astype(np.uint64)).astype(np.uint8)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(map(bytes, signatures), pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()


def signatures_of(column: pa.Array) -> list[np.ndarray]:
    """Decode a binary column of signatures into NumPy arrays."""
    return [np.frombuffer(signature, np.uint8) for signature in column.to_pylist()]


class SignatureFilter:
    """Prefilter candidate pairs by requiring their signatures to match in at least `min_agreement` positions."""

    def __init__(self, signatures: Sequence[np.ndarray], min_agreement: int):
        self._signatures = np.array(signatures)
        self._min_agreement = min_agreement

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        matches = self._signatures[candidates] == self._signatures[row]
        return (
            np.bitwise_count(np.packbits(matches, axis=1)).sum(axis=1)
            >= self._min_agreement
        )


class JaccardVerifier:
    """Verify that candidate pairs of shingle sets have an exact Jaccard similarity of at least `min_percent`."""

    def __init__(self, sets: Sequence[np.ndarray], min_percent: int):
        self._sets, self._min_percent = sets, min_percent
        self._sizes = np.fromiter(map(len, sets), np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        shingles = shingles[order]
        self._holders = parent_indices(self._sizes)[order]
        starts = np.flatnonzero(mark_run_starts(shingles))
        counts = np.diff(starts, append=len(shingles))

        is_common = counts >= max(2, len(sets) / COMMON_ONE_IN)
        membership = np.zeros((len(sets), -(-is_common.sum() // 64) * 64), bool)
        membership[
            self._holders[concat_ranges(starts[is_common], counts[is_common])],
            parent_indices(counts[is_common]),
        ] = True
        self._bits = np.packbits(membership, axis=1).view(np.uint64)
        is_rare = ~is_common & (counts > 1)
        self._rare = shingles[starts[is_rare]]
        self._rare_starts = starts[is_rare]
        self._rare_counts = counts[is_rare]

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        n_shared = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        if len(self._rare):
            indices = np.searchsorted(self._rare, self._sets[row]) % len(self._rare)
            indices = indices[self._rare[indices] == self._sets[row]]
            postings = self._holders[
                concat_ranges(self._rare_starts[indices], self._rare_counts[indices])
            ]
            n_shared += np.bincount(postings, minlength=len(self._sets))[candidates]
        return 100 * n_shared >= self._min_percent * (
            self._sizes[row] + self._sizes[candidates] - n_shared
        )
