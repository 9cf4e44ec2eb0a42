"""Candidate pair search within a tile, a group of sets that all share one item.

All sets use the same item order, and only the suffix after the shared item is compared. A pair's similarity is
therefore exact in the tile of its first shared item, and underestimated in any other.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ENTRIES_AT_ONCE = 128 * 1024
# Expanding a set into this many sub-buckets costs about as much as comparing it with `SearchConfig.crowd` candidates.
BUCKETS_PER_CANDIDATE_LIMIT = 4


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _batch_by_cost(cumulative_costs: np.ndarray) -> list[np.ndarray]:
    """Split the indices of `cumulative_costs` into batches that each cost about `ENTRIES_AT_ONCE`."""
    return np.split(
        np.arange(len(cumulative_costs)),
        np.flatnonzero(np.diff(cumulative_costs // ENTRIES_AT_ONCE)) + 1,
    )


class SearchConfig(NamedTuple):
    """Search thresholds: matches need `min_similarity` and `min_shared` items; `crowd` limits candidates per set."""

    min_similarity: float
    min_shared: int
    crowd: int


class Tile:
    """Sets indexed by table row, each with its `size`, item suffix (`rest`) and whether it needs a match (`is_open`)."""

    def __init__(self, table: pa.Table, config: SearchConfig):
        suffixes = table["rest"].combine_chunks()
        items = suffixes.flatten().dictionary_encode()
        self._search = config
        self._items = items.indices.to_numpy()
        self._n_items = len(items.dictionary)
        self._sizes = table["size"].to_numpy().astype(np.int64)
        self.is_open = table["is_open"].to_numpy()
        self._lengths = suffixes.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate row pairs. Every similar pair appears at least once, in either order."""
        rows = np.arange(len(self._sizes))
        return self._pairs_in(rows, np.zeros_like(rows), np.zeros_like(rows), depth=1)

    def _pairs_in(
        self, rows: np.ndarray, offsets: np.ndarray, buckets: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs from buckets of sets sharing `depth` items. `offsets` counts consumed suffix items.

        Each set probes for candidates up to its own size. If there are too many, recurse on another shared item.
        """
        min_similarity, min_shared, candidate_limit = self._search
        keys = buckets * (self._sizes.max() + 1) + self._sizes[rows]
        order = np.argsort(keys)
        rows = rows[order]
        offsets = offsets[order]
        buckets = buckets[order]
        keys = keys[order]
        sizes = self._sizes[rows]
        max_overlap = depth + self._lengths[rows] - offsets
        min_size = np.ceil(sizes * min_similarity - 1e-9).astype(np.int64)
        max_size = np.minimum(
            max_overlap / min_similarity + max_overlap - sizes + 1e-9, sizes
        ).astype(np.int64)
        indexed = np.flatnonzero(max_size == sizes)
        starts = np.searchsorted(keys[indexed], keys - sizes + min_size)
        counts = np.maximum(
            np.searchsorted(keys[indexed], keys - sizes + max_size, "right") - starts, 0
        )
        fanout = np.minimum(max_overlap - min_size + 1, max_overlap - depth)
        needs_split = (
            counts
            > candidate_limit * np.maximum(fanout / BUCKETS_PER_CANDIDATE_LIMIT, 1)
        ) & (depth < min_shared)

        probes = np.flatnonzero(~needs_split & (counts > (max_size == sizes)))
        for batch in (
            probes[indices] for indices in _batch_by_cost(np.cumsum(counts[probes]))
        ):
            left = np.repeat(rows[batch], counts[batch])
            right = rows[indexed[_concat_ranges(starts[batch], counts[batch])]]
            yield left[left != right], right[left != right]
        if not needs_split.any():
            return

        start_counts, end_counts = (
            np.bincount(bound[needs_split], minlength=len(indexed) + 1)
            for bound in (starts, starts + counts)
        )
        needs_split[indexed[np.cumsum(start_counts - end_counts)[:-1] > 0]] = True
        rows = rows[needs_split]
        offsets = offsets[needs_split]
        buckets = buckets[needs_split]
        fanout = fanout[needs_split]
        buckets = np.searchsorted(buckets, buckets)
        for batch in _batch_by_cost((np.cumsum(fanout) - fanout)[buckets]):
            expanded_rows = np.repeat(rows[batch], fanout[batch])
            positions = _concat_ranges(offsets[batch], fanout[batch])
            sub_buckets = (
                np.repeat(buckets[batch], fanout[batch]) * self._n_items
                + self._items[self._starts[expanded_rows] + positions]
            )
            yield from self._pairs_in(
                expanded_rows, positions + 1, sub_buckets, depth + 1
            )

    def best_partners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `is_open` rows that have a match, their best matches and similarities. Ties go to the last row."""
        item_rows = np.repeat(np.arange(len(self._sizes)), self._lengths)
        row_item_keys = np.sort(item_rows * self._n_items + self._items)
        # Each item flips one bit, so the Hamming distance of two signatures is a lower bound on the differing items.
        signatures = np.zeros(len(self._sizes), np.uint64)
        np.bitwise_xor.at(
            signatures, item_rows, np.uint64(1) << (self._items % 64).astype(np.uint64)
        )
        best_scores = np.where(self.is_open, self._search.min_similarity, np.inf)
        best_matches = np.full(len(self._sizes), -1)
        for left, right in self.pairs():
            hamming_distance = np.bitwise_count(signatures[left] ^ signatures[right])
            upper_bound = self._similarity(
                left,
                right,
                (self._lengths[left] + self._lengths[right] - hamming_distance) // 2,
            )
            is_candidate = upper_bound >= np.minimum(
                best_scores[left], best_scores[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            pair_idx = np.repeat(np.arange(len(right)), self._lengths[right])
            lookup_keys = (
                left[pair_idx] * self._n_items
                + self._items[_concat_ranges(self._starts[right], self._lengths[right])]
            )
            is_shared = (
                row_item_keys.take(
                    np.searchsorted(row_item_keys, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            similarity = self._similarity(
                left, right, np.bincount(pair_idx[is_shared], minlength=len(right))
            )
            for query_rows, candidates in ((left, right), (right, left)):
                best_matches[query_rows[similarity > best_scores[query_rows]]] = -1
                np.maximum.at(best_scores, query_rows, similarity)
                np.maximum.at(
                    best_matches,
                    query_rows,
                    np.where(similarity == best_scores[query_rows], candidates, -1),
                )
        rows = np.flatnonzero(best_matches >= 0)
        return rows, best_matches[rows], best_scores[rows]

    def _similarity(
        self, left: np.ndarray, right: np.ndarray, suffix_overlap: np.ndarray
    ) -> np.ndarray:
        return (suffix_overlap + 1) / (
            self._sizes[left] + self._sizes[right] - suffix_overlap - 1
        )
