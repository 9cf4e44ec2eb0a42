"""A candidate index for cosine similarity search that avoids comparing every passage with every probe.

Similar TF-IDF vectors tend to share their highest-weighted terms. A cell is a hash bucket keyed by two terms, and a
passage is assigned to one cell for each pair of its top terms. Unrelated passages seldom share two rare terms, so they
seldom collide. Cells have no size limit, and a lookup returns every probe in the cell.
"""

from collections.abc import Iterator

import numpy as np

from tillscope.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    splitmix64,
)

# Large enough to retain two shared terms if a paraphrase replaces a third of a passage with even rarer words.
NUM_TOP_TERMS = 18
LIGHTER, HEAVIER = np.triu_indices(NUM_TOP_TERMS, 1)
PASSAGES_AT_ONCE = 1024
ENTRIES_AT_ONCE = 256 * 1024
# Maximum hash prefix length for the bitmap prefilter, which rejects most empty cells before the lookup.
MAX_PREFILTER_BITS = 27


def _assign_cells(terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return cell hashes and a validity mask for each row of sorted terms. Short passages have fewer valid cells."""
    weights = (idf[terms] * mark_run_starts(terms)).astype(np.float32)
    # Positive floats sort in the same order as their bit patterns. The term ID breaks ties deterministically.
    sort_keys = weights.view(np.uint32).astype(np.uint64) << 32 | terms.astype(
        np.uint64
    )
    top_keys = np.sort(sort_keys, axis=1)[:, -NUM_TOP_TERMS:]
    term_hashes = splitmix64(top_keys).astype(np.uint32)
    return (
        term_hashes[:, LIGHTER] ^ term_hashes[:, HEAVIER],
        (top_keys >> 32 > 0)[:, LIGHTER],
    )


class CosineCellIndex:
    """An inverted index from cells to probes. Each probe is a row of sorted terms, with term 0 as padding."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        cells, is_valid = _assign_cells(terms, idf)
        cells = cells[is_valid]
        probes = np.repeat(np.arange(len(terms), dtype=np.int32), is_valid.sum(axis=1))
        order = np.argsort(cells)
        self._idf = idf
        self._n_probes = len(terms)
        self._cells = cells[order]
        self._probes = probes[order]
        self._shift = 32 - min(len(cells).bit_length() + 6, MAX_PREFILTER_BITS)
        self._sieve = np.zeros(2 ** (32 - self._shift) // 8, np.uint8)
        np.bitwise_or.at(self._sieve, *self._sieve_bits(cells))

    def _sieve_bits(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = cells >> self._shift
        return bit_indices >> 3, 1 << (bit_indices & 7).astype(np.uint8)

    def neighbours(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct (row of `terms`, probe) pairs that share a cell, in batches ordered by row.

        Regardless of cell skew, each batch is built from at most `ENTRIES_AT_ONCE` entries plus those of one row.
        """
        for row_offset in range(0, len(terms), PASSAGES_AT_ONCE):
            cells, is_valid = _assign_cells(
                terms[row_offset : row_offset + PASSAGES_AT_ONCE], self._idf
            )
            byte_indices, bit_masks = self._sieve_bits(cells)
            rows, columns = np.nonzero(
                is_valid & (self._sieve[byte_indices] & bit_masks > 0)
            )
            starts, stops = (
                np.searchsorted(self._cells, cells[rows, columns], side)
                for side in ("left", "right")
            )
            sizes = stops - starts
            batch_ids = (
                lengths_to_offsets(sizes)[np.searchsorted(rows, rows)]
                // ENTRIES_AT_ONCE
            )
            for batch in np.split(
                np.arange(len(rows)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                probes = self._probes[concat_ranges(starts[batch], sizes[batch])]
                pairs = np.sort(
                    np.repeat(row_offset + rows[batch], sizes[batch]) * self._n_probes
                    + probes
                )
                yield np.divmod(pairs[mark_run_starts(pairs)], self._n_probes)
