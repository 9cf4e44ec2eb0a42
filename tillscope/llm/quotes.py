"""Exact n-gram matching that finds every verbatim quote of an item, however small a fraction of the text it is."""

from collections.abc import Iterator

import numpy as np

from tillscope.llm.arrays import parent_indices, concat_ranges
from tillscope.llm.latent import Passages

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A prefilter indexed by this many leading hash bits rejects most windows before the full lookup.
PREFILTER_BITS = 22


def _window_hashes(
    words: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the `widths` with the hashes of all sliding windows of that many words."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for width in range(1, min(max(widths, default=0), len(words)) + 1):
        hashes = hashes[:-1] * HASH_MULTIPLIER + words[width - 1 :]
        if width in widths:
            yield width, hashes


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - PREFILTER_BITS)).view(np.int64)


class QuoteIndex:
    """Hash index of every window of `quote_words` words in `items`. A shorter item is indexed as a single window."""

    def __init__(self, items: Passages, quote_words: int):
        lengths = np.diff(items.offsets)
        widths = np.minimum(lengths, quote_words)
        self._widths = set(widths.tolist())
        first_positions = {}
        for width, hashes in _window_hashes(items.words, self._widths):
            for item in np.flatnonzero(widths == width).tolist():
                for pos, key in enumerate(
                    hashes[
                        items.offsets[item] : items.offsets[item + 1] - width + 1
                    ].tolist()
                ):
                    first_positions.setdefault((key, item), pos)
        sorted_windows = sorted(first_positions)
        self._hashes = np.array([key for key, _ in sorted_windows], np.uint64)
        self._items = np.array([item for _, item in sorted_windows], np.int64)
        self._places = np.array(
            [first_positions[window] for window in sorted_windows], np.int64
        )
        self._sieve = np.zeros(2**PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(self._hashes)] = True

    def search(self, texts: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset where the item would start) for each matching window."""
        for width, hashes in _window_hashes(texts.words, self._widths):
            candidates = np.flatnonzero(self._sieve[_prefilter_slots(hashes)])
            first, stop = (
                np.searchsorted(self._hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            match_positions, windows = candidates[
                parent_indices(stop - first)
            ], concat_ranges(first, stop - first)
            rows = np.searchsorted(texts.offsets, match_positions, "right") - 1
            starts = match_positions - texts.offsets[rows] - self._places[windows]
            in_one_text = match_positions + width <= texts.offsets[rows + 1]
            yield from zip(
                *(
                    column[in_one_text].tolist()
                    for column in (rows, self._items[windows], starts)
                )
            )
