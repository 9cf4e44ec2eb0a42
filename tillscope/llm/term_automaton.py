"""An Aho-Corasick automaton that counts the terms of many queries in one pass over a text.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. All other bytes are
treated as spaces, and each pattern is padded with a space at both ends so that it matches whole terms only. The
automaton reports overlapping matches, which lets two adjacent terms share the space between them.
"""

import hashlib
import re
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from tillscope.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tillscope.llm.words import ASCII_SYMBOLS_TO_SPACES

NORMALISATION_TABLE = ASCII_SYMBOLS_TO_SPACES.lower()
BOUNDARY_BYTE = ord(" ")
# Longer terms are replaced by their SHA-256 to bound the automaton's depth. Uppercase hex cannot collide with a term.
MAX_PATTERN_BYTES = 255
LONG_TERM = re.compile(rb"(?<= )[^ ]{%d,}" % (MAX_PATTERN_BYTES + 1))


class GuardedTexts(NamedTuple):
    """Space-padded texts concatenated into one string (one character per byte), with end offsets and term counts."""

    letters: str
    ends: np.ndarray
    n_terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "GuardedTexts":
        """Normalise and concatenate `texts`, which must not contain nulls."""
        data, offsets = get_bytes_and_offsets(texts)
        normalised = (
            np.insert(data, offsets, BOUNDARY_BYTE)
            .tobytes()
            .translate(NORMALISATION_TABLE)
        )
        bounds = offsets + np.arange(len(offsets))
        starts, stops = (
            np.flatnonzero(
                np.diff(np.frombuffer(normalised, np.uint8) == BOUNDARY_BYTE)
            )
            .reshape(-1, 2)
            .T
        )
        n_terms = np.diff(np.searchsorted(starts, bounds))
        if (stops - starts).max(initial=0) > MAX_PATTERN_BYTES:
            parts = [
                LONG_TERM.sub(_digest, normalised[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            ]
            normalised, bounds = b"".join(parts) + b" ", lengths_to_offsets(
                [len(part) for part in parts]
            )
        return cls(normalised.decode("latin-1"), bounds[1:], n_terms)


def _digest(term: re.Match) -> bytes:
    return hashlib.sha256(term[0]).hexdigest().upper().encode()


class TermCounts(NamedTuple):
    """Non-zero term frequencies as parallel `texts`, `terms` and `counts` arrays, ordered by text."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class TermAutomaton(NamedTuple):
    """An `automaton` emitting term ids, plus an inverted index from term `t` to queries `askers[firsts[t]:firsts[t + 1]]`."""

    automaton: ahocorasick.Automaton
    firsts: np.ndarray
    askers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, query_ids: np.ndarray) -> "TermAutomaton":
        """Build the automaton from all terms in `texts`, where `texts[i]` belongs to query `query_ids[i]`."""
        padded_texts = GuardedTexts.of(texts)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(
            sorted(set(padded_texts.letters.split(" ")) - {""})
        ):
            automaton.add_word(f" {term} ", term_id)
        automaton.make_automaton()
        term_counts = cls(automaton, None, None).count(padded_texts)
        term_ids, postings = np.unique(
            np.stack([term_counts.terms, query_ids[term_counts.texts]]), axis=1
        )
        return cls(
            automaton,
            np.searchsorted(term_ids, np.arange(len(automaton) + 1)),
            postings,
        )

    def count(self, texts: GuardedTexts) -> TermCounts:
        """Count the occurrences of each query term in each text."""
        n_terms = len(self.automaton)
        matches = self.automaton.iter(texts.letters) if n_terms else ()
        match_ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        flat_indices, counts = np.unique(
            np.searchsorted(texts.ends, match_ends) * n_terms + term_ids,
            return_counts=True,
        )
        return TermCounts(*np.divmod(flat_indices, max(n_terms, 1)), counts)

    def n_askers(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the number of queries that contain each term."""
        return self.firsts[term_ids + 1] - self.firsts[term_ids]

    def askers_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the ids of the queries that contain each term, concatenated in `term_ids` order."""
        return self.askers[
            concat_ranges(self.firsts[term_ids], self.n_askers(term_ids))
        ]
