"""Splitting a batch of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillscope.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# Maps each non-alphanumeric ASCII byte to a space, and leaves all other bytes unchanged.
ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each entry in `codes`, stable across batches and machines."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace, without normalising them."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return EncodedWords(
        words.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def extract_normalised_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased words, defined as runs of Unicode letters, marks and digits."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SYMBOL_PATTERN, " ")
    )
    normalised = np.frombuffer(
        data.tobytes().translate(ASCII_SYMBOLS_TO_SPACES), np.uint8
    )
    return split_words(to_binary_array(normalised, offsets, pa.string()))
