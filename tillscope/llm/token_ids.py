"""Token id encoding with the `tokenizers` library, cached per distinct word when that gives identical results."""

import json
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    concat_lists,
)

# The split pattern of tokenizers that drop whitespace and never merge a letter with the punctuation that follows it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
SPACES = " \t\n\r"
PUNCTUATION = ".,;:!?"
ID_BYTES = 4
# Together these limit each worker's word cache to about 150 MB.
WORD_CACHE_SIZE = 1_000_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 512


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding each piece from `_pre_tokenise` gives the same ids as encoding the whole text."""
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token.startswith("<") and set(token).isdisjoint(SPACES + PUNCTUATION)
            for token in added_tokens
        )
    )


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in characters.encode()])


def _pre_tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after whitespace and between a letter and punctuation. Return the pieces and each text's offset into them.

    A word's first letter is also lowercased, unless the next character could be a combining accent.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_space = _character_mask(data, SPACES)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[:-1] & ~is_space[1:]) | (
        is_letter[:-1] & _character_mask(data[1:], PUNCTUATION)
    )
    is_boundary[offsets] = True
    lowercased = data.copy()
    lowercased[:-1] |= (
        is_boundary[:-2] & is_letter[:-1] & (data[1:] < 128)
    ) * np.uint8(32)
    bounds = np.flatnonzero(is_boundary)
    return pc.ascii_rtrim(
        to_binary_array(lowercased, bounds, pa.string()), SPACES
    ), np.searchsorted(bounds, offsets)


class TextEncoder:
    """Encodes each text like `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id`.

    The tokenizer file is read on the driver, and its truncation and padding settings are ignored.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._end_id = end_id
        self._word_by_word = _supports_per_word_encoding(config)
        self._tokenizer = spark.sparkContext.broadcast(
            Tokenizer.from_str(json.dumps(config))
        )
        # Each worker reuses its copy of a broadcast variable across tasks, so this dict acts as a per-worker cache.
        self._known_words = spark.sparkContext.broadcast({})

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._word_by_word:
            ids = [
                self._tokenizer.value.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return concat_lists(
                pa.array(ids, pa.list_(pa.int32())),
                np.arange(len(texts) + 1),
                self._end_id,
            )
        pieces, text_offsets = _pre_tokenise(texts)
        words = pieces.cast(pa.binary()).dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        )
        ids_per_word = to_list_array(data.view(np.int32), offsets // ID_BYTES)
        return concat_lists(
            ids_per_word.take(words.indices), text_offsets, self._end_id
        )

    def _look_up(self, words: np.ndarray) -> pa.Array:
        """Return each word's token ids as bytes, encoding any words missing from the cache."""
        cache = self._known_words.value
        encoded = np.fromiter(map(cache.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(misses), WORDS_PER_CALL):
            indices = misses[start : start + WORDS_PER_CALL]
            encoded[indices] = self._encode(words[indices])
        cache.update(
            entry
            for entry in zip(words[misses], encoded[misses])
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        if len(cache) > WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newest entries.
            for word in list(
                islice(reversed(cache), len(cache) - WORD_CACHE_SIZE // 2)
            ):
                del cache[word]
        return pa.array(encoded, pa.binary())

    def _encode(self, words: np.ndarray) -> np.ndarray:
        decoded_words = [word.decode() for word in words]
        encoding = self._tokenizer.value.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32).tobytes()
        offsets = ID_BYTES * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        return np.fromiter(
            (ids[start:stop] for start, stop in pairwise(offsets.tolist())),
            object,
            len(words),
        )
