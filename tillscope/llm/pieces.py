"""SentencePiece BPE encoding and decoding, with the same results as the `sentencepiece` library.

Pieces never cross word boundaries, so the distinct words of a batch are flattened into one symbol array and encoded
together. Each pass finds every word's best-ranked pair with a segmented minimum, applies the leftmost such merge in all
words at once, and compacts the array. A word is removed from the array once it has no mergeable pair.

Two characters that are not adjacent in any piece can never merge, so words are also split between them. This breaks
text without spaces, such as Chinese or Japanese, into short words.

Words that are still very long, such as gene sequences or runs of dashes, are encoded in chunks and then re-encoded
around the chunk boundaries. This is exact, because a sequence of pieces is the encoding of its text if and only if
every adjacent pair of pieces is the encoding of that pair's text.
"""

import functools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    code_points,
    concat_lists,
    lengths_to_offsets,
    concat_ranges,
)
from tillscope.llm.expressions import text_or_empty
from tillscope.llm.piece_model import CONTROL_BYTE, NO_MERGE, SPACE_MARK, PieceModel
from tillscope.llm.tasks import apply_arrow_udf

# Each merge takes one pass, so cost is quadratic in word length. Longer words are split into chunks of this size.
LONG_WORD = 1024
# Initial number of characters to re-encode on each side of a chunk boundary, and the growth factor for each retry.
SEAM_REACH, SEAM_GROWTH = 8, 4
# Repetitive text produces identical boundary windows, so their encodings are kept in an LRU cache.
BOUNDARY_CACHE_SIZE = 1024
# Words are merged in groups of about this many symbols so that the arrays fit in the CPU cache.
SYMBOLS_PER_GROUP = 128 * 1024
ENCODE_BATCH_BYTES = 1536 * 1024
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
MERGED_SLOT = -1


def _merge_together(
    model: PieceModel, slots: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Encode the words at `starts` in place. A piece's first slot gets its id, and the rest get `MERGED_SLOT`."""
    positions = concat_ranges(starts, lengths)
    symbols = slots[positions]
    slots[positions] = MERGED_SLOT
    # The id produced by merging each symbol with the next one in its word, or the unknown id if they do not merge.
    merged_ids = model.merge_table.get(symbols, np.roll(symbols, -1))
    merged_ids[np.cumsum(lengths) - 1] = model.unknown_id
    rank_keys = model.ranks.astype(np.int64) << 32
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        best_keys = np.minimum.reduceat(
            rank_keys[merged_ids] | np.arange(len(merged_ids)), offsets[:-1]
        )
        has_merge = best_keys >> 32 != NO_MERGE
        is_active = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~is_active)
        slots[positions[finished]] = symbols[finished]

        merge_idx = best_keys[has_merge] & 0xFFFFFFFF
        symbols[merge_idx], merged_ids[merge_idx] = (
            merged_ids[merge_idx],
            model.unknown_id,
        )
        not_first = merge_idx[merge_idx > offsets[:-1][has_merge]]
        not_last = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
        merged_ids[not_first - 1] = model.merge_table.get(
            symbols[not_first - 1], symbols[not_first]
        )
        merged_ids[not_last] = model.merge_table.get(
            symbols[not_last], symbols[not_last + 2]
        )
        is_active[merge_idx + 1] = False
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        merged_ids = merged_ids[active]
        positions = positions[active]
        lengths = lengths[has_merge] - 1


def _make_chunk_encoder(model: PieceModel) -> Callable[[bytes], np.ndarray]:
    """Return a cached function that applies `_merge_together` to one symbol array, passed as bytes."""

    @functools.lru_cache(BOUNDARY_CACHE_SIZE)
    def encode_chunk(symbol_bytes: bytes) -> np.ndarray:
        slots = np.frombuffer(symbol_bytes, np.int32).copy()
        _merge_together(model, slots, np.array([0]), np.array([len(slots)]))
        return slots

    return encode_chunk


def _find_piece_bounds(slots: np.ndarray, position: int) -> tuple[int, int]:
    """Return the start and stop of the piece covering `position`, which is clamped to the array bounds."""
    start = min(max(position, 0), len(slots) - 1)
    stop = start + 1
    while slots[start] == MERGED_SLOT:
        start -= 1
    while stop < len(slots) and slots[stop] == MERGED_SLOT:
        stop += 1
    return start, stop


def _mend_seam(
    encode_chunk: Callable[[bytes], np.ndarray],
    symbols: np.ndarray,
    slots: np.ndarray,
    boundary: int,
) -> None:
    """Update `slots`, encoded separately on each side of `boundary`, in place to the encoding of all `symbols`.

    A window around the boundary is re-encoded, and widened until its outermost pieces are unchanged.
    """
    lookback = lookahead = SEAM_REACH
    while True:
        (first, _), (last, stop) = _find_piece_bounds(
            slots, boundary - lookback
        ), _find_piece_bounds(slots, boundary + lookahead - 1)
        window = encode_chunk(symbols[first:stop].tobytes())
        if first > 0 and window[0] != slots[first]:
            lookback *= SEAM_GROWTH
        elif stop < len(slots) and window[last - first] != slots[last]:
            lookahead *= SEAM_GROWTH
        else:
            slots[first:stop] = window
            return


def _merge_words(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode the words delimited by `offsets`, chunking long ones. The slots match those from `_merge_together`."""
    n_chunks = -(-np.diff(offsets) // LONG_WORD)
    word_starts = np.repeat(offsets[:-1], n_chunks)
    starts = word_starts + LONG_WORD * concat_ranges(0, n_chunks)
    lengths = np.diff(starts, append=len(symbols))
    slots = symbols.copy()
    for group in np.array_split(
        np.arange(len(starts)), len(slots) // SYMBOLS_PER_GROUP + 1
    ):
        _merge_together(model, slots, starts[group], lengths[group])
    encode_chunk = _make_chunk_encoder(model)
    for chunk in np.flatnonzero(starts > word_starts):
        word_prefix = slice(word_starts[chunk], starts[chunk] + lengths[chunk])
        _mend_seam(
            encode_chunk,
            symbols[word_prefix],
            slots[word_prefix],
            starts[chunk] - word_starts[chunk],
        )
    return slots


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes."""
    char_codes = code_points(words)
    symbols = np.where(
        char_codes == ord(" "), np.int32(model.space_id), model.symbols[char_codes]
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = model.neighbours.get(symbols[:-1], symbols[1:]) == 0
    is_boundary[offsets] = True
    slots = _merge_words(model, symbols, np.flatnonzero(is_boundary))

    n_ids = (slots != MERGED_SLOT).astype(np.int64)
    unknown = np.flatnonzero(slots == model.unknown_id)
    n_ids[unknown] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], char_codes[unknown], side="right"
    )
    ids = np.repeat(slots, n_ids)
    fallback_bytes = char_codes[unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == model.unknown_id] = model.byte_ids[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    return to_list_array(ids, lengths_to_offsets(n_ids)[offsets])


def encode_texts(
    model: PieceModel, texts: pa.Array, add_end: bool = True
) -> pa.ListArray:
    """Encode a batch of texts as token ids. A word is a run of spaces plus everything up to the next space."""
    data, offsets = get_bytes_and_offsets(pc.replace_substring(texts, SPACE_MARK, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries, pa.string()).dictionary_encode()
    word_ids = _encode_words(model, words.dictionary).take(words.indices)
    return concat_lists(
        word_ids,
        np.searchsorted(boundaries, offsets),
        model.end_id if add_end else None,
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        control_char = CONTROL_BYTE.decode(errors="surrogateescape")
        return ESCAPED_BYTE.sub(
            "\ufffd", data.decode(errors="surrogateescape").replace(control_char, "")
        )


def decode_lists(model: PieceModel, lists: pa.ListArray) -> pa.Array:
    """Decode a batch of token id lists into texts."""
    ids = lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.ranks)), ids, model.unknown_id)
    list_offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    data, byte_offsets = get_bytes_and_offsets(model.surfaces.take(ids))
    texts = []
    for start, surface in zip(
        list_offsets.tolist(),
        to_binary_array(data, byte_offsets[list_offsets]).to_pylist(),
    ):
        stripped = surface.lstrip(CONTROL_BYTE)
        if stripped and model.has_space[ids[start + len(surface) - len(stripped)]]:
            stripped = stripped[1:]
        texts.append(_decode_utf8(stripped.rstrip(CONTROL_BYTE)))
    return pa.array(texts, pa.string())


def encode(docs: DataFrame, model: PieceModel, add_end: bool = True) -> DataFrame:
    """Tokenize each full `text` into an `ids` column, appending the model's EOS id if `add_end` is set.

    A null or empty text yields no ids other than that EOS id. Rows are encoded independently, regardless of other
    columns or duplicates. An existing `ids` column is replaced, and empty input gives empty output.
    """
    ids = apply_arrow_udf(
        text_or_empty(),
        lambda texts: encode_texts(model, texts, add_end),
        "array<int>",
        ENCODE_BATCH_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing any existing column of that name.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. A null list decodes to an empty string.
    Null and out-of-vocabulary ids are treated as the unknown id. Empty input gives empty output.
    """
    return rows.withColumn(
        "decoded",
        apply_arrow_udf(col("ids"), lambda lists: decode_lists(model, lists), "string"),
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute `decode(encode(docs))` in a single UDF to avoid a second round trip to Python."""

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = encode_texts(model, texts)
        return pa.StructArray.from_arrays(
            [ids, decode_lists(model, ids)], ["ids", "decoded"]
        )

    result = docs.withColumn(
        "ids",
        apply_arrow_udf(
            text_or_empty(),
            encode_and_decode_batch,
            "struct<ids array<int>, decoded string>",
            ENCODE_BATCH_BYTES,
        ),
    )
    return result.withColumns(
        {"ids": col("ids")["ids"], "decoded": col("ids")["decoded"]}
    )
