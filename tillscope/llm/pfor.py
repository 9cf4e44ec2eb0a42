"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values in little-endian 32-bit words:

    word 0             the block minimum, which is subtracted from each value to give its delta
    word 1             width + 256 * number of exceptions
    8 * width words    the low `width` bits of each delta, in eight interleaved lanes
    1 word each        per exception (a delta that needs more bits): its index in the block + 256 * its high bits

All blocks with the same bit width are packed and unpacked in one batch.
"""

import numpy as np

from tillscope.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

BLOCK = 256
WORD_BITS = 32
LANES = BLOCK // WORD_BITS
HEADER_WORDS = 2
HIGH_BITS = 24
WORD_DTYPE = np.dtype("<u4")


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    low_bits = blocks & np.uint32((1 << width) - 1)
    rows = np.ascontiguousarray(
        low_bits.reshape(-1, WORD_BITS, LANES).transpose(1, 0, 2)
    )
    words = np.zeros((width, len(blocks), LANES), WORD_DTYPE)
    for row_index, row in enumerate(rows):
        word_index, shift = divmod(row_index * width, WORD_BITS)
        words[word_index] |= row << shift
        if shift + width > WORD_BITS:
            words[word_index + 1] |= row >> (WORD_BITS - shift)
    return words.transpose(1, 0, 2).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width, LANES).transpose(1, 0, 2))
    rows = np.empty((WORD_BITS, len(packed), LANES), WORD_DTYPE)
    for row_index in range(WORD_BITS):
        word_index, shift = divmod(row_index * width, WORD_BITS)
        rows[row_index] = words[word_index] >> shift
        if shift + width > WORD_BITS:
            rows[row_index] |= words[word_index + 1] << (WORD_BITS - shift)
    return rows.transpose(1, 0, 2).reshape(-1, BLOCK) & np.uint32((1 << width) - 1)


def _packed_word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(HEADER_WORDS, HEADER_WORDS + LANES * width)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values`, returning the encoded words and the word offset of each block.

    Each block uses the smallest bit width that fits `percentile` percent of its deltas. A partial last block is padded
    with its last value.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK)
    blocks = np.concatenate([values, padding]).astype(WORD_DTYPE).reshape(-1, BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    cutoffs = sorted_blocks[:, max(int(np.ceil(BLOCK * percentile / 100)) - 1, 0)]
    widths = np.maximum(
        _bit_lengths(cutoffs - minima),
        _bit_lengths(sorted_blocks[:, -1] - minima) - HIGH_BITS,
    )
    deltas = blocks - minima[:, None]

    exception_indices = np.flatnonzero(
        deltas > ((1 << widths) - 1).astype(WORD_DTYPE)[:, None]
    )
    block_indices, positions = np.divmod(exception_indices, BLOCK)
    n_exceptions = np.bincount(block_indices, minlength=len(blocks))
    offsets = lengths_to_offsets(HEADER_WORDS + LANES * widths + n_exceptions)
    starts = offsets[:-1]

    words = np.empty(offsets[-1], WORD_DTYPE)
    words[starts] = minima
    words[starts + 1] = widths + BLOCK * n_exceptions
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        words[_packed_word_indices(starts[has_width], width)] = _pack(
            deltas[has_width], width
        )
    high_bits = deltas.ravel()[exception_indices] >> widths[block_indices]
    words[concat_ranges(offsets[1:] - n_exceptions, n_exceptions)] = (
        positions + BLOCK * high_bits
    )
    return words, starts


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at word offsets `starts`. The result includes any padding in the last block."""
    n_exceptions, widths = np.divmod(words[starts + 1].astype(np.int64), BLOCK)
    deltas = np.zeros((len(starts), BLOCK), WORD_DTYPE)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        deltas[has_width] = _unpack(
            words[_packed_word_indices(starts[has_width], width)], width
        )
    block_indices = parent_indices(n_exceptions)
    high_bits, positions = np.divmod(
        words[concat_ranges(starts + HEADER_WORDS + LANES * widths, n_exceptions)],
        BLOCK,
    )
    deltas[block_indices, positions] |= high_bits << widths[block_indices].astype(
        WORD_DTYPE
    )
    return (deltas + words[starts][:, None]).ravel()
