"""Helpers for ragged arrays, stored as a flat NumPy array plus offsets for vectorised processing of text batches."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return zero-based positions along the last axis, resetting wherever `is_run_start` is true."""
    indices = np.arange(is_run_start.shape[-1], dtype=np.int32)
    return indices - np.maximum.accumulate(indices * is_run_start, axis=-1)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values along the last axis."""
    is_run_start = np.ones(values.shape, bool)
    is_run_start[..., 1:] = values[..., 1:] != values[..., :-1]
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array by splitting the bytes of `data` at `offsets`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a binary or string column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(column: pa.Array) -> np.ndarray:
    """Return a string column's Unicode code points as a flat array. The column must not contain nulls."""
    return np.frombuffer(
        get_bytes_and_offsets(column)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def concat_lists(
    lists: pa.ListArray, offsets: np.ndarray, terminator: int | None = None
) -> pa.ListArray:
    """Concatenate the `lists` between consecutive offsets, appending `terminator` to each result if provided."""
    values = lists.flatten().to_numpy()
    value_offsets = lengths_to_offsets(lists.value_lengths().to_numpy())[offsets]
    if terminator is None:
        return to_list_array(values, value_offsets)
    return to_list_array(
        np.insert(values, value_offsets[1:], terminator),
        value_offsets + np.arange(len(value_offsets)),
    )
