"""NumPy helpers for ragged arrays. `offsets` always means the n + 1 positions that split a flat array into n lists."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads neighbouring numbers far apart.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_from_parent_indices(parent_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Compute list offsets from each element's parent list index. `parent_indices` must be sorted."""
    return np.searchsorted(parent_indices, np.arange(n_lists + 1))


def parent_indices_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(offsets_from_lengths(values)[offsets])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each half-open range into one array."""
    offsets = offsets_from_lengths(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_offsets = find_run_offsets(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return the sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def merge_ranges_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply `merge_ranges` within each group. Group IDs and positions must be below 2^31."""
    shifted_ids = group_ids.astype(np.int64) << 32
    starts, ends = merge_ranges(shifted_ids + starts, shifted_ids + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Nulls are treated as empty lists."""
    return column.flatten(), offsets_from_lengths(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of (`start`, `end`) structs."""
    fields = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return to_list_array(pa.StructArray.from_arrays(fields, ["start", "end"]), offsets)


def flatten_spans(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, starts and ends from a column built by `to_span_lists`."""
    spans, offsets = flatten_lists(column)
    return (
        parent_indices_from_offsets(offsets),
        spans.field("start").to_numpy(),
        spans.field("end").to_numpy(),
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array of zero-copy slices of `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def decode_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and their offsets."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), offsets_from_lengths(lengths)
