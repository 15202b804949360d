"""NumPy helpers for ragged arrays, stored as a flat array with ascending row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_numbers(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty], dtype=sums.dtype
    )
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Fast when the input consists of a few sorted runs."""
    values = np.sort(values, kind="stable")
    return values[run_offsets(values)[:-1]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them.

    Hash-based dictionary encoding runs first, so only the distinct values need sorting.
    """
    encoded = pa.array(values).dictionary_encode()
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return uniques[order], ranks[encoded.indices.to_numpy()]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield the longest row slices that fit within `budget`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its row offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the bytes of each row as one Arrow binary value, without copying."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_list_array(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row, given each struct's row index in ascending order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(rows, n_rows, structs)


def to_list_array(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """Build one list of values per row, given each value's row index in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset, of length `len(data) - 7`."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def byte_to_char_offsets(
    data: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in UTF-8 data to character offsets."""
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    return [
        offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets
    ]


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the sorted indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    for start, end in pairwise(run_offsets(labels[order])):
        yield int(labels[order[start]]), order[start:end]
