"""Serialize NumPy arrays to compact binary values, so a block of tokens shuffles as a single row.

One row per token would cost Spark about 20 bytes and a microsecond; a packed token costs two to
six bytes and a few nanoseconds.
"""

import struct

import numpy as np
import pyarrow as pa

_HEADER = struct.Struct("<3sq")
_CODEC = pa.Codec("zstd", 1)


def pack(values: np.ndarray) -> bytes:
    """Flatten the values and compress each byte plane separately (byte stream split encoding)."""
    if values.dtype.kind == "i" and values.min(initial=0) >= 0:
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    frames = (_CODEC.compress(np.ascontiguousarray(plane)) for plane in planes)
    return b"".join([_HEADER.pack(values.dtype.str.encode(), values.size), *frames])


def unpack(value: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of `pack` into a flat array of `dtype`."""
    buffer = value.as_buffer()
    dtype_code, size = _HEADER.unpack_from(buffer)
    stored_dtype = np.dtype(dtype_code.decode())
    decompressed = _CODEC.decompress(
        buffer[_HEADER.size :], size * stored_dtype.itemsize
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(stored_dtype.itemsize, size)
    return (
        np.stack(list(planes), axis=1)
        .view(stored_dtype)
        .ravel()
        .astype(dtype, copy=False)
    )


def packed_length(value: pa.BinaryScalar) -> int:
    """Return the number of packed values."""
    return _HEADER.unpack_from(value.as_buffer())[1]


def pack_ascending(values: np.ndarray) -> bytes:
    """Compress ascending integers using delta encoding."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_ascending(value: pa.BinaryScalar, dtype: type = np.uint64) -> np.ndarray:
    """Decode the output of `pack_ascending`."""
    return np.cumsum(unpack(value, dtype))


def hash_partition_ids(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Map each 64-bit hash to one of `n_parts` equal-width ranges."""
    return ((keys >> 32) * np.uint64(n_parts) >> 32).astype(np.min_scalar_type(n_parts))
