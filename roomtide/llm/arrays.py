"""NumPy views of Arrow data and array helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * _GAMMA + second)


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into binaries, which Spark transfers far more cheaply than rows."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of packed binaries and the number of values in each."""
    data, offsets = byte_view(packed)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def portions(
    texts: pa.Array, max_bytes: int = 1 << 19, max_rows: int = 1024
) -> Iterator[pa.Array]:
    """Yield consecutive slices of bounded size to limit memory use. A text over `max_bytes` gets its own slice."""
    _, offsets = byte_view(texts)
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield texts[start:end]
        start = end


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert counts to cumulative offsets, e.g. [2, 3] gives [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges, e.g. starts [10, 20] and counts [2, 3] give [10, 11, 20, 21, 22]."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def sliding_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the little-endian integer of `width` bytes at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))
