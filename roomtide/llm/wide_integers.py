"""Arbitrary-precision integer arrays, with a digit encoding that Spark can sum exactly."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_DIGIT_BITS = 24
_INT64_MAX = np.iinfo(np.int64).max


def to_integer_array(values: np.ndarray) -> np.ndarray:
    """Convert integral values to int64, or to Python ints if any value would overflow."""
    fits_int64 = np.abs(values).max(initial=0) < 2**63
    return values.astype(np.int64) if fits_int64 else np.frompyfunc(int, 1, 1)(values)


def to_int64_or_null(values: np.ndarray) -> pa.Array:
    """Convert non-negative values to an int64 Arrow array, with nulls where they overflow."""
    return pa.array(
        np.minimum(values, _INT64_MAX).astype(np.int64), mask=values > _INT64_MAX
    )


def to_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero signed `digit` at each `place` of each array `cell`. A sum of 2^40 digits fits in a long."""
    remaining = values.ravel()
    half_base = 1 << _DIGIT_BITS - 1
    place = 0
    while np.count_nonzero(remaining):
        digits = (remaining + half_base) % (2 * half_base) - half_base
        cells = np.flatnonzero(digits)
        places = np.full(len(cells), place)
        yield pa.record_batch(
            {"cell": cells, "place": places, "digit": digits[cells].astype(np.int64)}
        )
        remaining = (remaining - digits) >> _DIGIT_BITS
        place = place + 1


def from_digits(digits: pa.Table, shape: tuple[int, ...]) -> np.ndarray:
    """Reconstruct an array of Python ints from digits or digit sums."""
    digit, place = (
        digits[name].to_numpy().astype(object) for name in ("digit", "place")
    )
    values = np.zeros(shape, object)
    np.add.at(values.ravel(), digits["cell"].to_numpy(), digit << _DIGIT_BITS * place)
    return values
