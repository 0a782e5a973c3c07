"""Locality-sensitive text fingerprints: similar texts get similar digests.

Based on Oliver et al., "TLSH - A Locality Sensitive Hash" (2013). Byte triplets from a sliding window are counted in
128 buckets, and the digest encodes the quartile of each bucket's count. It is 72 hex digits:

    checksum (1 byte), log of length (1), two ratios of quartiles (2), high bit of each bucket (16), low bit (16)
"""

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    conv,
    least,
    lit,
    substring,
    when,
)

from roomtide.llm.arrays import portions

# For two unrelated texts, the buckets alone contribute a distance of a little over 200.
MAX_DIFFERENCE = 300

_BUCKET_BITS = 7
_WINDOW = 5
# A triplet is a window's last byte plus two of the four before it. Each combination has its own odd hash multiplier.
_TRIPLET_OFFSETS = tuple(itertools.combinations(range(_WINDOW - 1), 2))
_MULTIPLIERS = np.array(
    [
        [0x9E3779B1],
        [0x85EBCA77],
        [0xC2B2AE3D],
        [0x27D4EB2F],
        [0x165667B1],
        [0xCC9E2D51],
    ],
    np.uint32,
)
_CHUNK_BYTES = 1 << 14
_LENGTH_STEP = 1.25
_RATIO_STEPS = 16


def fingerprint(text: Column) -> Column:
    """Compute the digest of the full UTF-8 text, regardless of its length.

    Null is treated as empty, and empty or very short texts still get a digest. Equal texts have equal digests.
    A bucket whose count equals a quartile is treated as below it. The digest depends only on the input value, so it is
    not affected by other columns, duplicate rows or an empty table.
    """

    @arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        return pa.array(
            [digest for chunk in portions(texts) for digest in _compute_digests(chunk)],
            pa.string(),
        )

    return quartile_digest(text.cast("string"))


def difference(first: Column, second: Column) -> Column:
    """Return the distance between two digests, from 0 (only if equal) to `MAX_DIFFERENCE`; null if either is null."""

    def byte_diff(offset: int) -> Column:
        return F.abs(
            _read_digest_int(first, offset, 1) - _read_digest_int(second, offset, 1)
        )

    def penalty(diff: Column, cap: int) -> Column:
        """Penalize differences above 1 heavily, up to `cap`. A difference of 1 may be due to rounding."""
        return when(diff <= 1, diff).otherwise(least(12 * (diff - 1), lit(cap)))

    total = (
        (byte_diff(0) > 0).cast("int")
        + penalty(byte_diff(1), 48)
        + penalty(byte_diff(2), 24)
        + penalty(byte_diff(3), 24)
    )
    for offset in range(4, 20, 4):
        diff_masks = [
            a.bitwiseXOR(b)
            for a, b in zip(
                _quartile_masks(first, offset), _quartile_masks(second, offset)
            )
        ]
        # Each bucket adds the difference between its two quartile levels, doubled if they are the lowest and highest.
        total += sum(map(bit_count, diff_masks)) + 3 * bit_count(
            diff_masks[0].bitwiseAND(diff_masks[2])
        )
    return when(
        first.isNotNull() & second.isNotNull(), least(total, lit(MAX_DIFFERENCE))
    )


def likeness(first: Column, second: Column) -> Column:
    """Convert `difference` to a similarity score between 0 and 1, where 1 means equal digests."""
    return 1 - difference(first, second) / MAX_DIFFERENCE


def _read_digest_int(digest: Column, offset: int, width: int) -> Column:
    return conv(substring(digest, 2 * offset + 1, 2 * width), 16, 10).cast("long")


def _quartile_masks(digest: Column, offset: int) -> tuple[Column, Column, Column]:
    """For the 32 buckets at a byte offset, return bit masks of those above the first, second and third quartile."""
    high = _read_digest_int(digest, offset, 4)
    low = _read_digest_int(digest, offset + 16, 4)
    return high.bitwiseOR(low), high, high.bitwiseAND(low)


def _compute_digests(texts: pa.Array) -> list[str]:
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    counts = np.array([_count_triplets(content) for content in contents])
    quartile_size = counts.shape[1] // 4
    quartiles = np.sort(counts, axis=1)[:, quartile_size - 1 : -1 : quartile_size]
    levels = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    fields = (
        [zlib.crc32(content) & 0xFF for content in contents],
        np.log1p([len(content) for content in contents]) // np.log(_LENGTH_STEP),
        _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        np.packbits(levels >> 1, axis=1),
        np.packbits(levels & 1, axis=1),
    )
    return [
        digest.tobytes().hex() for digest in np.column_stack(fields).astype(np.uint8)
    ]


def _count_triplets(content: bytes) -> np.ndarray:
    """Count byte triplets per hash bucket. The text is left-padded with zeros so that every byte ends a window."""
    data = np.frombuffer(bytes(_WINDOW - 1) + content, np.uint8)
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for start in range(0, len(content), _CHUNK_BYTES):
        low = data[start : start + _CHUNK_BYTES + _WINDOW - 1].astype(np.uint32)
        middle, last = low << 8, (low[_WINDOW - 1 :] | 256) << 16
        triplets = (
            np.array(
                [
                    low[a : a + len(last)] | middle[b : b + len(last)]
                    for a, b in _TRIPLET_OFFSETS
                ]
            )
            | last
        )
        counts += np.bincount(
            ((triplets * _MULTIPLIERS) >> (32 - _BUCKET_BITS)).ravel(),
            minlength=len(counts),
        )
    return counts
