"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", WWW 2010)."""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm.arrays import (
    hash_pair,
    counts_to_offsets,
    pack,
    concat_ranges,
    mix64,
    unpack,
)
from roomtide.llm.words import ngram_hashes, split_words

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`.

    A signature stores `bits` bits of each of `permutations` min-hashes. The LSH band size and the cutoff for estimated
    similarity are derived from `miss_rate`: each has at most that false negative rate for a pair exactly at the
    threshold, and a much lower one for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 192
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.permutations % 64
            or min(self.shingle_words, self.bits) < 1
        ):
            raise ValueError(
                "expected a threshold in (0, 1], a multiple of 64 permutations, and some words and bits"
            )

    @cached_property
    def threshold_ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies `miss_rate`, which minimizes false positives."""
        band_sizes = range(1, self.permutations + 1)
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.permutations // rows)
            for rows in band_sizes
        }
        return max(
            (rows for rows in band_sizes if miss_rates[rows] <= self.miss_rate),
            default=1,
        )

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified, from the binomial tail at the threshold."""
        n = self.permutations
        p_match = self.threshold + (1 - self.threshold) * 2.0**-self.bits
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            sum(tail <= self.miss_rate for tail in itertools.accumulate(pmf)) / n
        )

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text as one flat array, and the shingle count per text."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle of all its words.
        starts = counts_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = ngram_hashes(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], np.diff(counts_to_offsets(is_first)[offsets])

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's shingle count, 128-bit shingle set digest, packed signature and LSH band keys."""
        shingles, sizes = self.shingle_sets(texts)
        non_empty = sizes > 0
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.column_stack(
            [np.add.reduceat(part, starts) for part in (shingles, mix64(shingles))]
        )

        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        hashes32 = shingles.astype(np.uint32) | 1
        minima = np.zeros((len(texts), self.permutations), np.uint64)
        minima[non_empty] = np.transpose(
            [
                np.minimum.reduceat(hashes32 * a, starts)
                for a in seeds.astype(np.uint32) | 1
            ]
        )
        # The low bits of a product depend only on the low bits of its factors, so rehash before truncating to b bits.
        minima = hash_pair(minima, seeds)

        bit_planes = np.packbits(
            [(minima >> bit & 1).astype(bool) for bit in range(self.bits)], axis=2
        )
        num_bands = self.permutations // self.band_rows
        band_keys = (
            minima[:, : num_bands * self.band_rows]
            .reshape(len(texts), num_bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
        return [
            pa.array(sizes),
            pack(digests.ravel(), 2 * row_offsets),
            pack(
                bit_planes.transpose(1, 0, 2).ravel(),
                self.bits * self.permutations // 8 * row_offsets,
            ),
            pa.ListArray.from_arrays(num_bands * row_offsets, band_keys.ravel()),
        ]

    def estimate(
        self,
        signatures: pa.Array | pa.ChunkedArray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of every (left, right) pair by counting mismatched b-bit min-hashes."""
        bit_planes = unpack(signatures, np.uint64)[0].reshape(
            len(signatures), self.bits, -1
        )
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for word in bit_planes.transpose(2, 1, 0):
            mismatch_bits = np.zeros(mismatches.shape, np.uint64)
            for plane in word:
                mismatch_bits |= plane[left, None] ^ plane[right]
            mismatches += np.bitwise_count(mismatch_bits)
        return self._corrected((self.permutations - mismatches) / self.permutations)

    def confirm(
        self, texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check every (left, right) pair's exact Jaccard similarity against the threshold, in integer arithmetic."""
        shingles, sizes = self.shingle_sets(texts)
        intersections = _intersection_sizes(shingles, sizes, left, right)
        numer, denom = self.threshold_ratio
        return intersections * (denom + numer) >= numer * (
            sizes[left, None] + sizes[right]
        )

    def _corrected(self, match_rate):
        """Convert a match rate to a Jaccard estimate, correcting for b-bit collisions between different min-hashes."""
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shared shingles in column chunks."""
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    cols = counts_to_offsets(doc_freq > 1)[shingle_ids[is_shared]]
    intersections = np.zeros((len(left), len(right)), np.int64)
    num_shared = np.count_nonzero(doc_freq > 1)
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, num_shared, chunk_width):
        in_chunk = (cols >= start) & (cols < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], cols[in_chunk] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int32)
    return intersections
