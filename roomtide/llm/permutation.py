"""A keyed pseudorandom permutation of 0 .. size-1 that any task can evaluate and invert without a lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np

from roomtide.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest even bit width that covers `size`, reapplied to out-of-range outputs.

    This is cycle-walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002) and takes at most four
    iterations on average. It is intended for shuffling and is not cryptographically secure.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._step_keys())

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only values from 0 to {self.size - 1} have a place")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mix64(right + key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
