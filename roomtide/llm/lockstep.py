"""Align two tokenizations of a batch of texts using a two-pointer merge vectorized with NumPy."""

from dataclasses import dataclass

import numpy as np

# An iteration costs nearly the same for one text as for a thousand, so split long texts to avoid stragglers.
_TOKENS_PER_SEGMENT = 512


@dataclass(frozen=True)
class TokenAlignment:
    """Batch indices of overlapping token pairs in text order. `is_cut` marks pairs that end at the same byte."""

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray
) -> TokenAlignment:
    """Align two token sequences, given their end offsets in the concatenated texts.

    Each iteration emits the current token pair of every segment, advances the pointers whose tokens end first, and
    drops finished segments. The sum of the two pointers is strictly increasing, so it is used to order the pairs.
    """
    segment_ends = _segment_ends(a_ends, b_ends, text_ends)
    a_bounds, b_bounds = (
        np.searchsorted(ends, segment_ends, "right") for ends in (a_ends, b_ends)
    )
    state = np.stack([a_bounds[:-1], b_bounds[:-1], a_bounds[1:]])
    a_indices = np.full(len(a_ends) + len(b_ends), -1)
    is_shared_boundary = np.zeros(len(a_indices), bool)
    while state.size:
        a, b, a_stop = state
        a_end, b_end, slot = a_ends[a], b_ends[b], a + b
        a_indices[slot], is_shared_boundary[slot] = a, a_end == b_end
        a += a_end <= b_end
        b += b_end <= a_end
        state = state.compress(a < a_stop, axis=1)
    slots = np.flatnonzero(a_indices >= 0)
    return TokenAlignment(
        a_indices[slots], slots - a_indices[slots], is_shared_boundary[slots]
    )


def _segment_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return segment boundary offsets, splitting long texts where both tokenizations have a token boundary."""
    candidates = a_ends[_TOKENS_PER_SEGMENT::_TOKENS_PER_SEGMENT]
    shared_boundaries = candidates[
        b_ends[np.searchsorted(b_ends, candidates)] == candidates
    ]
    return np.unique(np.concatenate([[0], text_ends, shared_boundaries]))
