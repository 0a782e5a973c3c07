"""Vectorized 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roomtide.llm.arrays import (
    byte_view,
    hash_pair,
    concat_ranges,
    mix64,
    sliding_integers,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts: each word's hash and byte offset, and the word count per text."""

    hashes: np.ndarray
    byte_starts: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = byte_view(texts)
    in_word = np.concatenate(
        [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Words(
        _hash_spans(data, starts, ends - starts),
        starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word. N-grams that run past the end wrap around."""
    ngram_size = 1
    while ngram_size < n:
        step = min(ngram_size, n - ngram_size)
        hashes = hash_pair(hashes, np.roll(hashes, -step))
        ngram_size += step
    return hashes


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Most words fit in one block; all remaining blocks are hashed in one pass."""
    blocks = sliding_integers(data, 8)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[word_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, hash_pair(mix64(tail_blocks), block_offsets.view(np.uint64))
    )
    return hashes
