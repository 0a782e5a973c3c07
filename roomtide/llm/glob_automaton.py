"""Match strings against many globs at once with a bit-parallel automaton.

Implements Shift-And (Baeza-Yates and Gonnet, CACM 1992): every position in every pattern is one bit of a multiword
state, and one shift and two masks advance all patterns by a byte. Running time is independent of wildcard nesting.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm.arrays import byte_view, counts_to_offsets

_STATE_WORDS_PER_BATCH = 1 << 17
_UTF8_CONTINUATION = (np.arange(256) >> 6 == 2).astype(np.intp)


class GlobAutomaton:
    """Finds the first glob in a list that fully matches a string.

    Bitmasks are partitioned into banks of `bank_words` 64-bit words, or more if a single glob requires it, and use one
    bit per pattern position and distinct pattern byte. A glob is only tested against strings that share its key, so
    each string is only run through the banks for its keys.
    """

    def __init__(
        self,
        globs: Sequence[str],
        keys: Sequence[str] | None = None,
        bank_words: int = 16,
    ):
        data, offsets = byte_view(pa.array(globs, pa.string()))
        step_offsets = counts_to_offsets(data != ord("*"))
        sizes = np.diff(step_offsets[offsets]) + 1
        self.words = max(
            min(bank_words, sizes.sum() // 64 + 1), sizes.max(initial=0) // 64 + 1
        )

        encoded_keys = pa.array(
            keys or [""] * len(globs), pa.string()
        ).dictionary_encode()
        self.keys = encoded_keys.dictionary
        key_ids = encoded_keys.indices.to_numpy()
        bank_ids = _assign_banks(
            np.argsort(key_ids, kind="stable"), sizes, 64 * self.words
        )
        self.first_bank, self.last_bank = np.full(len(self.keys), len(globs)), np.zeros(
            len(self.keys), np.int64
        )
        np.minimum.at(self.first_bank, key_ids, bank_ids)
        np.maximum.at(self.last_bank, key_ids, bank_ids)

        # The stable sort preserves glob order within a bank, so the lowest accepting bit is the bank's first match.
        self.in_order = np.argsort(bank_ids, kind="stable")
        banks = bank_ids[self.in_order]
        bit_offsets = counts_to_offsets(sizes[self.in_order])[:-1]
        self.first_positions = (
            64 * self.words * banks
            + bit_offsets
            - bit_offsets[np.searchsorted(banks, banks)]
        )
        starts = self.first_positions[np.argsort(self.in_order)]
        self.shape = bank_ids.max(initial=0) + 1, self.words
        self.start, self.accept = self._mask(starts), self._mask(starts + sizes - 1)
        self._add_transitions(
            data,
            step_offsets[1:]
            + np.repeat(starts - step_offsets[offsets[:-1]], np.diff(offsets)),
        )

    def first_matches(self, strings: pa.Array, *keys: pa.Array) -> np.ndarray:
        """Return the index of each string's first matching glob, or -1. Every string implicitly has the empty key."""
        data, offsets = byte_view(strings)
        lengths = np.diff(offsets)
        lookup_keys = pa.concat_arrays([pa.repeat("", len(strings)), *keys])
        key_ids = pc.index_in(lookup_keys, self.keys).fill_null(-1).to_numpy()
        row_ids = np.flatnonzero(key_ids >= 0) % len(strings)
        key_ids = key_ids[key_ids >= 0]
        longest_first = np.argsort(-lengths[row_ids])
        row_ids = row_ids[longest_first]
        key_ids = key_ids[longest_first]

        scan_offsets = counts_to_offsets(
            self.last_bank[key_ids] - self.first_bank[key_ids] + 1
        )
        no_match = len(self.in_order)
        matches = np.full(len(strings), no_match)
        batch_size = max(_STATE_WORDS_PER_BATCH // self.words, 1)
        for batch_start in range(0, scan_offsets[-1], batch_size):
            scan_ids = np.arange(
                batch_start, min(batch_start + batch_size, scan_offsets[-1])
            )
            pair_ids = np.searchsorted(scan_offsets, scan_ids, "right") - 1
            rows = row_ids[pair_ids]
            banks = (
                self.first_bank[key_ids[pair_ids]] + scan_ids - scan_offsets[pair_ids]
            )
            states = self._run(data, offsets[rows], lengths[rows], banks)
            np.minimum.at(matches, rows, self._first_accepted(states, banks, no_match))
        return np.where(matches < no_match, matches, -1)

    def _mask(self, positions: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.shape, np.uint64)
        np.bitwise_or.at(
            mask.ravel(),
            positions // 64,
            np.uint64(1) << (positions % 64).astype(np.uint64),
        )
        return mask

    def _add_transitions(self, data: np.ndarray, positions: np.ndarray) -> None:
        """Build the transition masks.

        Bytes that are not a literal in any glob share two symbols: 0 if they start a UTF-8 character, and 1 if they
        are continuation bytes.
        """
        literal_bytes = np.setdiff1d(data, list(b"*?"))
        self.symbols = _UTF8_CONTINUATION.copy()
        self.symbols[literal_bytes] = 2 + np.arange(len(literal_bytes))
        star_mask, any_char_mask = (
            self._mask(positions[data == wildcard]) for wildcard in b"*?"
        )
        default_masks = any_char_mask, np.zeros_like(any_char_mask)
        literal_masks = (
            self._mask(positions[data == byte])
            | default_masks[_UTF8_CONTINUATION[byte]]
            for byte in literal_bytes
        )
        self.enter, self.stay = np.stack([*default_masks, *literal_masks]), np.stack(
            [star_mask, star_mask | any_char_mask]
        )

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        banks: np.ndarray,
    ) -> np.ndarray:
        """Run the automaton over all strings in lockstep and return their final states.

        Strings must be sorted by descending length, so that the active ones are always the leading rows.
        """
        states = self.start[banks]
        for offset, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            bank = banks[:num_active]
            input_bytes = data[starts[:num_active] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            self_loops = state & self.stay[_UTF8_CONTINUATION[input_bytes], bank]
            state[:] = (
                shifted & self.enter[self.symbols[input_bytes], bank] | self_loops
            )
        return states

    def _first_accepted(
        self, states: np.ndarray, banks: np.ndarray, no_match: int
    ) -> np.ndarray:
        accepted = states & self.accept[banks]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        position = 64 * (banks * self.words + word_index) + np.bitwise_count(
            ~bits & (bits - 1)
        )
        return np.where(
            bits != 0,
            self.in_order[np.searchsorted(self.first_positions, position, "right") - 1],
            no_match,
        )


def _assign_banks(order: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each glob's bank index, using next-fit bin packing in the given order."""
    banks = np.empty(len(sizes), np.int64)
    bank = 0
    used_bits = 0
    for glob_index, size in zip(order.tolist(), sizes[order].tolist()):
        if used_bits + size > capacity:
            bank, used_bits = bank + 1, 0
        banks[glob_index], used_bits = bank, used_bits + size
    return banks
