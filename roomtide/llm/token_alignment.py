"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Two tokens are linked if their byte ranges overlap. Boundaries shared by both tokenizations split the tokens into
groups that decode to the same bytes. This alignment is needed to transfer labels or logits between models.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomtide.llm.arrays import byte_view, counts_to_offsets, pack, portions
from roomtide.llm.frames import valid_utf8_text, with_computed_columns
from roomtide.llm.lockstep import merge_in_lockstep
from roomtide.llm.vocabularies import Vocabulary, with_leading_space

OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "cuts": "array<int>",
    "groups": "string",
    "pairs": "binary",
}
_COUNT_COLUMN_TYPES = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "long")

# The separator after an id in `groups`: within a side, after A's side, after B's side, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
_PORTION_BYTES, _PORTION_ROWS = 1 << 20, 8192


@dataclass(frozen=True)
class TokenizerPair:
    """Two vocabularies. A pair of token ids is encoded as `a_id * len(b) + b_id`."""

    a: Vocabulary
    b: Vocabulary

    @property
    def code_type(self) -> str:
        return "<u4" if len(self.a) * len(self.b) <= 2**32 else "<u8"


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = ("a_ids", "b_ids", "links"),
    *,
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with both tokenizers and align the results.

    Adds `n_a`, `n_b`, `n_groups`, `n_links` and the requested `outputs`:

    - `a_ids`, `b_ids`: the token ids. Special token strings are treated as plain text.
    - `links`: the positions of each pair of overlapping tokens, in text order.
    - `cuts`: the end byte offset of each group, including the leading space.
    - `groups`: the token ids of all groups, formatted as `a1,a2|b1;a3|b2,b3`.
    - `pairs`: the encoded id pair of each link, packed for `count_pairs` and `score_links`.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has no tokens: its
    counts are 0 and its outputs are empty. Tokens that end at the same byte form a cut; tokens that are only adjacent
    are not linked.

    Requires no shuffle. Duplicate rows are preserved, empty input gives empty output, and other columns pass through
    unless an output column replaces them. A task needs memory on the order of 100 times its longest text.
    """
    if unknown := set(outputs) - OUTPUT_TYPES.keys():
        raise ValueError(
            f"outputs must be among {', '.join(OUTPUT_TYPES)}, not {', '.join(sorted(unknown))}"
        )
    fields = _COUNT_COLUMN_TYPES | {name: OUTPUT_TYPES[name] for name in outputs}

    def align_batch(texts: pa.Array) -> list[pa.Array]:
        columns = {name: [] for name in fields}
        for chunk in portions(
            texts.cast(pa.string()).fill_null(""), _PORTION_BYTES, _PORTION_ROWS
        ):
            alignment = _Alignment(chunk, tokenizers)
            for name, parts in columns.items():
                parts.append(getattr(alignment, name)())
        return [pa.concat_arrays(parts) for parts in columns.values()]

    return with_computed_columns(
        docs,
        valid_utf8_text(text),
        align_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
    )


@dataclass(frozen=True)
class _Tokens:
    """The flattened tokens of a batch of texts: token ids, end byte offsets and per-text token offsets."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(
        cls, texts: pa.Array, vocabulary: Vocabulary
    ) -> tuple["_Tokens", np.ndarray]:
        """Tokenize `texts`, returning the tokens and a mask of the texts that round-trip losslessly."""
        ids, counts = vocabulary.encode(texts)
        (decoded, offsets), bounds = byte_view(
            vocabulary.token_bytes.take(ids)
        ), counts_to_offsets(counts)
        is_lossless = pc.equal(
            pack(decoded, offsets[bounds]), with_leading_space(texts).cast(pa.binary())
        )
        return cls(ids, offsets[1:], bounds), is_lossless.to_numpy(zero_copy_only=False)

    def only(self, text_mask: np.ndarray) -> "_Tokens":
        if text_mask.all():
            return self
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return _Tokens(
            self.ids[token_mask],
            np.cumsum(np.diff(self.ends, prepend=0)[token_mask]),
            counts_to_offsets(counts * text_mask),
        )


class _Alignment:
    """The token alignment of a batch of texts, with one method per output column."""

    def __init__(self, texts: pa.Array, tokenizers: TokenizerPair):
        (a, a_is_lossless), (b, b_is_lossless) = _Tokens.read(
            texts, tokenizers.a
        ), _Tokens.read(texts, tokenizers.b)
        sizes = pc.binary_length(texts).to_numpy()
        has_tokens = a_is_lossless & b_is_lossless & (sizes > 0)
        self._tokenizers = tokenizers
        self._a = a.only(has_tokens)
        self._b = b.only(has_tokens)
        self._links = merge_in_lockstep(
            self._a.ends, self._b.ends, counts_to_offsets((sizes + 1) * has_tokens)
        )
        self._cut_links = np.flatnonzero(self._links.is_cut)
        self._link_bounds = np.searchsorted(self._links.a, self._a.bounds)
        self._group_bounds = np.searchsorted(self._cut_links, self._link_bounds)

    def n_a(self) -> pa.Array:
        return pa.array(np.diff(self._a.bounds))

    def n_b(self) -> pa.Array:
        return pa.array(np.diff(self._b.bounds))

    def n_groups(self) -> pa.Array:
        return pa.array(np.diff(self._group_bounds))

    def n_links(self) -> pa.Array:
        return pa.array(np.diff(self._link_bounds))

    def a_ids(self) -> pa.Array:
        return _to_list_array(self._a.ids.astype(np.int32), self._a.bounds)

    def b_ids(self) -> pa.Array:
        return _to_list_array(self._b.ids.astype(np.int32), self._b.bounds)

    def links(self) -> pa.Array:
        sides = (self._links.a, self._a), (self._links.b, self._b)
        positions = [
            _to_relative_positions(indices, tokens.bounds, self._link_bounds)
            for indices, tokens in sides
        ]
        return _to_list_array(
            pa.StructArray.from_arrays(positions, ["a", "b"]), self._link_bounds
        )

    def cuts(self) -> pa.Array:
        ends = self._a.ends[self._links.a[self._cut_links]]
        text_starts = np.append(0, self._a.ends)[self._a.bounds]
        return _to_list_array(
            _to_relative_positions(ends, text_starts, self._group_bounds),
            self._group_bounds,
        )

    def pairs(self) -> pa.Array:
        a_ids = self._a.ids[self._links.a].astype(self._tokenizers.code_type)
        return pack(
            a_ids * len(self._tokenizers.b) + self._b.ids[self._links.b],
            self._link_bounds,
        )

    def groups(self) -> pa.Array:
        last_tokens = np.column_stack(
            [self._links.a[self._cut_links], self._links.b[self._cut_links]]
        )
        side_sizes = np.diff(last_tokens, axis=0, prepend=-1).ravel()
        is_b = np.repeat(np.tile([False, True], len(last_tokens)), side_sizes)
        ids = np.empty(len(is_b), np.uint32)
        ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = self._a.ids, self._b.ids

        side_ends = np.cumsum(side_sizes) - 1
        bounds = self._a.bounds + self._b.bounds
        separator_ids = np.zeros(len(ids), np.uint32)
        for separator_id, positions in enumerate(
            (side_ends[::2], side_ends[1::2], bounds[bounds > 0] - 1), start=1
        ):
            separator_ids[positions] = separator_id
        id_strings = pa.array(
            np.arange(max(len(self._tokenizers.a), len(self._tokenizers.b)))
        ).cast(pa.string())
        labels = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in _SEPARATORS]
        )
        serialized, offsets = byte_view(
            labels.take(separator_ids * len(id_strings) + ids)
        )
        return pack(serialized, offsets[bounds]).view(pa.string())


def _to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _to_relative_positions(
    positions: np.ndarray, text_starts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return (positions - np.repeat(text_starts[:-1], np.diff(bounds))).astype(np.int32)
