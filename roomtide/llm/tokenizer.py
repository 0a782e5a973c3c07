"""Batch tokenization using a Hugging Face `tokenizers` vocabulary file."""

import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomtide.llm.arrays import byte_view, counts_to_offsets, pack, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on very long spans without a word boundary.
_MAX_FAST_WORD_LENGTH = 1 << 16


@dataclass(frozen=True)
class Encoder:
    """Batch encoder that produces the same token ids as `tokenizers` with `add_special_tokens=False`.

    In plain byte-level BPE no token crosses a word boundary, so each distinct word in a batch is encoded once, using
    `tiktoken` with the same merges, which is several times faster. Any other tokenizer is called directly.
    """

    vocabulary_size: int
    tokenizer: Broadcast
    word_engine: Broadcast | None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        if self.word_engine is None:
            ids = [self._encode_plainly(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        data, offsets = byte_view(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack(data, boundaries).dictionary_encode()
        ids, starts = self._encode_words(words.dictionary)
        word_idx = words.indices.to_numpy()
        counts = np.diff(starts)[word_idx]
        return ids[concat_ranges(starts[word_idx], counts)], np.diff(
            counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of space-separated words in one call each, then recover per-word offsets from token lengths."""
        encoding, token_lengths = self.word_engine.value
        data, offsets = byte_view(words)
        is_long = np.diff(offsets) > _MAX_FAST_WORD_LENGTH
        breaks = np.flatnonzero(
            ~_word_boundary_mask(data)[offsets]
            | np.append(is_long, False)
            | np.append(False, is_long)
        )
        chunks = [np.empty(0, np.uint32)]
        for start, end in itertools.pairwise(breaks.tolist()):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            use_tiktoken = not is_long[start]
            chunks.append(
                encoding.encode_to_numpy(text, allowed_special="all")
                if use_tiktoken
                else self._encode_plainly(text)
            )
        ids = np.concatenate(chunks)
        return ids, np.searchsorted(counts_to_offsets(token_lengths[ids]), offsets)

    def _encode_plainly(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.value.encode(text, add_special_tokens=False).ids, np.uint32
        )


def load_encoder(
    spark: SparkSession, path: str | None = None, *, special_tokens: bool = True
) -> Encoder:
    """Load a vocabulary file, by default the one in `TOKENIZER_DIR`, and broadcast it to the executors.

    If `special_tokens` is false, special token strings in the input are encoded as ordinary text.
    """
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_bytes()
    )
    config["added_tokens"] = [
        token
        for token in config["added_tokens"]
        if special_tokens or not token["special"]
    ]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    broadcast = spark.sparkContext.broadcast
    word_engine = (
        broadcast(_build_tiktoken_encoding(config, vocab_size))
        if _is_plain_byte_bpe(config)
        else None
    )
    return Encoder(vocab_size, broadcast(tokenizer), word_engine)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that token ids depend only on the standard pre-tokenizer and on merges whose ids follow merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [config.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if any(unsupported) or not unicode_to_bytes().keys() <= model["vocab"].keys():
        return False
    merge_ids = (
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    )
    return all(prev_id < next_id for prev_id, next_id in itertools.pairwise(merge_ids))


def _build_tiktoken_encoding(
    config: dict, vocab_size: int
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the vocabulary as a `tiktoken` encoding, along with the byte length of each token."""
    byte_decoder = unicode_to_bytes()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"]
    ranks = {
        bytes(map(byte_decoder.get, token)): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
    token_lengths = np.zeros(vocab_size, np.int32)
    token_lengths[[*ranks.values(), *added_tokens.values()]] = [
        *map(len, ranks),
        *(len(token.encode()) for token in added_tokens),
    ]
    return (
        tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        ),
        token_lengths,
    )


def unicode_to_bytes() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {chr(256 + i): byte for i, byte in enumerate(non_printable)}


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, marking spaces that definitely follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before_spaces = np.flatnonzero(data[1:] == 0x20)
    is_boundary[before_spaces[~_IS_WHITESPACE_END_BYTE[data[before_spaces]]] + 1] = True
    return is_boundary
