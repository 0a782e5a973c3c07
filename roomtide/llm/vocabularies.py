"""A common interface over tokenizer libraries that also exposes the bytes of each token."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from roomtide.llm.arrays import byte_view, pack
from roomtide.llm.tokenizer import unicode_to_bytes, load_encoder

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer whose `encode` prefixes each text with a space and returns concatenated ids and per-text counts."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    token_bytes: pa.Array

    def __len__(self) -> int:
        return len(self.token_bytes)


def with_leading_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(" ", texts, "")


def load_byte_level_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Vocabulary:
    """Load a byte-level `tokenizers` vocabulary file, by default the one in `TOKENIZER_DIR`."""
    encoder = load_encoder(spark, path, special_tokens=False)
    byte_decoder = unicode_to_bytes()

    def decode_token(token: str) -> bytes:
        return (
            bytes(map(byte_decoder.get, token))
            if byte_decoder.keys() >= set(token)
            else token.encode()
        )

    tokens = map(encoder.tokenizer.value.id_to_token, range(encoder.vocabulary_size))
    token_bytes = pa.array([decode_token(token or "") for token in tokens])
    return Vocabulary(
        lambda texts: encoder.encode(with_leading_space(texts)), token_bytes
    )


def load_sentencepiece_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Vocabulary:
    """Load a SentencePiece model that adds its own leading space, by default the one in `TOKENIZER_DIR`.

    Each distinct word in a batch is encoded only once, unless some piece spans a word and the space after it.
    """
    model = SentencePieceProcessor(
        model_file=str(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL)
        )
    )
    broadcast_model = spark.sparkContext.broadcast(model)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    token_bytes = [decode_token(token_id) for token_id in range(model.vocab_size())]
    spans_words = any(re.search(b"[^ ] ", piece) for piece in token_bytes)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments, text_offsets = (
            (texts, np.arange(len(texts) + 1))
            if spans_words
            else _split_after_words(texts)
        )
        distinct = segments.dictionary_encode()
        encoded = broadcast_model.value.encode(
            distinct.dictionary.to_pylist(), num_threads=1
        )
        ids = pa.array(encoded, pa.list_(pa.uint32())).take(distinct.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[text_offsets])

    return Vocabulary(encode, pa.array(token_bytes))


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on the first space after each word, which the model adds back. Return the segments and per-text offsets."""
    data, offsets = byte_view(with_leading_space(texts))
    is_space = data == 0x20
    is_boundary = np.concatenate([[False], is_space[1:] & ~is_space[:-1], [False]])
    # Splitting on a trailing space would leave an empty segment, for which the model adds no leading space.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pack(data[~is_boundary[:-1]], boundaries - np.arange(len(boundaries)))
    return segments.view(pa.string()), np.searchsorted(boundaries, offsets)
