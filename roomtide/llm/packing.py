"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed word counts are randomly projected to a few dimensions. Documents are sorted along a Hilbert
curve through that space, which preserves locality, then concatenated and split into sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from roomtide.llm.arrays import portions, mix64
from roomtide.llm.frames import column, valid_utf8_text
from roomtide.llm.token_stream import encode_in_order, build_chunk_schema
from roomtide.llm.tokenizer import Encoder
from roomtide.llm.words import split_words

_BUCKET_BITS = 10
_DOCUMENT_BATCH_SIZE = 1024


def pack_by_hilbert_order(
    docs: DataFrame,
    encoder: Encoder,
    *,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
    copy: str | None = None,
) -> DataFrame:
    """Return one row per document chunk. Sequences are numbered from 0 in Hilbert order; all but the last are full.

    Each chunk has `doc_id`, `copy`, `curve_key`, its `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` within that sequence, and its token `ids` as little-endian uint32. If `copy` names a
    column that numbers a document's copies, rows are sorted by it first, which keeps the copies apart.

    Every document ends with `end_id`. A null or empty text yields only that token, and a long text spans sequences.
    Every row is packed, including duplicates and rows with a null id. Ties on `curve_key` are broken by id, then by a
    hash of the text. Empty input returns no chunks, and other columns are ignored.
    """
    rows = docs.select(
        column(doc_id).alias("doc_id"),
        (column(copy) if copy else lit(0)).cast("long").alias("copy"),
        curve_key(column(text), dimensions).alias("curve_key"),
        valid_utf8_text(text).alias("text"),
    )
    stream, layout = encode_in_order(
        rows, ["copy", "curve_key", "doc_id"], encoder, end_id, sequence_length
    )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                yield layout.cut(batch.slice(start, _DOCUMENT_BATCH_SIZE), "<u4")

    return stream.mapInArrow(split_into_chunks, build_chunk_schema(stream))


def curve_key(text: Column, dimensions: int) -> Column:
    """Return a text's Hilbert index. It depends only on that text, so no corpus statistics are needed."""
    if not 1 <= dimensions <= 16:
        raise ValueError("the curve has between 1 and 16 dimensions")
    bits = min(62 // dimensions, 20)

    @arrow_udf("long")
    def hilbert_key(texts: pa.Array) -> pa.Array:
        points = np.concatenate(
            [_random_projection(batch, dimensions) for batch in portions(texts)]
        )
        # Projections are roughly normal, so a logistic approximation of the normal CDF spreads them evenly on the grid.
        coords = (2**bits - 1) / (1 + np.exp(-1.7 * points))
        return pa.array(hilbert_index(coords.round().astype(np.int64), bits))

    return hilbert_key(text.cast("string"))


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _random_projection(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Project L2-normalized hashed word counts onto random sign vectors. Integer sums are exact in any order."""
    words = split_words(texts)
    row_offsets = np.repeat(np.arange(len(texts)) << _BUCKET_BITS, words.counts)
    buckets = row_offsets | (words.hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    vectors = (
        np.bincount(buckets, minlength=len(texts) << _BUCKET_BITS)
        .reshape(len(texts), -1)
        .astype(float)
    )
    random_bits = mix64(
        np.arange(1, 1 + (dimensions << _BUCKET_BITS), dtype=np.uint64)
    ).reshape(-1, dimensions)
    signs = np.where(random_bits & 1, 1.0, -1.0)
    return (
        vectors
        @ signs
        / np.sqrt(np.maximum(np.einsum("tb,tb->t", vectors, vectors), 1))[:, None]
    )
