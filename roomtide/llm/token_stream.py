"""Concatenate documents into one stream of token ids and split it into fixed-length sequences.

Documents are range-partitioned into roughly equal byte sizes. Each partition is tokenized independently with local
offsets, and a prefix sum of partition totals gives global offsets, so the stream is independent of the partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from roomtide.llm.arrays import counts_to_offsets, pack, portions, concat_ranges, unpack
from roomtide.llm.frames import part_offsets, save
from roomtide.llm.tokenizer import Encoder
from roomtide.session import shuffle_partitions

_ENCODED_SCHEMA = "place long, doc_tokens long, ids binary"
_CHUNK_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TEXT_BYTES_PER_BATCH = 3 << 20
_ROW_OVERHEAD_BYTES = 64
# Together these cap the sample at about two million keys. Beyond 8 TB, partitions grow in size rather than number.
_MOST_RANGES, _KEYS_PER_RANGE = 1 << 16, 32


@dataclass(frozen=True)
class StreamLayout:
    """The partition start offsets, token id dtype and sequence length of a token stream."""

    part_offsets: np.ndarray
    dtype: str
    sequence_length: int

    @property
    def tokens(self) -> int:
        return int(self.part_offsets[-1])

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    def cut(self, docs: pa.RecordBatch, dtype: str) -> pa.RecordBatch:
        """Split encoded documents at sequence boundaries, returning one row per chunk with its ids cast to `dtype`."""
        doc_starts = (
            self.part_offsets[docs["part"].to_numpy()] + docs["place"].to_numpy()
        )
        doc_ends = doc_starts + docs["doc_tokens"].to_numpy()
        counts = (
            (doc_ends - 1) // self.sequence_length
            - doc_starts // self.sequence_length
            + 1
        )
        doc_idx = np.repeat(np.arange(len(docs)), counts)
        sequence_ids = concat_ranges(doc_starts // self.sequence_length, counts)
        chunk_starts = np.maximum(
            doc_starts[doc_idx], sequence_ids * self.sequence_length
        )
        lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * self.sequence_length)
            - chunk_starts
        )
        passthrough = docs.drop_columns(["part", "place", "doc_tokens", "ids"]).take(
            doc_idx
        )
        chunk_columns = {
            "start": chunk_starts - doc_starts[doc_idx],
            "length": lengths,
            "doc_tokens": (doc_ends - doc_starts)[doc_idx],
            "sequence_id": sequence_ids,
            "offset": chunk_starts % self.sequence_length,
            "ids": pack(
                unpack(docs["ids"], self.dtype)[0].astype(dtype, copy=False),
                counts_to_offsets(lengths),
            ),
        }
        return pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | chunk_columns
        )


def encode_in_order(
    docs: DataFrame,
    sort_keys: Sequence[str],
    encoder: Encoder,
    end_id: int,
    sequence_length: int,
) -> tuple[DataFrame, StreamLayout]:
    """Replace `text` with its token ids plus `end_id`, and order the stream by `sort_keys`, then by text hash."""
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "a sequence holds at least one token, and ids are not negative"
        )
    dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            remaining = batch.drop_columns("text")
            for texts in portions(batch["text"], _TEXT_BYTES_PER_BATCH, len(batch)):
                rows = remaining[: len(texts)]
                remaining = remaining[len(texts) :]
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids.astype(dtype), np.cumsum(counts), end_id)
                offsets = counts_to_offsets(counts + 1)
                encoded = {
                    "place": position + offsets[:-1],
                    "doc_tokens": counts + 1,
                    "ids": pack(ids, offsets),
                }
                yield pa.record_batch(
                    dict(zip(rows.column_names, rows.columns)) | encoded
                )
                position += offsets[-1]

    sorted_docs = range_partition_by_size(
        docs.withColumn("text_hash", xxhash64("text")), [*sort_keys, "text_hash"]
    )
    schema = StructType(
        [*docs.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    stream = save(
        sorted_docs.drop("text_hash")
        .mapInArrow(encode_partition, schema)
        .withColumn("part", spark_partition_id())
    )
    return stream, StreamLayout(
        part_offsets(stream, col("doc_tokens")), dtype, sequence_length
    )


def range_partition_by_size(
    docs: DataFrame, keys: Sequence[str], range_bytes: int = 128 << 20
) -> DataFrame:
    """Sort rows into partitions of about `range_bytes` of `text`, using at least the session's shuffle partition count.

    Long texts cluster along a space-filling curve, so equal row counts would give skewed partitions. Boundaries instead
    come from a size-weighted sample, drawn by hashing `doc_id` and text. Only the sampled keys are computed twice.
    """
    row_bytes = zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES
    sort_key = struct(*keys)
    (total_bytes,) = docs.agg(zeroifnull(F.sum(row_bytes))).first()
    n_ranges = min(
        max(total_bytes // range_bytes + 1, shuffle_partitions(docs.sparkSession)),
        _MOST_RANGES,
    )
    stride = total_bytes // (n_ranges * _KEYS_PER_RANGE) + 1
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(stride)) < row_bytes
    )
    sampled_keys = sampled_docs.agg(sort_array(collect_list(sort_key)).alias("keys"))
    boundaries = sampled_keys.selectExpr(
        f"transform(sequence(0L, {n_ranges - 1}), n -> get(keys, int(n * size(keys) div {n_ranges})))"
    )

    # Binary search for the last boundary at or below each row's sort key.
    assigned = docs.withColumn("range", lit(0))
    for bit in reversed(range((n_ranges - 1).bit_length())):
        candidate = col("range") + (1 << bit)
        should_advance = get(boundaries.scalar(), candidate) <= sort_key
        assigned = assigned.withColumn(
            "range", when(should_advance, candidate).otherwise(col("range"))
        )
    return (
        assigned.repartitionById(n_ranges, "range")
        .sortWithinPartitions(*keys)
        .drop("range")
    )


def build_chunk_schema(stream: DataFrame) -> StructType:
    return StructType(
        [
            *stream.drop("part", "place", "doc_tokens", "ids").schema,
            *StructType.fromDDL(_CHUNK_SCHEMA),
        ]
    )
