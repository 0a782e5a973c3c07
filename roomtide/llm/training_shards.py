"""Write and read pre-shuffled binary shards of token ids for sequential reading during training.

    <path>/shard-00000012.bin    fixed-length sequences of little-endian token ids, with no header
    <path>/index/                Parquet index mapping each slot to its sequence and documents
    <path>/manifest.json         written last; the output is incomplete without it

A keyed permutation assigns each sequence a slot, and each shard holds a contiguous range of slots. A slot's file and
byte offset can therefore be computed by division, and a trainer only needs the slot number to resume.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from roomtide.llm.arrays import counts_to_offsets, pack, runs, unpack
from roomtide.llm.frames import column, valid_utf8_text, with_write_settings
from roomtide.llm.permutation import FeistelPermutation
from roomtide.llm.token_stream import StreamLayout, encode_in_order
from roomtide.llm.tokenizer import Encoder
from roomtide.session import shuffle_partitions
from roomtide.sources import files

_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, doc_ids array<long>"

# Hadoop URI schemes that PyArrow also supports, mapped to their PyArrow equivalents.
_HADOOP_TO_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    scheme: scheme for scheme in ("abfs", "abfss", "file", "gs", "hdfs", "s3", "viewfs")
}


@dataclass(frozen=True)
class Manifest:
    sequences: int
    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    *,
    key: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_sequences: int = 2048,
    num_passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Concatenate documents in id order, split them into sequences, and write the sequences shuffled by `key`.

    `path` must be new or empty and is resolved by Spark; a path that PyArrow cannot access is rejected up front. Shards
    are written in `num_passes` passes, so only a fraction of the tokens is shuffled at a time. Returns the index: each
    `slot` with its `shard`, `byte_offset`, `sequence_id`, `n_tokens` and `doc_ids`. The same rows and key produce
    byte-identical shards.

    Every document is terminated by `end_id`, which also pads the last sequence. A null or empty text produces only that
    token, and a long text spans multiple sequences. Rows are not deduplicated. Null ids sort first, and ties are broken
    by a hash of the text. Empty input produces a manifest with zero shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    uri = _create_output_dir(spark, path)
    if files.count_files(spark, path, "*"):
        raise FileExistsError(f"{path} is not empty")
    input_df = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        valid_utf8_text(text_col).alias("text"),
    )
    stream, layout = encode_in_order(
        input_df, ["doc_id"], encoder, end_id, sequence_length
    )
    manifest = Manifest(
        layout.sequences,
        layout.tokens,
        sequence_length,
        shard_sequences,
        layout.dtype,
        end_id,
        key,
    )

    num_shards = max(manifest.shards, 1)
    shards_per_pass = -(-num_shards // num_passes)
    for first_shard in range(0, num_shards, shards_per_pass):
        chunks = _partition_chunks_by_shard(
            range(first_shard, first_shard + shards_per_pass), stream, layout, manifest
        )
        index = chunks.groupBy("shard").applyInArrow(
            lambda shard: _write_shard(shard, uri, manifest), _INDEX_SCHEMA
        )
        with with_write_settings(spark):
            index.write.mode("append").parquet(f"{path}/index")
    files.create_file(spark, f"{path}/manifest.json", json.dumps(asdict(manifest)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_training_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `slot` with its raw binary `ids`, for audits and statistics."""
    manifest = Manifest(**json.loads(files.read_file(spark, f"{path}/manifest.json")))
    if not manifest.shards:
        return spark.createDataFrame([], "slot long, ids binary")

    def split_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                positions = np.arange(len(data) // manifest.stride + 1)
                slots = shard * manifest.shard_sequences + positions[:-1]
                yield pa.record_batch(
                    {"slot": slots, "ids": pack(data, positions * manifest.stride)}
                )

    shard_files = spark.read.load(path, "binaryFile", pathGlobFilter="shard-*.bin")
    shard_id = regexp_extract("path", r"(\d+)\.bin$", 1).cast("long")
    return shard_files.select(shard_id.alias("shard"), "content").mapInArrow(
        split_sequences, "slot long, ids binary"
    )


def iterate_sequences(path: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking directly to `start_slot`. A path without a scheme is local."""
    manifest = read_manifest(path)
    file_system, root = FileSystem.from_uri(to_arrow_uri(path))
    first_shard, num_skipped = divmod(
        min(start_slot, manifest.sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.shards):
        with file_system.open_input_file(_shard_path(root, shard)) as shard_file:
            shard_file.seek(
                num_skipped * manifest.stride if shard == first_shard else 0
            )
            yield from np.frombuffer(shard_file.read(), manifest.dtype).reshape(
                -1, manifest.sequence_length
            )


def read_manifest(path: str) -> Manifest:
    file_system, root = FileSystem.from_uri(to_arrow_uri(path))
    with file_system.open_input_stream(f"{root}/manifest.json") as manifest_file:
        return Manifest(**json.loads(manifest_file.read()))


def to_arrow_uri(path: str) -> str:
    """Convert a local path or Hadoop URI to the equivalent PyArrow URI."""
    if not (scheme := urlsplit(path).scheme):
        return Path(path).absolute().as_uri()
    if scheme not in _HADOOP_TO_ARROW_SCHEMES:
        raise ValueError(
            f"shards cannot be kept on {scheme}; use one of {', '.join(sorted(_HADOOP_TO_ARROW_SCHEMES))}"
        )
    return _HADOOP_TO_ARROW_SCHEMES[scheme] + path[len(scheme) :]


def _create_output_dir(spark: SparkSession, path: str) -> str:
    """Create the directory through Spark, verify that PyArrow can find it, and return its PyArrow URI."""
    # Validate the scheme first, so an unsupported one is rejected even if Hadoop has no file system for it either.
    to_arrow_uri(path)
    uri = to_arrow_uri(files.qualify_path(spark, path))
    files.make_dirs(spark, path)
    file_system, root = FileSystem.from_uri(uri)
    if file_system.get_file_info(root).type != FileType.Directory:
        raise ValueError(f"PyArrow does not find the folder {path} at {uri}")
    return uri


def _partition_chunks_by_shard(
    shard_range: range, stream: DataFrame, layout: StreamLayout, manifest: Manifest
) -> DataFrame:
    permutation = FeistelPermutation(manifest.sequences, manifest.key)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = layout.cut(batch, layout.dtype).select(
                ["doc_id", "sequence_id", "offset", "ids"]
            )
            slot = permutation.forward(chunks["sequence_id"].to_numpy())
            shard = slot // manifest.shard_sequences
            assigned = chunks.append_column("slot", pa.array(slot)).append_column(
                "shard", pa.array(shard, pa.int32())
            )
            yield assigned.filter(
                (shard >= shard_range.start) & (shard < shard_range.stop)
            )

    schema = (
        "doc_id long, sequence_id long, offset long, ids binary, slot long, shard int"
    )
    return stream.mapInArrow(assign_slots, schema).repartitionById(
        shuffle_partitions(stream.sparkSession), "shard"
    )


def _write_shard(chunks: pa.Table, uri: str, manifest: Manifest) -> pa.Table:
    """Write one shard via a temporary file and rename, and return its index rows. Task retries are idempotent."""
    chunks = chunks.sort_by([("slot", "ascending"), ("offset", "ascending")])
    ids, lengths = unpack(chunks["ids"], manifest.dtype)
    starts, counts = runs(chunks["slot"].to_numpy())
    slots = chunks["slot"].to_numpy()[starts]
    token_counts = np.add.reduceat(lengths, starts)
    padded = np.insert(
        ids,
        np.repeat(np.cumsum(token_counts), manifest.sequence_length - token_counts),
        manifest.end_id,
    )

    file_system, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as temp_file:
        temp_file.write(pa.py_buffer(padded))
    file_system.move(temp_path, _shard_path(root, chunks["shard"][0].as_py()))
    return pa.table(
        {
            "slot": slots,
            "shard": slots // manifest.shard_sequences,
            "byte_offset": slots % manifest.shard_sequences * manifest.stride,
            "sequence_id": chunks["sequence_id"].take(starts),
            "n_tokens": token_counts,
            "doc_ids": pa.ListArray.from_arrays(
                counts_to_offsets(counts).astype(np.int32),
                chunks["doc_id"].combine_chunks(),
            ),
        }
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"
