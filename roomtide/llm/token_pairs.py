"""Count linked token id pairs between two tokenizers, and score each text by the frequency of its links."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from roomtide.llm.arrays import counts_to_offsets, portions, runs, unpack
from roomtide.llm.frames import columns_except, save, with_computed_columns
from roomtide.llm.token_alignment import TokenizerPair
from roomtide.session import default_settings

_TALLIES_PER_TASK = 1 << 21
_PORTION_BYTES, _PORTION_ROWS = 1 << 20, 1 << 16
# Limit memory use: each row holds kilobytes of pairs, and Spark keeps several copies of batches of thousands of rows.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def count_pairs(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per linked `a_id` and `b_id`, with its link `count` across all `pairs` and an `is_best` flag.

    `is_best` marks the most frequent pair for each `b_id`, including ties. Duplicate rows are each counted, nulls have
    no links, and empty input gives empty output. Map-side pre-aggregation keeps common pairs from skewing the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty((2, 0), np.int64)
        for batch in batches:
            batch_codes, batch_counts = np.unique(
                unpack(batch["pairs"], tokenizers.code_type)[0], return_counts=True
            )
            codes, counts = _sum_counts_by_code(
                np.append(codes, batch_codes.astype(np.int64)),
                np.append(counts, batch_counts),
            )
            if len(codes) > _TALLIES_PER_TASK:
                yield pa.record_batch({"code": codes, "count": counts})
                codes, counts = codes[:0], counts[:0]
        yield pa.record_batch({"code": codes, "count": counts})

    partial_counts = aligned.select("pairs").mapInArrow(
        count_partition, "code long, count long"
    )
    id_exprs = (
        f"int(code div {len(tokenizers.b)}) AS a_id",
        f"int(code % {len(tokenizers.b)}) AS b_id",
    )
    totals = partial_counts.groupBy("code").agg(F.sum("count").alias("count"))
    counts = _save_in_small_batches(totals.selectExpr(*id_exprs, "count"))
    # Safe to broadcast: at most one row per vocabulary id.
    max_counts = broadcast(counts.groupBy("b_id").agg(F.max("count").alias("highest")))
    return counts.join(max_counts, "b_id").selectExpr(
        "a_id", "b_id", "count", "count = highest AS is_best"
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    tokenizers: TokenizerPair,
    *,
    max_shared_pairs: int = 1 << 21,
) -> DataFrame:
    """Replace `pairs` with `n_best`, the number of links flagged best in `counts`, and `count_sum`, all links' total.

    Up to `max_shared_pairs` of the most frequent pairs are broadcast, at 13 to 17 bytes each. The rest are looked up
    with a join, which has no hot keys because those pairs are rare. The threshold does not affect the result.
    Scored rows are materialized eagerly, so memory use does not depend on the caller's downstream operations.

    Pairs missing from `counts` have a count of 0, and rows without links get zeros. Duplicate rows are preserved and
    empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    counts_by_code = counts.selectExpr(
        f"bigint(a_id) * {len(tokenizers.b)} + b_id AS code", "count", "is_best"
    )
    threshold = _broadcast_count_threshold(counts, max_shared_pairs)
    frequent = (
        counts_by_code.filter(col("count") >= threshold).toArrow().sort_by("code")
    )
    # Append a sentinel entry of zeros for pairs that are not broadcast.
    columns = zip(frequent.columns, (tokenizers.code_type, np.int64, bool))
    lookup = [
        np.append(values.to_numpy(), 0).astype(dtype) for values, dtype in columns
    ]
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(lookup)

    def score_chunk(pairs: pa.Array) -> list[pa.Array]:
        (codes, sizes), (lookup_codes, count, is_best) = (
            unpack(pairs, tokenizers.code_type),
            broadcast_lookup.value,
        )
        indices = _lookup_code_indices(codes, lookup_codes)
        bounds = counts_to_offsets(sizes)
        is_rare = indices == len(lookup_codes) - 1
        rare = pa.ListArray.from_arrays(
            counts_to_offsets(is_rare)[bounds].astype(np.int32),
            codes[is_rare].astype(np.int64),
        )
        return [
            *(
                pa.array(np.diff(counts_to_offsets(values[indices])[bounds]))
                for values in (is_best, count)
            ),
            rare,
        ]

    def score_batch(pairs: pa.Array) -> list[pa.Array]:
        scored = map(score_chunk, portions(pairs, _PORTION_BYTES, _PORTION_ROWS))
        return [pa.concat_arrays(parts) for parts in zip(*scored)]

    # The placeholder field keeps the struct non-empty when there are no pass-through columns.
    passthrough = struct(
        lit(0).alias("pairs"),
        *columns_except(aligned, ["pairs", "n_best", "count_sum"]),
    )
    nested = aligned.select(passthrough.alias("box"), "pairs")
    scored = with_computed_columns(
        nested,
        col("pairs"),
        score_batch,
        "n_best long, count_sum long, rare array<long>",
    ).drop("pairs")
    scored = _save_in_small_batches(
        scored.withColumn("row", monotonically_increasing_id())
    )
    if threshold:
        scored = _join_rare_link_scores(
            scored, counts_by_code.filter(col("count") < threshold)
        )
    return scored.select("box.*", "n_best", "count_sum").drop("pairs")


def _save_in_small_batches(df: DataFrame) -> DataFrame:
    with default_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return save(df)


def _broadcast_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two reached by at most `max_pairs` counts, or 0 if all pairs fit in that limit."""
    histogram = counts.groupBy(length(F.bin("count"))).agg(F.count("*")).collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return 2**bit_length
    return 0


def _join_rare_link_scores(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    links = scored.select("row", explode("rare").alias("code")).join(
        rare_counts, "code"
    )
    rare_scores = links.groupBy("row").agg(
        count_if("is_best").alias("more_n_best"), F.sum("count").alias("more_count_sum")
    )
    totals = {
        name: col(name) + zeroifnull(f"more_{name}") for name in ("n_best", "count_sum")
    }
    return scored.join(rare_scores, "row", "left").withColumns(totals)


def _lookup_code_indices(codes: np.ndarray, lookup_codes: np.ndarray) -> np.ndarray:
    """Return each code's index in `lookup_codes`, or the last index if missing. Only distinct codes are searched."""
    encoded = pa.array(codes).dictionary_encode()
    unique_codes = encoded.dictionary.to_numpy()
    positions = np.searchsorted(lookup_codes[:-1], unique_codes)
    return np.where(
        lookup_codes[positions] == unique_codes, positions, len(lookup_codes) - 1
    )[encoded.indices.to_numpy()]


def _sum_counts_by_code(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    starts, _ = runs(codes[order])
    return codes[order[starts]], np.add.reduceat(counts[order], starts)
