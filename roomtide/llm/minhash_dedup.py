"""Group near-duplicate documents using b-bit MinHash.

Documents with identical shingle sets are collapsed into one. The rest are candidates if they share an LSH bucket.
Candidates are prefiltered on their packed signatures, and only those with a likely match are verified on their texts,
which are read from the corpus once. Buckets are never truncated and candidate pairs are never materialized as rows:

1. Documents that are in an oversized bucket only because of a shared template move to small buckets keyed by their
   rare shingles.
2. Each document is assigned to one neighbourhood (`cell`), keyed by the minimum id in any of its buckets. Small
   neighbourhoods are compared all-pairs. Large ones are split into overlapping random blocks, which connects a large
   cluster of near duplicates in linear time.
3. This yields resolved groups (`circle`), whose documents need no further comparison with each other. If a bucket spans
   several groups, the members outside its largest group, or its central members if those are fewer, are compared with
   the whole bucket in tiles of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from roomtide.llm.arrays import portions
from roomtide.llm.frames import column, columns_except, save, with_computed_columns
from roomtide.llm.minhash import MinHash
from roomtide.llm.minhash_buckets import band_buckets, split_oversized_buckets
from roomtide.llm.tiles import (
    TILE_KEYS,
    group_by_tile,
    assign_tiles,
    split_tile_sides,
    min_reachable_ids,
)
from roomtide.operators.components import contract_to_stars
from roomtide.operators.keyed import first_per_key, join_aggregate

# A document with more shingles than this counts as multiple rows when sizing blocks.
_SHINGLES_PER_ROW = 512


def near_duplicate_documents(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_rows: int = 768
) -> DataFrame:
    """Return one row per id: `doc_id`, `n_shingles`, `component_id` (its connected component's minimum id) and `kept`.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle; a null or blank text has none and matches nothing. Pairs exactly at the threshold match, and pairs
    below it never do. Rows with a null id are dropped, and duplicate ids are resolved by a hash of the text. Empty
    input returns no rows, and other columns are ignored.
    """
    components = _assign_components(
        _select_texts(docs, doc_id, text), minhash, block_rows
    )
    return components.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_rows: int = 768
) -> DataFrame:
    """Return one row, with all input columns, for each document that `near_duplicate_documents` marks as `kept`."""
    kept = _assign_components(
        _select_texts(docs, doc_id, text), minhash, block_rows
    ).filter("id = component_id")
    rows = _select_texts(
        docs, doc_id, text, struct(*columns_except(docs, [])).alias("row")
    ).drop("text")
    dedup_window = Window.partitionBy("id", "text_hash").orderBy(
        xxhash64(col("row").cast("string"))
    )
    ranked = rows.join(kept, ["id", "text_hash"], "left_semi").withColumn(
        "repeat", row_number().over(dedup_window)
    )
    return ranked.filter("repeat = 1").select("row.*")


def _select_texts(
    docs: DataFrame, doc_id: str, text: str, *extra_cols: Column
) -> DataFrame:
    text_col = column(text).cast("string")
    base_cols = (
        column(doc_id).cast("long").alias("id"),
        text_col.alias("text"),
        xxhash64(text_col).alias("text_hash"),
    )
    return docs.select(*base_cols, *extra_cols).filter("id IS NOT NULL")


def _assign_components(
    texts: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.concat_arrays(parts)
            for parts in zip(*map(minhash.sketch, portions(batch)))
        ]

    sketch_schema = (
        "n_shingles long, digest binary, signature binary, bands array<long>"
    )
    sketches = with_computed_columns(
        texts, col("text"), sketch_batch, sketch_schema
    ).drop("text")
    sketches = save(first_per_key(sketches, ["id"], ["text_hash"]))
    unique_sketches = save(
        first_per_key(sketches.filter("n_shingles > 0"), ["digest"], ["id"])
    )
    members = band_buckets(unique_sketches)
    texts = save(_candidate_texts(texts, unique_sketches, members))
    members = split_oversized_buckets(members, texts, minhash, block_rows)
    row_weight = greatest("n_shingles", lit(_SHINGLES_PER_ROW))
    block_capacity = _SHINGLES_PER_ROW * block_rows

    signatures = unique_sketches.select("id", "n_shingles", "signature")
    candidates = save(
        _assign_neighbourhoods(
            members, signatures, ceil(F.sum(row_weight) / block_capacity)
        )
    )
    local_edges = contract_to_stars(
        _verify_edges(_overlapping_blocks(candidates), texts, minhash)
    )
    group_id = xxhash64("blocks", expr("if(blocks = 1, cell, coalesce(low, id))"))
    resolved_groups = candidates.join(
        local_edges, col("id") == col("high"), "left"
    ).select("id", "n_shingles", "signature", group_id.alias("circle"))
    tiles = assign_tiles(
        save(_unresolved_buckets(members, resolved_groups)), row_weight, block_capacity
    )
    edges = contract_to_stars(
        local_edges.unionByName(_verify_edges(tiles, texts, minhash))
    )

    digest_components = unique_sketches.select("digest", col("id").alias("high")).join(
        edges, "high", "left"
    )
    labeled = sketches.join(digest_components, "digest", "left")
    return labeled.select(
        "id",
        "text_hash",
        "n_shingles",
        coalesce("low", "high", "id").alias("component_id"),
    )


def _candidate_texts(
    texts: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the candidates' texts. Candidates grow with the corpus, so use a sort-merge join and never broadcast."""
    join_keys = ["id", "text_hash"]
    candidate_keys = sketches.select(*join_keys).join(
        members.select("id").distinct(), "id", "left_semi"
    )
    return texts.join(
        candidate_keys.hint("merge"), join_keys, "left_semi"
    ).dropDuplicates(join_keys)


def _assign_neighbourhoods(
    members: DataFrame, signatures: DataFrame, num_blocks: Column
) -> DataFrame:
    assigned = (
        members.groupBy("id").agg(F.min("leader").alias("cell")).join(signatures, "id")
    )
    return join_aggregate(
        assigned, assigned.groupBy("cell").agg(num_blocks.alias("blocks")), ["cell"]
    )


def _overlapping_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each document to up to two random blocks of its neighbourhood, so that matches connect across blocks."""
    block_ids = array_distinct(
        array(*(pmod(xxhash64("id", lit(seed)), "blocks") for seed in range(2)))
    )
    exploded = candidates.withColumn("left_block", explode(block_ids))
    return exploded.selectExpr(
        "*",
        "left_block AS right_block",
        "true AS is_left",
        "true AS is_right",
        "id AS circle",
    )


def _unresolved_buckets(members: DataFrame, resolved_groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one resolved group.

    Any missing edge has an endpoint outside the bucket's largest group, and an endpoint that is central. The smaller
    of those two sets is marked `is_host`, to be compared with the whole bucket.
    """
    members = members.select("id", col("bucket").alias("cell"), "is_central").join(
        resolved_groups, "id"
    )
    counts = members.groupBy("cell", "circle").agg(
        count("*").alias("size"), count_if("is_central").alias("inner")
    )
    bucket_stats = counts.groupBy("cell").agg(
        max_by("circle", struct("size", "circle")).alias("largest"),
        (F.sum("size") - F.max("size")).alias("outside"),
        F.sum("inner").alias("central"),
    )
    unresolved = join_aggregate(
        members, bucket_stats.filter("outside > 0 AND central > 0"), ["cell"]
    )
    return unresolved.select(
        *members.columns,
        expr("if(central < outside, is_central, circle != largest) AS is_host")
    )


def _verify_edges(tiles: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a `high` to `low` edge per prefiltered tile member, preserving the connectivity of verified matches."""

    def find_likely_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, pair_mask = split_tile_sides(tile)
        group_ids = tile["circle"].to_numpy()
        pair_mask &= group_ids[left, None] != group_ids[right]
        return (
            left,
            right,
            pair_mask
            & (
                minhash.estimate(tile["signature"], left, right) >= minhash.min_estimate
            ),
        )

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = find_likely_pairs(tile)
        return tile.take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = find_likely_pairs(tile)
        ids = tile["id"].to_numpy()
        is_match = pair_mask & minhash.confirm(tile["text"], left, right)
        return pa.table(
            {"high": ids, "low": min_reachable_ids(ids, left, right, is_match)}
        )

    tiles = tiles.select(*TILE_KEYS, "is_left", "is_right", "id", "circle", "signature")
    prefiltered = group_by_tile(tiles).applyInArrow(prefilter_tile, tiles.schema)
    # Avoid a broadcast join: near duplicates compress so well that file size underestimates their size in memory.
    with_texts = prefiltered.join(texts.select("id", "text").hint("merge"), "id")
    return group_by_tile(with_texts).applyInArrow(verify_tile, "high long, low long")
