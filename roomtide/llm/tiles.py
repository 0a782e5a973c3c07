"""Tiled all-pairs comparison within groups of any size, with bounded task size and no materialized pair rows.

Each group is hash-partitioned into blocks, and a tile holds one or two blocks. A task compares a tile's left and right
sides as a matrix and emits at most one row per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, greatest, least, when

from roomtide.llm.frames import save
from roomtide.session import shuffle_partitions

TILE_KEYS = ("cell", "left_block", "right_block")


def assign_tiles(members: DataFrame, load: Column, block_load: int) -> DataFrame:
    """Replicate each `cell`'s members into tiles, pairing every `is_host` member with every other member exactly once.

    Non-host members (guests) are not paired with each other. Members are hashed by `id` into blocks with a total `load`
    of about `block_load`. Adds `left_block`, `right_block`, `is_left` and `is_right`.
    """
    block_counts = members.groupBy("cell").agg(
        ceil(F.sum(when(col("is_host"), load)) / block_load).alias("host_blocks"),
        ceil(F.sum(when(col("is_host"), 0).otherwise(load)) / block_load).alias(
            "guest_blocks"
        ),
    )
    block = expr(
        "if(is_host, pmod(xxhash64(id), host_blocks), host_blocks + pmod(xxhash64(id), guest_blocks))"
    )
    partners = expr("sequence(0, host_blocks + if(is_host, guest_blocks, 0) - 1)")
    # Materialize the counts so Spark knows their size and can broadcast them if small, instead of shuffling members.
    joined = members.join(save(block_counts.filter("host_blocks > 0")), "cell")
    return joined.select(
        *members.columns, block.alias("block"), explode(partners).alias("partner")
    ).select(
        *members.columns,
        least("block", "partner").alias("left_block"),
        greatest("block", "partner").alias("right_block"),
        expr("block <= partner AS is_left"),
        expr("block >= partner AS is_right"),
    )


def group_by_tile(members: DataFrame) -> GroupedData:
    """Group by tile with a fixed partition count. Tiles are CPU-heavy for their size, so AQE must not coalesce them."""
    return members.repartition(
        shuffle_partitions(members.sparkSession), *TILE_KEYS
    ).groupBy(*TILE_KEYS)


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a pair mask that selects each pair once in single-block tiles."""
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    return left, right, ~is_right[left, None] | (left[:, None] < right)


def min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, given the edges between a tile's two sides."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids), dtype=np.int32)
    src, dst = (
        endpoints[adjacency]
        for endpoints in np.broadcast_arrays(
            parents[nodes[left], None], parents[nodes[right]]
        )
    )
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return unique_ids[parents[nodes]]
