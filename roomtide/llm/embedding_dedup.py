"""Group near-duplicate embeddings with an exact range join.

On unit vectors, a minimum cosine similarity is equivalent to a maximum distance r. Each vector's home cell is that of
its nearest pivot. If x has a neighbor y in the cell of pivot p, the triangle inequality gives

    d(x, p) <= r + d(y, p) <= r + d(y, home of x) <= 2r + d(x, home of x),

so x only needs to be replicated to cells whose pivot is at most 2r farther than its own. Between any two cells,
vectors are replicated in one direction only, so cells are joined independently and each pair is found once. The
speedup depends on how clustered the vectors are, but the result does not.

Pivots are kept more than r apart, so a dense group of near-duplicates shares one. Vectors within r/2 of a pivot (its
core) all match each other, so those pairs are counted without being compared. The core is compared only with the ring
that extends to 3r/2.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    inline,
    least,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtide.llm.arrays import counts_to_offsets
from roomtide.llm.frames import column, save
from roomtide.llm.tiles import (
    group_by_tile,
    assign_tiles,
    split_tile_sides,
    min_reachable_ids,
)
from roomtide.operators.components import contract_to_stars
from roomtide.operators.keyed import first_per_key, join_aggregate

_MAX_PIVOTS = 4096
_ROWS_PER_SALT = 16384
_BATCH_ROWS = 512
_ROUNDING_TOLERANCE = 1e-6
_CORE, _RING = 0, 1


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    pivot_density: float = 0.125,
    block_rows: int = 2048,
) -> DataFrame:
    """Return one row per id: `vec_id`, `n_links`, `component_id` (smallest id in its connected component) and `kept`.

    Two vectors are linked if they have the same dimension, the same value in the `within` column (if given), and a
    double-precision cosine similarity of at least `min_cosine`. A vector has no links if it is null, empty or zero,
    contains a null or non-finite value, or has a null in `within`. Rows with a null id are dropped, and rows that share
    an id are deduplicated by hash order. Empty input produces no rows, and other columns are ignored.

    Identical vectors are collapsed before the join. A group of n vectors gets `pivot_density` * sqrt(n) pivots, and no
    task compares much more than `block_rows` by `block_rows` vectors, regardless of cell skew.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors = save(_prepare_vectors(embeddings, vec_id, vector, within))
    points = save(
        first_per_key(
            vectors.filter("digest IS NOT NULL"), ["digest"], ["id"], copies=count("*")
        )
    )
    assigned = save(
        _assign_cells(
            points.drop("digest"), math.sqrt(2 - 2 * min_cosine), pivot_density
        )
    )
    replicated = assigned.select(
        "id", "copies", "vector", "space", "home", inline("visits")
    )
    members = replicated.withColumn("at_home", col("pivot") == col("home"))
    edges = save(
        _core_edges(members).unionByName(
            _pairwise_edges(members, min_cosine, block_rows)
        )
    )
    results = (
        points.select("digest", "copies", col("id").alias("high"))
        .join(edges.groupBy("high").agg(F.sum("links").alias("links")), "high", "left")
        .join(contract_to_stars(edges), "high", "left")
    )
    return (
        vectors.select("id", "digest")
        .join(results, "digest", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(low, high, id) AS component_id",
            "coalesce(low, high, id) = id AS kept",
        )
    )


def _core_edges(members: DataFrame) -> DataFrame:
    """Return an edge from each core member (`high`) to the core's smallest id (`low`), with its `links` in the core."""
    core = members.filter(col("zone") == _CORE)
    cell_keys = ["space", "pivot"]
    totals = core.groupBy(*cell_keys).agg(
        F.min("id").alias("low"),
        F.sum("copies").alias("everyone"),
        F.sum(when(col("at_home"), col("copies"))).alias("residents"),
    )
    with_totals = join_aggregate(core, totals.filter("residents > 0"), cell_keys)
    return with_totals.selectExpr(
        "id AS high", "low", "if(at_home, everyone - copies, residents) AS links"
    )


def _pairwise_edges(
    members: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return edges as in `_core_edges` for the other pairs in each cell: non-core with non-core, and ring with core."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids, copies, is_home, zones = (
            tile[name].to_numpy() for name in ("id", "copies", "at_home", "zone")
        )
        (left, right, linked), unit_vecs = split_tile_sides(tile), _unit_vectors(tile)
        linked &= (unit_vecs[left] @ unit_vecs[right].T >= min_cosine) & (
            is_home[left, None] | is_home[right]
        )
        if tile["with_core"][0].as_py():
            linked &= zones[left, None] != zones[right]
        link_counts = np.zeros(len(ids), np.int64)
        link_counts[left] += np.einsum("lr,r->l", linked, copies[right])
        link_counts[right] += np.einsum("lr,l->r", linked, copies[left])
        edges = pa.table(
            {
                "high": ids,
                "low": min_reachable_ids(ids, left, right, linked),
                "links": link_counts,
            }
        )
        return edges.filter(link_counts > 0)

    zone = col("zone")
    flags = (
        when(zone == _CORE, lit([True]))
        .when(zone == _RING, lit([True, False]))
        .otherwise(lit([False]))
    )
    exploded = members.withColumn("with_core", explode(flags)).select(
        *("id", "copies", "vector", "at_home", "zone", "with_core"),
        struct("space", "pivot", "with_core").alias("cell"),
        when(col("with_core"), zone == _RING)
        .otherwise(col("at_home"))
        .alias("is_host"),
    )
    tiles = assign_tiles(exploded, lit(1), block_rows)
    return group_by_tile(tiles).applyInArrow(
        join_tile, "high long, low long, links long"
    )


def _prepare_vectors(
    embeddings: DataFrame, vec_id: str, vector: str, within: str | None
) -> DataFrame:
    """Return one row per id with its vector, its blocking key (`space`) and, for valid vectors, a 128-bit digest."""
    group = column(within) if within else lit(0)
    df = embeddings.select(
        column(vec_id).cast("long").alias("id"),
        column(vector).alias("vector"),
        group.alias("g"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("g").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    digest = array(xxhash64("g", "vector"), xxhash64(lit(1), "g", "vector"))
    hashed = df.filter("id IS NOT NULL").select(
        "id",
        "vector",
        xxhash64("g", size("vector")).alias("space"),
        when(is_valid, digest).alias("digest"),
    )
    return first_per_key(hashed, ["id"], ["digest"])


def _assign_cells(points: DataFrame, radius: float, pivot_density: float) -> DataFrame:
    """Add each point's `home` pivot and `visits`, an array of the `pivot` and `zone` of every cell it is joined in."""
    space_stats = points.groupBy("space").agg(
        least(ceil(pivot_density * sqrt(count("*"))), lit(_MAX_PIVOTS)).alias("cells"),
        ceil(count("*") / _ROWS_PER_SALT).alias("lanes"),
    )
    with_stats = points.join(save(space_stats), "space")
    candidates = with_stats.select(
        "space", "lanes", "id", "vector", pmod(xxhash64("id"), "cells").alias("pivot")
    )
    pivots = save(first_per_key(candidates, ["space", "pivot"], [xxhash64("id")]))
    pivots = pivots.select(
        "space",
        "pivot",
        "vector",
        explode(expr("sequence(0, lanes - 1)")).alias("lane"),
    )
    salted = with_stats.select(
        *points.columns, pmod(xxhash64("id"), "lanes").alias("lane")
    )

    def assign_group(group: pa.Table, group_pivots: pa.Table) -> pa.Table:
        unit_vecs = _unit_vectors(group)
        centers = _prune_close_pivots(
            _unit_vectors(group_pivots.sort_by("pivot")), radius
        )
        batch_starts = range(0, len(unit_vecs), _BATCH_ROWS)
        home_pivots, cells = zip(
            *(
                _compute_cell_assignments(
                    unit_vecs[start : start + _BATCH_ROWS], centers, radius
                )
                for start in batch_starts
            )
        )
        assigned = group.drop_columns("lane").append_column(
            "home", pa.chunked_array(home_pivots)
        )
        return assigned.append_column(
            "visits", pa.chunked_array(cells)
        ).combine_chunks()

    new_fields = StructType.fromDDL(
        "home long, visits array<struct<pivot: long, zone: long>>"
    )
    schema = StructType([*points.schema, *new_fields])
    return (
        salted.groupBy("space", "lane")
        .cogroup(pivots.groupBy("space", "lane"))
        .applyInArrow(assign_group, schema)
    )


def _compute_cell_assignments(
    unit_vecs: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[pa.Array, pa.Array]:
    distances = _pairwise_distances(unit_vecs, pivots)
    home = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    # Euclidean cell boundaries are hyperplanes, which scales the 2r margin by d(home, p) / (d(x, p) + d(x, home)).
    margin = (
        2 * radius * _pairwise_distances(pivots[home], pivots) + _ROUNDING_TOLERANCE
    )
    within_margin = (distances - min_distance) * (distances + min_distance) <= margin
    # Replicate to higher pivot indices at odd offsets and lower ones at even offsets, so that every cell receives
    # vectors from half of the others.
    offset = np.arange(len(pivots)) - home[:, None]
    in_cell = (offset == 0) | within_margin & ((offset > 0) == (offset % 2 == 1))
    zones = np.digitize(
        distances[in_cell],
        [radius / 2 - _ROUNDING_TOLERANCE, 3 * radius / 2 + _ROUNDING_TOLERANCE],
    )
    cells = pa.StructArray.from_arrays(
        [np.nonzero(in_cell)[1], zones], ["pivot", "zone"]
    )
    return pa.array(home), pa.ListArray.from_arrays(
        counts_to_offsets(in_cell.sum(axis=1)).astype(np.int32), cells
    )


def _prune_close_pivots(pivots: np.ndarray, radius: float) -> np.ndarray:
    """Drop each pivot that lies within `radius` of an earlier retained pivot."""
    keep_mask = np.ones(len(pivots), bool)
    for i, pivot in enumerate(pivots):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= _pairwise_distances(pivot, pivots[i + 1 :]) > radius
    return pivots[keep_mask]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
