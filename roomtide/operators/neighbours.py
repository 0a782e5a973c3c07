"""Exact median of a value over each place's neighbours within a great-circle radius.

Locations are heavily skewed towards city centres, so this avoids a pairwise self-join. Places are converted to 3D
Cartesian coordinates, which need no special cases at the poles or the antimeridian. The distinct coordinates are the
query points (`spots`), and are partitioned into boxes. Relative to a box, a candidate neighbour is either out of
range of all its query points, *certain* (in range of all of them), or a *boundary* candidate:

1. Only the value of a certain candidate matters, so those with equal values are merged into one weighted row.
2. Certain values too low or too high to be a median, regardless of the boundary candidates, collapse into two counts.
3. Halving a box halves its boundary region, and with it the number of remaining values.

Spark splits boxes until each fits in a task. The task keeps splitting and computes pairwise distances only for the
remaining boundary candidates. A dense cluster of n places needs about n * sqrt(n) distance computations.
"""

import math
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    col,
    cos,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    radians,
    sin,
    struct,
    when,
)

from roomtide.operators.keyed import join_aggregate
from roomtide.session import materialize, shuffle_partitions

EARTH_RADIUS_KM = 6371.0
_BOX_SIDE_IN_RADII = 4
_POINTS_PER_TASK = 1 << 16
_POINTS_PER_BATCH = 96
_VALUE_BLOCK_SIZE = 128
_AXES = ["x", "y", "z"]
# Three consecutive ranks starting at the middle are enough to compute any leave-one-out median.
_MEDIAN_COLUMNS = ["middle_0", "middle_1", "middle_2"]

# Pickle the NumPy helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def neighbour_medians(
    places: DataFrame, value: str, radius_km: float, task_rows: int = 1 << 21
) -> DataFrame:
    """Add the number of `neighbours` within a great-circle distance, and the `median` of their values.

    `places` must have `latitude`, `longitude` and a non-null `value` column. A place is not its own neighbour.
    Regardless of skew, no task holds more than `task_rows` rows at once.
    """
    if task_rows < 16:
        raise ValueError("a task must be able to hold at least 16 rows")
    reach = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    side = _BOX_SIDE_IN_RADII * reach
    coordinates = _to_cartesian(radians("latitude"), radians("longitude"))
    points_df = places.select(
        struct("*").alias("place"),
        col(value).cast("double").alias("value"),
        *coordinates,
    )
    points_df = materialize(points_df)

    # Within a box, query points have a null weight and merged certain candidates have null coordinates.
    query_points_df = points_df.select(
        *_AXES, array(*(floor(col(axis) / side) for axis in _AXES)).alias("box")
    ).distinct()
    candidates_df = points_df.groupBy(*_AXES, "value").agg(count("*").alias("weight"))
    box_rows_df = candidates_df.withColumn(
        "box", explode(_overlapping_boxes(side, reach))
    ).unionByName(query_points_df, True)

    def compute_medians(box: pa.Table) -> pa.Table:
        return _compute_box_medians(box, reach)

    # Boxes are compute-heavy for their size, so fix the partition count to stop AQE from coalescing them.
    boxes_df = _partition_into_boxes(box_rows_df, reach, task_rows).repartition(
        shuffle_partitions(places.sparkSession), "box"
    )
    schema = ", ".join(
        f"{name} double" for name in [*_AXES, "in_reach", *_MEDIAN_COLUMNS]
    )
    stats_df = join_aggregate(
        points_df, boxes_df.groupBy("box").applyInArrow(compute_medians, schema), _AXES
    )

    # The ranks include the place itself. Excluding it shifts values at or above its own down one rank.
    def value_excluding_self(offset: int) -> Column:
        current_value, next_value = map(col, _MEDIAN_COLUMNS[offset : offset + 2])
        return when(current_value < col("value"), current_value).otherwise(next_value)

    neighbour_count = col("in_reach").cast("long") - 1
    median = when(neighbour_count % 2 == 1, value_excluding_self(0)).when(
        neighbour_count > 0, (value_excluding_self(0) + value_excluding_self(1)) / 2
    )
    return stats_df.select(
        "place.*", neighbour_count.alias("neighbours"), median.alias("median")
    )


def _partition_into_boxes(df: DataFrame, reach: float, task_rows: int) -> DataFrame:
    """Split dense boxes until each fits in a task. Terminates because a single-point box has no boundary candidates."""
    small_box_dfs = []
    is_dense = (col("size") > task_rows) | (col("spots") > _POINTS_PER_TASK)
    while True:
        point_count = count_if(col("weight").isNull()).alias("spots")
        boxes_df = materialize(
            df.groupBy("box")
            .agg(count("*").alias("size"), point_count, *_bounding_box_aggs())
            .filter("spots > 0")
        )
        small_box_dfs.append(df.join(boxes_df.filter(~is_dense), "box", "left_semi"))
        dense_boxes_df = boxes_df.filter(is_dense)
        if dense_boxes_df.isEmpty():
            return reduce(DataFrame.unionByName, small_box_dfs)
        df = materialize(
            _compact_box_candidates(_split_dense_boxes(df, dense_boxes_df, reach))
        )


def _split_dense_boxes(
    df: DataFrame, dense_boxes_df: DataFrame, reach: float
) -> DataFrame:
    """Split each dense box into octants and copy its candidates to those in range, with an `is_certain` flag."""
    octant_bits = [
        expr(f"bigint({axis} - low_{axis} > high_{axis} - {axis})") for axis in _AXES
    ]
    octant_id = array_append(
        "box", 4 * octant_bits[0] + 2 * octant_bits[1] + octant_bits[2]
    )
    query_points_df = (
        df.filter("weight IS NULL")
        .join(dense_boxes_df, "box")
        .select(*df.columns, octant_id.alias("part"))
    )
    octants_df = materialize(
        query_points_df.groupBy("box", "part").agg(*_bounding_box_aggs())
    )

    # For a single-point octant, the nearest and farthest corners give exactly the same squared distance.
    def is_within_radius(delta_template: str) -> Column:
        return (
            sum(
                expr(f"{delta_template} * {delta_template}".format(axis))
                for axis in _AXES
            )
            <= reach**2
        )

    candidates_df = df.filter("weight IS NOT NULL").join(octants_df, "box")
    candidates_df = candidates_df.withColumn(
        "is_certain",
        isnull("x") | is_within_radius("greatest({0} - low_{0}, high_{0} - {0})"),
    )
    candidates_df = candidates_df.filter(
        col("is_certain")
        | is_within_radius("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    )
    combined_df = candidates_df.unionByName(
        query_points_df.withColumn("is_certain", lit(False)), True
    )
    return combined_df.select(
        col("part").alias("box"), *_AXES, "value", "weight", "is_certain"
    )


def _compact_box_candidates(df: DataFrame) -> DataFrame:
    """Merge each box's certain candidates by value, collapsing values that cannot be a median to -inf or +inf."""
    value_counts_df = (
        df.filter("weight IS NOT NULL")
        .groupBy("box", "value")
        .agg(
            F.sum("weight").alias("possible"),
            expr("sum(if(is_certain, weight, 0)) AS certain"),
        )
    )
    asc_window, desc_window = (
        Window.partitionBy("box").orderBy(sort_order("value"))
        for sort_order in (asc, desc)
    )

    def is_in_tail(tail_window: Window, opposite_window: Window) -> Column:
        return F.sum("possible").over(tail_window) + len(_MEDIAN_COLUMNS) <= F.sum(
            "certain"
        ).over(opposite_window) - col("certain")

    tail_value = when(is_in_tail(asc_window, desc_window), -math.inf).when(
        is_in_tail(desc_window, asc_window), math.inf
    )
    certain_df = value_counts_df.withColumn(
        "value", tail_value.otherwise(col("value"))
    ).filter("certain > 0")
    merged_df = certain_df.groupBy("box", "value").agg(F.sum("certain").alias("weight"))
    return df.filter("NOT is_certain").drop("is_certain").unionByName(merged_df, True)


def _bounding_box_aggs() -> list[Column]:
    bound_fns = {"low": F.min, "high": F.max}
    query_coordinates = {axis: when(isnull("weight"), col(axis)) for axis in _AXES}
    return [
        agg_fn(query_coordinates[axis]).alias(f"{name}_{axis}")
        for axis in _AXES
        for name, agg_fn in bound_fns.items()
    ]


def _to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return [
        (component * EARTH_RADIUS_KM).alias(name)
        for component, name in zip(unit_vector, _AXES)
    ]


def _overlapping_boxes(side: float, reach: float) -> Column:
    """Return the boxes that overlap a point's search cube. Boxes are wider than the cube, so its corners suffice."""
    bounds = [
        [floor((col(axis) + offset) / side) for offset in (-1.01 * reach, 1.01 * reach)]
        for axis in _AXES
    ]
    return array_distinct(
        array(
            *(array(x, y, z) for x in bounds[0] for y in bounds[1] for z in bounds[2])
        )
    )


def _compute_box_medians(box: pa.Table, reach: float) -> pa.Table:
    """Return each query point's in-range count n (`in_reach`) and the values at the three ranks from n DIV 2."""
    query_rows = box.filter(box["weight"].is_null())
    candidate_rows = box.filter(box["weight"].is_valid()).sort_by("value")
    query_points = np.array([query_rows[name].to_numpy() for name in _AXES])
    candidates = np.array(
        [candidate_rows[name].to_numpy() for name in [*_AXES, "value", "weight"]], float
    )
    results = []
    stack = [(query_points, candidates, 0, 0)]
    while stack:
        query_points, candidates, weight_below, weight_above = stack.pop()
        candidates, pruned_below, pruned_above = _prune_candidates(
            query_points, candidates, reach
        )
        weight_below, weight_above = (
            weight_below + pruned_below,
            weight_above + pruned_above,
        )
        if query_points.shape[1] > _POINTS_PER_BATCH:
            sorted_by_widest_axis = query_points[
                :, query_points[np.ptp(query_points, axis=1).argmax()].argsort()
            ]
            stack += [
                (half, candidates, weight_below, weight_above)
                for half in np.array_split(sorted_by_widest_axis, 2, axis=1)
            ]
        else:
            results.append(
                np.vstack(
                    [
                        query_points,
                        _select_median_values(
                            query_points, candidates, weight_below, weight_above, reach
                        ),
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), [*_AXES, "in_reach", *_MEDIAN_COLUMNS])


def _prune_candidates(
    spots: np.ndarray, places: np.ndarray, reach: float
) -> tuple[np.ndarray, float, float]:
    """Return the candidates still needed for `spots`, in value order, and the certain weight pruned from each tail."""
    centre = (spots.min(axis=1) + spots.max(axis=1))[:, None] / 2
    bounding_radius = math.sqrt(_squared_distances(centre, spots).max()) + 1e-9
    # Candidates already marked certain have NaN coordinates, so both comparisons are false for them.
    (distance,), weight = np.sqrt(_squared_distances(centre, places)), places[-1]
    is_possible = ~(distance > reach + bounding_radius)
    is_certain = ~(distance > reach - bounding_radius)
    possible_weight = weight * is_possible
    certain_weight = weight * is_certain
    possible_cumsum = possible_weight.cumsum()
    certain_cumsum = certain_weight.cumsum()
    is_low = (
        possible_cumsum + len(_MEDIAN_COLUMNS) <= certain_cumsum[-1] - certain_cumsum
    )
    is_high = (
        possible_cumsum[-1] - possible_cumsum + possible_weight + len(_MEDIAN_COLUMNS)
        <= certain_cumsum - certain_weight
    )
    keep_mask = is_possible & ~(is_certain & (is_low | is_high))
    remaining = places.compress(keep_mask, axis=1)
    remaining[0, is_certain[keep_mask]] = np.nan
    return remaining, certain_weight[is_low].sum(), certain_weight[is_high].sum()


def _select_median_values(
    spots: np.ndarray,
    places: np.ndarray,
    weight_below: float,
    weight_above: float,
    reach: float,
) -> np.ndarray:
    """Count each query point's in-range candidates per value block, then scan only the block with each target rank."""
    (*_, value, weight), is_boundary = places, ~np.isnan(places[0])
    block_starts = np.arange(0, len(value), _VALUE_BLOCK_SIZE)
    boundary_offsets = is_boundary.cumsum() - is_boundary
    # Append a sentinel column that is never out of range, to represent all certain candidates.
    boundary = np.column_stack(
        [places.compress(is_boundary, axis=1), [np.nan, 0, 0, 0, 0]]
    )
    is_out_of_range = _squared_distances(spots, boundary) > reach**2
    column_idx = np.where(is_boundary, boundary_offsets, -1)
    excluded_weight = np.add.reduceat(
        is_out_of_range * boundary[-1], boundary_offsets[block_starts], axis=1
    ) * np.logical_or.reduceat(is_boundary, block_starts)
    block_weight = np.add.reduceat(weight, block_starts) - excluded_weight
    cumulative_weight = weight_below + block_weight.cumsum(axis=1)
    in_range_count = cumulative_weight[:, -1] + weight_above
    point_idx = np.arange(len(cumulative_weight))[:, None, None]
    ranks = in_range_count[point_idx] // 2 + np.arange(len(_MEDIAN_COLUMNS))[:, None]
    block_idx = (cumulative_weight[:, None] >= ranks).argmax(axis=2, keepdims=True)
    candidate_idx = np.minimum(
        block_idx * _VALUE_BLOCK_SIZE + np.arange(_VALUE_BLOCK_SIZE), len(value) - 1
    )
    in_range_weight = (
        weight[candidate_idx] * ~is_out_of_range[point_idx, column_idx[candidate_idx]]
    )
    offset_in_block = (
        (cumulative_weight - block_weight)[point_idx, block_idx]
        + in_range_weight.cumsum(axis=2)
        >= ranks
    ).argmax(axis=2)
    return np.vstack(
        [
            in_range_count,
            value.take(candidate_idx[:, :, 0] + offset_in_block, mode="clip").T,
        ]
    )


def _squared_distances(spots: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances as one matrix product, centred on a query point to limit rounding error."""
    query_offsets = spots - spots[:, :1]
    candidate_offsets = places[: len(_AXES)] - spots[:, :1]
    left = np.vstack(
        [
            -2 * query_offsets,
            np.einsum("as,as->s", query_offsets, query_offsets),
            np.ones(query_offsets.shape[1]),
        ]
    )
    return left.T @ np.vstack(
        [
            candidate_offsets,
            np.ones(candidate_offsets.shape[1]),
            np.einsum("ap,ap->p", candidate_offsets, candidate_offsets),
        ]
    )
