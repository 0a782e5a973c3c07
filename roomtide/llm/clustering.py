"""Cluster embeddings with k-means in integer arithmetic, so that the result does not depend on partitioning.

One pass computes the principal axes, and a second stores each vector with the sketch that `rotation` uses to prune
centroids. Each iteration then scans that table and shuffles only one partial sum per task and centroid, regardless of
cluster skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    forall,
    lit,
    nvl2,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from roomtide.llm.arrays import pack, unpack
from roomtide.llm.frames import column, save, with_computed_columns
from roomtide.llm.rotation import CentroidSearch, Rotation, compute_moments
from roomtide.llm.wide_integers import (
    from_digits,
    to_int64_or_null,
    to_digits,
    to_integer_array,
)

_ASSIGNMENT_SCHEMA = "cluster long, distance long, n_measured long"


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    `assignments` has each vector's `vec_id`, `cluster`, squared `distance` and `n_measured`, the number of centroids
    its distance was computed to. `clusters` has each `cluster` with its `centroid`, `size` and `inertia`, the sum of
    its squared distances.

    A distance of 2^63 or more is null, and so is its cluster's inertia. If any centroid has a component that large, the
    components of all centroids are returned as decimal strings.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    *,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
    scale: float = 64,
    leading: int | None = None,
    seed: int = 1,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> Clustering:
    """Run k-means on the vectors quantized to floor(`scale` * x), with sketches of `leading` rotated coordinates.

    The initial centroids are the points with the smallest SHA-256 of "seed:id", in that order; there are fewer if there
    are fewer points. Each round assigns every point to its nearest centroid, breaking ties by lowest index, and updates
    the centroid of each non-empty cluster to the floor of its mean. A final assignment follows the last round. By
    default the leading coordinates explain 90% of the variance; their number affects performance, never the result.

    Vectors are dropped only if they are null, have the wrong length, or have a component that is null or not finite
    after scaling. All others are clustered exactly, regardless of magnitude. Null ids sort last during initialization.
    Duplicate rows each count, empty input produces no clusters, and other columns are ignored.
    """
    if min(dimensions, clusters) < 1 or min(rounds, leading or 0) < 0:
        raise ValueError(
            "dimensions and clusters must be positive, and rounds and leading not negative"
        )
    points = _quantize_vectors(vectors, vec_id, embedding, dimensions, scale)
    rotation = Rotation.from_moments(_compute_moments(points, dimensions), leading)
    sketched = save(_with_sketches(points, rotation))
    centroids = _init_centroids(sketched, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds):
        centroids, previous = (
            _update_centroids(sketched, centroids, rotation),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    assignments = save(_assign_points(sketched, centroids, rotation))
    return Clustering(assignments, _summarize_clusters(assignments, centroids))


def assign_to_clusters(
    vectors: DataFrame,
    clusters: DataFrame,
    *,
    scale: float = 64,
    leading: int | None = None,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Assign new vectors to existing `clusters` fitted at the same `scale`, without updating the centroids.

    Returns the columns of `Clustering.assignments` in one pass without a shuffle, and supports streaming input. The
    principal axes are computed from the centroids. Ties, invalid vectors, duplicate rows and other columns are handled
    as in `cluster_vectors`. Empty input produces empty output, but there must be at least one cluster.
    """
    cluster_table = clusters.select("cluster", "centroid").toArrow().sort_by("cluster")
    if not len(cluster_table) or (leading or 0) < 0:
        raise ValueError(
            "there must be a cluster to assign to, and leading must not be negative"
        )
    centroids = to_integer_array(
        np.array(
            [[*map(int, row)] for row in cluster_table["centroid"].to_pylist()], object
        )
    )
    rotation = Rotation.from_moments(compute_moments(centroids), leading)
    points = _quantize_vectors(vectors, vec_id, embedding, centroids.shape[1], scale)
    assignments = _assign_points(_with_sketches(points, rotation), centroids, rotation)
    return assignments.withColumn(
        "cluster", lit(cluster_table["cluster"].to_numpy())[col("cluster")]
    )


def _quantize_vectors(
    vectors: DataFrame, vec_id: str, embedding: str, dimensions: int, scale: float
) -> DataFrame:
    point = transform(column(embedding).cast("array<double>"), lambda x: x * scale)
    # In Spark, NaN is greater than infinity.
    is_valid = (size(column(embedding)) == dimensions) & forall(
        point, lambda x: F.abs(x) < np.inf
    )
    return vectors.filter(is_valid).select(
        column(vec_id).alias("vec_id"), point.alias("point")
    )


def _compute_moments(points: DataFrame, dimensions: int) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            sums += compute_moments(_floor_to_array(batch["point"]))
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = points.select("point").mapInArrow(
        sum_partition, "cell long, value double"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments.flat[cells.to_numpy()] = values.to_numpy()
    return moments


def _with_sketches(points: DataFrame, rotation: Rotation) -> DataFrame:
    def compute_sketches(vectors: pa.Array) -> list[pa.Array]:
        quantized = _floor_to_array(vectors)
        matrices = quantized, rotation.sketch(quantized)
        return [
            pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
            for matrix in matrices
        ]

    return with_computed_columns(
        points, col("point"), compute_sketches, "point binary, sketch binary"
    )


def _init_centroids(sketched: DataFrame, count: int, seed: int) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        sketched.select(id_hash.alias("draw"), "point")
        .orderBy(asc_nulls_last("draw"), "point")
        .limit(count)
    )
    return to_integer_array(unpack(sample.toArrow()["point"], np.float64)[0])


def _update_centroids(
    sketched: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> np.ndarray:
    """Run one k-means iteration. A 1 is appended to each point, so that a cluster's sum also holds its size."""
    search = CentroidSearch(centroids, rotation)
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_dtype = {}
        for batch in batches:
            for nearest in search.nearest(*_unpack_batch(batch)):
                if (dtype := nearest.points.dtype) not in sums_by_dtype:
                    sums_by_dtype[dtype] = np.zeros(shape, dtype)
                np.add.at(
                    sums_by_dtype[dtype],
                    nearest.centroids,
                    np.insert(nearest.points, shape[1] - 1, 1, axis=1),
                )
        for sums in sums_by_dtype.values():
            yield from to_digits(sums)

    partial_sums = sketched.drop("vec_id").mapInArrow(
        sum_partition, "cell long, place long, digit long"
    )
    totals = from_digits(
        partial_sums.groupBy("cell", "place")
        .agg(F.sum("digit").alias("digit"))
        .toArrow(),
        shape,
    )
    sizes = totals[:, -1:]
    return to_integer_array(
        np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)
    )


def _assign_points(
    sketched: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> DataFrame:
    search = CentroidSearch(centroids, rotation)
    schema = StructType(
        [sketched.schema["vec_id"], *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nearest in search.nearest(*_unpack_batch(batch)):
                results = (
                    nearest.centroids,
                    to_int64_or_null(nearest.distances),
                    nearest.n_measured,
                )
                yield pa.record_batch(
                    [batch["vec_id"].take(nearest.rows), *results], schema.names
                )

    return sketched.mapInArrow(assign, schema).withColumn(
        "cluster", col("cluster").cast("int")
    )


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    components, element_type = (
        (centroids.astype(str), "string")
        if centroids.dtype == object
        else (centroids, "long")
    )
    cluster_table = pa.table(
        {"cluster": np.arange(len(centroids)), "centroid": components.tolist()}
    )
    clusters = assignments.sparkSession.createDataFrame(
        cluster_table, f"cluster int, centroid array<{element_type}>"
    )
    inertia = when(
        F.count("distance") == F.count("*"),
        F.sum(col("distance").cast("decimal(28, 0)")),
    )
    totals = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), inertia.alias("inertia")
    )
    zero_if_empty = {name: nvl2("size", name, lit(0)) for name in ("size", "inertia")}
    return save(clusters.join(totals, "cluster", "left").withColumns(zero_if_empty))


def _floor_to_array(vectors: pa.Array) -> np.ndarray:
    """Floor the vectors into a 2D array. The floor of a double is itself a double, so it is exact at any magnitude."""
    return np.floor(vectors.flatten().to_numpy()).reshape(len(vectors), -1)


def _unpack_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
    packed_columns = (batch["point"], np.float64), (batch["sketch"], np.float32)
    return [
        unpack(values, dtype)[0].reshape(len(batch), -1)
        for values, dtype in packed_columns
    ]
