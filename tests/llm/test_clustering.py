import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg

from roomtide.llm import queries
from roomtide.llm.clustering import assign_to_clusters, cluster_vectors
from roomtide.llm.rotation import (
    CentroidSearch,
    Rotation,
    distance_lower_bounds,
    compute_moments,
    nearest_centroids,
)
from roomtide.llm.wide_integers import from_digits, to_digits, to_integer_array
from tests.llm.support import with_clashing_columns
from tests.support import in_order, collect_sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(
    vectors: list[tuple], num_clusters: int, num_iterations: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run brute-force k-means with exact Python integers. Return (id, cluster, distance) rows and the centroids."""
    points = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in vectors
    ]
    centroids = [
        point
        for _, point in sorted(points, key=lambda row: sha256(f"1:{row[0]}"))[
            :num_clusters
        ]
    ]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(num_iterations):
        assignments = [(find_nearest(point)[0], point) for _, point in points]
        for i in range(len(centroids)):
            if members := [point for cluster, point in assignments if cluster == i]:
                centroids[i] = [sum(values) // len(members) for values in zip(*members)]
    return (
        in_order((vec_id, *find_nearest(point)) for vec_id, point in points),
        centroids,
    )


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_query_matches_reference_k_means(spark, corpus):
    table = pq.read_table(corpus / "embeddings.parquet")
    assignments, centroids = reference_k_means(
        list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())), 16, 3
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    result = queries.embedding_clusters(spark, str(corpus))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    ("leading", "partitions", "most_measured"),
    [(0, 1, 12), (6, 7, 2), (None, 2, 3), (99, 3, 1.1)],
)
def test_sketch_prunes_distance_computations_without_changing_results(
    spark, leading, partitions, most_measured
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 32)) + rng.normal(
        3, 0.05, size=(600, 32)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = embeddings(spark, rows).repartition(partitions)
    result = cluster_vectors(
        vectors_df, dimensions=32, clusters=12, rounds=3, leading=leading
    )
    assignments, centroids = reference_k_means(rows, 12, 3)
    assert (
        collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance")
        == assignments
    )
    assert collect_sorted_rows(result.clusters, "cluster", "centroid") == list(
        enumerate(centroids)
    )
    assert result.assignments.agg(avg("n_measured")).first()[0] <= most_measured


@pytest.mark.parametrize("leading", [0, 2, 6])
@pytest.mark.parametrize(("spread", "apart"), [(2, 0), (10**8, 0), (2, 10**8)])
def test_lower_bounds_hold_for_ties_and_points_far_from_mean(leading, spread, apart):
    rng = np.random.default_rng(1)
    points = rng.integers(-spread, spread, size=(3000, 6)) + apart * rng.integers(
        2, size=(3000, 1)
    )
    augmented = np.column_stack([points, np.ones(3000)])
    centroids = points[:400]
    rotation = Rotation.from_moments(augmented.T @ augmented, leading)
    sketches = rotation.sketch(points)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distance_lower_bounds(sketches, sketches[:400]) <= distances).all()
    nearest, min_distances, _ = nearest_centroids(
        points, sketches, centroids, sketches[:400]
    )
    assert (nearest == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_floors_means_breaks_ties_by_first_centroid_and_keeps_empty_clusters(spark):
    duplicate_result = cluster_vectors(
        embeddings(spark, [(1, [2.0]), (1, [2.0])]), dimensions=1, clusters=5, scale=1
    )
    assert collect_sorted_rows(duplicate_result.clusters) == [
        (0, [2], 2, 0),
        (1, [2], 0, 0),
    ]
    negative_result = cluster_vectors(
        embeddings(spark, [(1, [-0.5]), (2, [-2.0])]), dimensions=1, clusters=1, scale=1
    )
    assert collect_sorted_rows(negative_result.clusters) == [(0, [-2], 2, 1)]


def test_drops_invalid_vectors_and_seeds_null_id_last(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e308, 0.0],
    ]
    rows = [(None, [1.0, 1.0]), (20, [0.0, 0.0]), *enumerate(invalid_vectors)]
    result = cluster_vectors(
        with_clashing_columns(embeddings(spark, rows)),
        dimensions=2,
        clusters=2,
        rounds=0,
    )
    assert collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance") == [
        (None, 1, 0),
        (20, 0, 0),
    ]


def test_distances_near_int64_limit_are_exact(spark):
    rows = list(enumerate([[2.3e7, 0.5], [-2.3e7, 0.0], [-2.3e7, 0.25], [1.0, 1.0]]))
    result = cluster_vectors(
        embeddings(spark, rows), dimensions=2, clusters=1, rounds=0
    )
    assert (
        collect_sorted_rows(result.assignments, "vec_id", "cluster", "distance")
        == reference_k_means(rows, 1, 0)[0]
    )


@pytest.mark.parametrize(
    "outliers", [[3e7], [1e12], [3e38, 2.9e38, -1e30, 1e17, 5e7, -1.2e7]]
)
def test_query_keeps_extreme_outliers_and_matches_reference_k_means(
    spark, tmp_path, outliers
):
    def long_or_none(value: int) -> int | None:
        return value if value < 2**63 else None

    vectors = np.random.default_rng(2).normal(size=(90, 64))
    vectors[: len(outliers), 5] = outliers
    rows = list(enumerate(vectors.tolist()))
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assignments, centroids = reference_k_means(rows, 16, 3)
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert collect_sorted_rows(queries.embedding_clusters(spark, str(tmp_path))) == [
        (
            vec_id,
            cluster,
            *map(long_or_none, (distance, inertias[cluster], sum(inertias))),
            digests[cluster],
        )
        for vec_id, cluster, distance in assignments
    ]


def test_int64_overflow_gives_null_distances_and_string_centroids(spark):
    vectors_df = embeddings(spark, [(1, [2.0**80, 1.0]), (2, [3.0, -2.0])])
    result = cluster_vectors(vectors_df, dimensions=2, clusters=1, rounds=1, scale=1)
    assert collect_sorted_rows(result.clusters) == [
        (0, [str(2**79 + 1), "-1"], 2, None)
    ]
    assert collect_sorted_rows(result.assignments) == [(1, 0, None, 1), (2, 0, None, 1)]
    midpoint_assignment = assign_to_clusters(
        embeddings(spark, [(3, [2.0**79, 1.0])]), result.clusters, scale=1
    )
    assert collect_sorted_rows(midpoint_assignment) == [(3, 0, 5, 1)]


@pytest.mark.parametrize("exponents", [(0, 3), (8, 10), (9, 11), (0, 20), (0, 306)])
def test_centroid_search_matches_brute_force_across_magnitudes(exponents):
    rng = np.random.default_rng(3)
    points = np.floor(
        rng.uniform(-1, 1, (400, 4)) * 10 ** rng.uniform(*exponents, (400, 1))
    )
    points[7] = points[2]
    rotation = Rotation.from_moments(compute_moments(points), 2)
    int_points = [[*map(int, point)] for point in points]
    groups = CentroidSearch(to_integer_array(points[:20]), rotation).nearest(
        points, rotation.sketch(points)
    )
    actual = sorted(
        row
        for group in groups
        for row in zip(group.rows, group.distances.tolist(), group.centroids)
    )
    assert actual == [
        (
            row,
            *min(
                (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
                for i, centroid in enumerate(int_points[:20])
            ),
        )
        for row, point in enumerate(int_points)
    ]


def test_from_digits_returns_sum_of_encoded_integers():
    int64_values = np.array([[0, -1], [2**23, -(2**62)]])
    wide_values = np.array([[10**40, 1], [-(2**23) - 1, -(7**99)]], object)
    digits = pa.Table.from_batches([*to_digits(int64_values), *to_digits(wide_values)])
    assert from_digits(digits, (2, 2)).tolist() == (int64_values + wide_values).tolist()


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(embeddings(spark, []), dimensions=4, clusters=3)
    assert result.assignments.isEmpty() and result.clusters.isEmpty()
