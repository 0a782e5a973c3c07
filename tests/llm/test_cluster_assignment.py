import numpy as np
import pytest

from roomtide.llm.clustering import assign_to_clusters, cluster_vectors
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
CLUSTER_SCHEMA = "cluster int, centroid array<int>"


def test_assignment_matches_brute_force_with_few_distance_computations(spark):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(340, 3)) @ rng.normal(size=(3, 24))
    centroids = np.floor(64 * samples[:40]).astype(int)
    vectors = samples[40:]
    clusters = spark.createDataFrame(
        [(3 * i, centroid.tolist()) for i, centroid in enumerate(centroids)],
        CLUSTER_SCHEMA,
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assignments = collect_sorted_rows(
        assign_to_clusters(vectors_df, clusters, leading=3)
    )
    distances = ((np.floor(64 * vectors)[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[:3] for row in assignments] == [
        (i, 3 * row.argmin(), row.min()) for i, row in enumerate(distances)
    ]
    assert np.mean([row[3] for row in assignments]) < 2


def test_streaming_assignments_match_batch_clustering(spark, tmp_path):
    vectors_df = spark.createDataFrame(
        list(enumerate(np.random.default_rng(1).normal(size=(60, 5)).tolist())),
        VECTOR_SCHEMA,
    )
    vectors_df.coalesce(1).write.parquet(input_path := str(tmp_path / "arriving"))
    result = cluster_vectors(
        spark.read.parquet(input_path), dimensions=5, clusters=4, rounds=1
    )
    stream = assign_to_clusters(
        spark.readStream.schema(VECTOR_SCHEMA).parquet(input_path), result.clusters
    )
    writer = stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(output_path := str(tmp_path / "assigned")).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(output_path).drop("n_measured")
    ) == collect_sorted_rows(result.assignments.drop("n_measured"))


def test_handles_ties_invalid_vectors_and_empty_tables(spark):
    clusters = spark.createDataFrame([(7, [-64, 0]), (2, [64, 0])], CLUSTER_SCHEMA)
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, None]),
        (4, [0.0, float("nan")]),
        (5, [0.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*invalid_rows, (None, [-1.0, 0.0]), (6, [0.0, 0.0]), (6, [0.0, 0.0])],
        VECTOR_SCHEMA,
    )
    assignments = assign_to_clusters(
        vectors_df.selectExpr("*", "'old' AS cluster", "0 AS point"), clusters
    )
    assert collect_sorted_rows(assignments, "vec_id", "cluster", "distance") == [
        (None, 7, 0),
        (6, 2, 4096),
        (6, 2, 4096),
    ]
    assert assign_to_clusters(vectors_df.limit(0), clusters).isEmpty()
    with pytest.raises(ValueError, match="cluster"):
        assign_to_clusters(vectors_df, clusters.limit(0))
