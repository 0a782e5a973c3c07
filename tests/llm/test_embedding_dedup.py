import math

import numpy as np
from pyspark.sql.functions import array, col, lit, sin

from roomtide.llm.embedding_dedup import (
    _compute_cell_assignments,
    near_duplicate_vectors,
)
from roomtide.llm.queries import embedding_duplicates
from tests.llm.support import (
    assert_matches_sql,
    find_connected_components,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_matches_brute_force_with_many_cells_and_tiles(spark):
    rng = np.random.default_rng(0)
    dense_cluster = [5, 1, 1, 0] + rng.normal(0, 0.05, (150, 4))
    vectors = rng.permutation(
        np.concatenate(
            [
                rng.normal(size=(600, 4)),
                dense_cluster,
                np.tile(dense_cluster[0], (150, 1)),
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.97) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = spark.createDataFrame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = near_duplicate_vectors(
        vectors_df, 0.97, within="label", pivot_density=1, block_rows=16
    )
    assert collect_sorted_rows(result) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in component_ids.items()
    ]
    assert 20 < len(set(component_ids.values())) < 500


def test_counts_dense_cluster_of_near_duplicates_without_pairwise_comparison(spark):
    # Pairwise comparison of these vectors would require five billion pairs.
    perturbations = (sin(col("id") * (axis + 1)) / 100 for axis in range(7))
    dense_cluster = spark.range(100_000).select(
        col("id").alias("vec_id"), array(lit(1.0), *perturbations).alias("embedding")
    )
    result = near_duplicate_vectors(dense_cluster, 0.93, block_rows=16)
    assert collect_sorted_rows(result.groupBy("n_links", "component_id").count()) == [
        (99_999, 0, 100_000)
    ]


def test_vectors_probe_only_cells_within_radius():
    rng = np.random.default_rng(1)
    _, probed_cells = _compute_cell_assignments(
        l2_normalize(rng.normal(size=(500, 3))),
        l2_normalize(rng.normal(size=(100, 3))),
        radius=0.05,
    )
    assert 500 < len(probed_cells.flatten()) < 750


def test_handles_invalid_vectors_edge_case_rows_and_clashing_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [3e-300, 0.0], 1),
        (4, [3.0, 4.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0, 0.0], 1),
        (6, [1.0, 0.0], 2),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
    ]
    embeddings = with_clashing_columns(
        spark.createDataFrame([*rows, (None, [1.0, 0.0], 1)], SCHEMA)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (5, 6, 7, 8, *range(100, 112))
    ]
    result = near_duplicate_vectors(embeddings, 0.6, within="label")
    assert (
        collect_sorted_rows(result)
        == [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 4)] + singletons
    )
    assert near_duplicate_vectors(embeddings.filter("vec_id < 0"), 0.9).count() == 0


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        embedding_duplicates(spark, str(corpus)), "embedding_duplicates", corpus
    )
