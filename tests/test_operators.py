"""Test the generic operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from roomtide.operators import neighbours
from roomtide.operators.components import connected_components
from roomtide.operators.keyed import first_per_key, latest_per_key, assign_surrogate_ids
from roomtide.operators.medians import compute_group_stats
from roomtide.operators.merge import find_duplicate_keys, update_by_key, upsert
from roomtide.operators.neighbours import neighbour_medians
from roomtide.operators.similar_names import fuzzy_join_names
from tests.support import assert_same_rows, in_order, collect_sorted_rows


def test_first_and_latest_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(None, 1, "x"), (None, 2, None), ("a", 1, None), ("a", 2, "y")],
        "k string, t int, v string",
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t"], n=count("*"))) == [
        (None, 2, None, 2),
        ("a", 2, "y", 2),
    ]
    assert collect_sorted_rows(first_per_key(df, ["k"], ["t"])) == [
        (None, 1, "x"),
        ("a", 1, None),
    ]


def test_surrogate_ids_are_unique_nearly_dense_and_deterministic(spark):
    def assign_ids(num_partitions: int) -> dict:
        df = spark.range(0, 10_000, 1, num_partitions).toDF("key")
        return dict(assign_surrogate_ids(df, "id", lit(2**40 + 2), ["key"]).collect())

    ids_by_key = assign_ids(1)
    assert ids_by_key == assign_ids(5) and len(set(ids_by_key.values())) == 10_000
    assert (
        2**40 + 3 <= min(ids_by_key.values())
        and max(ids_by_key.values()) < 2**40 + 13_000
    )


def test_updates_apply_nulls_and_only_upserts_insert(spark):
    target = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 20)], "k int, name string, price int"
    )
    source = spark.createDataFrame([(2, None), (3, 30)], "k int, price int")
    assert collect_sorted_rows(update_by_key(target, source, ["k"])) == [
        (1, "a", 10, False),
        (2, "b", None, True),
    ]
    merged = upsert(target, source, ["k"])
    assert collect_sorted_rows(merged) == [
        (1, "a", 10, "untouched"),
        (2, "b", None, "updated"),
        (3, None, 30, "inserted"),
    ]
    assert collect_sorted_rows(
        upsert(merged.drop("outcome"), source, ["k"]), *target.columns
    ) == collect_sorted_rows(merged, *target.columns)


def test_find_duplicate_keys_ignores_keys_with_nulls(spark):
    df = spark.createDataFrame(
        [(0, ""), (0, ""), (1, None), (1, None), (2, "a"), (2, "A")],
        "k int, name string",
    )
    assert collect_sorted_rows(find_duplicate_keys(df, ["k", "name"])) == [("0|", 2)]


def test_connected_components_on_chain_hub_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    memberships = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(node, "hub") for node in range(1000, 3000)] * 2
    memberships += [
        (rng.randrange(5000, 5400), f"any {rng.randrange(400)}") for _ in range(500)
    ]

    labels = {node: node for node, _ in memberships} | {
        link_key: math.inf for _, link_key in memberships
    }
    while any(labels[node] != labels[link_key] for node, link_key in memberships):
        for node, link_key in memberships:
            labels[node] = labels[link_key] = min(labels[node], labels[link_key])
    component = {node: labels[node] for node, _ in memberships}
    sizes = Counter(component.values())

    result_df = connected_components(
        spark.createDataFrame(memberships, "node bigint, bond string")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root, sizes[root]) for node, root in component.items() if sizes[root] > 1
    )


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@pytest.mark.parametrize("max_edits", [1, 3])
def test_fuzzy_join_finds_best_match_in_large_block_without_generating_all_pairs(
    spark, max_edits
):
    rng = random.Random(5)
    known_names = sorted(
        {"".join(rng.choices("0123456ñ", k=rng.randint(3, 4))) for _ in range(1500)}
    )
    query_names = {
        "".join(rng.choices("0123456ñxyz", k=rng.randint(0, 7))) for _ in range(150)
    }
    nearest = {
        name: min(
            (distance(name, other), rank) for rank, other in enumerate(known_names)
        )
        for name in query_names
    }
    ranked_rows = [(1, f"Room {name}", rank) for rank, name in enumerate(known_names)]
    pairs_df = fuzzy_join_names(
        spark.createDataFrame(
            [(1, f"Room {name}") for name in query_names], "key int, name string"
        ),
        spark.createDataFrame(ranked_rows, "key int, known_name string, n int"),
        ["key"],
        max_edits,
        rank="n",
        min_crowd=8,
    )
    matches = (
        pairs_df.groupBy("name")
        .agg(F.min(struct("distance", "n")), count_distinct("n"))
        .collect()
    )
    assert {name[5:]: tuple(best) for name, best, _ in matches} == {
        name: best for name, best in nearest.items() if best[0] <= max_edits
    }
    assert (
        max(candidate_count for _, _, candidate_count in matches) < len(known_names) / 4
    )


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_fuzzy_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(2)
    query_rows, known_rows = (
        {
            (
                rng.randrange(2),
                "".join(rng.choices("abñ\U0001f3e8", k=rng.randrange(11))),
            )
            for _ in range(400)
        }
        for _ in range(2)
    )
    expected = {
        (key, name, known_name, distance(name, known_name))
        for key, name in query_rows
        for known_key, known_name in known_rows
        if key == known_key and distance(name, known_name) <= max_edits
    }
    pairs_df = fuzzy_join_names(
        spark.createDataFrame(list(query_rows), "key int, name string"),
        spark.createDataFrame(list(known_rows), "key int, known_name string"),
        ["key"],
        max_edits,
    )
    assert (
        set(collect_sorted_rows(pairs_df, "key", "name", "known_name", "distance"))
        == expected
    )


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(3)
    groups = defaultdict(
        list, {-1: [0.0, 1.0], -2: [0.5], -3: [0.25] * 500 + [0.75] * 500}
    )
    for _ in range(3000):
        groups[rng.randrange(40)].append(
            rng.choice([rng.random(), rng.randrange(5) / 4])
        )
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "k int, v double",
    )
    expected = [
        (key, len(values), statistics.fmean(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(compute_group_stats(df, ["k"], "v", bucket_width=0.1)),
        sorted(expected),
    )


@pytest.mark.parametrize("task_rows", [37, 4096])
def test_neighbour_medians_in_dense_cluster_at_pole_and_across_antimeridian(
    spark, task_rows
):
    rng = random.Random(4)
    coords = [
        (41 + rng.gauss(0, 0.008), 2 + rng.gauss(0, 0.008)) for _ in range(500)
    ] + [(41.0, 2.0)] * 200
    coords += [
        (rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
        for _ in range(60)
    ]
    coords += [(rng.uniform(89.985, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (-30.0, 50.0),
        (10.0, 10.0),
        (10.0, 10.0),
        (20.0, 0.0),
        (20.00899, 0.0),
        (19.991, 0.0),
    ]
    points = [
        (key, *coord, rng.choice([50, rng.randrange(1, 300)]))
        for key, coord in enumerate(coords)
    ]

    def haversine_km(one: tuple, other: tuple) -> float:
        lat, lng, other_lat, other_lng = map(math.radians, (*one[1:3], *other[1:3]))
        lng_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((lng - other_lng) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lng_term))
        )

    def expected_row(point: tuple) -> tuple:
        prices = [
            other[3]
            for other in points
            if other is not point and haversine_km(point, other) <= 1
        ]
        return (
            point[0],
            len(prices),
            float(statistics.median(prices)) if prices else None,
        )

    df = spark.createDataFrame(
        points, "key int, latitude double, longitude double, price bigint"
    )
    result_df = neighbour_medians(df, "price", radius_km=1, task_rows=task_rows)
    assert collect_sorted_rows(result_df, "key", "neighbours", "median") == in_order(
        map(expected_row, points)
    )


def test_distance_computations_scale_subquadratically_with_cluster_size(monkeypatch):
    pair_counts = []

    def spy_squared_distances(queries, points, original=neighbours._squared_distances):
        pair_counts.append(queries.shape[1] * points.shape[1])
        return original(queries, points)

    def count_distance_computations(size: int) -> int:
        x, y, value = np.random.default_rng(0).uniform(0, 2, (3, size))
        queries = pa.table({"x": x, "y": y, "z": np.zeros(size)})
        points = queries.append_column("value", [value]).append_column(
            "weight", [np.ones(size)]
        )
        pair_counts.clear()
        result = neighbours._compute_box_medians(
            pa.concat_tables([queries, points], promote_options="default"), reach=1
        )
        for row in result.take(np.arange(0, size, 97)).to_pylist():
            nearby_values = np.sort(
                value[(x - row["x"]) ** 2 + (y - row["y"]) ** 2 <= 1]
            )
            assert list(row.values())[3:] == [
                len(nearby_values),
                *nearby_values[len(nearby_values) // 2 - 1 :][:3],
            ]
        return sum(pair_counts)

    monkeypatch.setattr(neighbours, "_squared_distances", spy_squared_distances)
    assert count_distance_computations(32_000) < min(
        9 * count_distance_computations(8_000), 32_000**2 / 8
    )
