import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roomtide.llm.cube import run_flight_phase, run_landing_phase
from roomtide.llm.mixing import apply_mix, plan_mix
from roomtide.llm.queries import source_mix
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def create_sized_documents(spark, sizes_by_source: dict):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


def collect_source_targets(plan) -> dict:
    return dict(plan.select("source", "target").distinct().collect())


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(0)
    sizes = [5, 5, 5, 0, *(rng.randrange(400) for _ in range(26))]
    probabilities = [rng.random() for _ in range(30)]
    trials = np.array(
        [
            run_flight_phase(probabilities, sizes, random.Random(seed))
            for seed in range(3000)
        ]
    )
    assert ((trials % 1 != 0).sum(axis=1) <= 2).all()
    assert np.allclose(trials.sum(axis=1), sum(probabilities)) and np.allclose(
        trials @ sizes, np.dot(probabilities, sizes)
    )
    assert np.allclose(trials.mean(axis=0), probabilities, atol=0.035)


@pytest.mark.parametrize("left", [(0.1, 0.2), (0.9, 0.7)])
def test_landing_phase_preserves_probabilities_with_count_error_below_one(left):
    trials = np.array(
        [
            run_landing_phase([1.0, *left, 0.0], random.Random(seed))
            for seed in range(4000)
        ]
    )
    assert np.allclose(trials.mean(axis=0), [1, *left, 0], atol=0.025)
    assert (abs(trials.sum(axis=1) - 1 - sum(left)) < 1).all()


def test_sampler_preserves_inclusion_probabilities_with_oversized_document(spark):
    docs = create_sized_documents(
        spark, {f"source {i}": [1000, *[50] * 10] for i in range(400)}
    )
    plan = plan_mix(docs, (1,), share=0.3, lane_rows=8).toPandas()
    assert plan.groupby("size")["copies"].mean().tolist() == pytest.approx(
        [0.3, 0.3], abs=0.06
    )
    assert set(plan.groupby("source")["copies"].sum()) == {3, 4}


def test_excess_from_capped_sources_is_fully_redistributed(spark):
    # Weights are 1, 2, 3, 1 for B, a, é, null. é hits its cap immediately, null only after the excess is redistributed.
    plan = plan_mix(
        create_sized_documents(
            spark, {"a": [1] * 400, "B": [1] * 250, "é": [10], None: [40]}
        ),
        (1, 2, 3),
    )
    assert collect_source_targets(plan) == pytest.approx(
        {"B": 550 / 3, "a": 1100 / 3, "é": 30, None: 120}
    )
    sampled_sizes = dict(
        plan.groupBy("source").agg(F.sum(col("copies") * col("size"))).collect()
    )
    assert (
        sampled_sizes["B"] in (183, 184)
        and sampled_sizes["a"] in (366, 367)
        and (sampled_sizes["é"], sampled_sizes[None]) == (30, 120)
    )


def test_targets_follow_named_weights_and_are_capped_by_max_repeats(spark):
    docs = create_sized_documents(
        spark, {"a": [10] * 10, "b": [10] * 10, None: [10] * 20}
    )
    assert collect_source_targets(plan_mix(docs, {"a": 3, None: 1}, share=0.5)) == {
        "a": 150,
        "b": 0,
        None: 50,
    }
    assert collect_source_targets(
        plan_mix(docs, {"a": 3, None: 1}, share=9, max_repeats=2)
    ) == {"a": 200, "b": 0, None: 400}


def test_skewed_source_stays_balanced_across_multiple_sampling_levels(spark):
    rng = random.Random(1)
    docs = create_sized_documents(
        spark, {"hot": [rng.randint(1, 60) for _ in range(3000)], "rare": [30] * 700}
    )
    plan = plan_mix(docs, (1, 1), lane_rows=32)
    hot_pdf = plan.where("source = 'hot'").toPandas()
    assert abs((hot_pdf["copies"] * hot_pdf["size"]).sum() - hot_pdf["target"][0]) <= 30
    assert (
        abs(
            hot_pdf["copies"].sum()
            - 3000 * hot_pdf["target"][0] / hot_pdf["source_size"][0]
        )
        < 2
    )
    assert len(hot_pdf) == 3000 and set(hot_pdf["copies"]) == {0, 1}
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), (1, 1), lane_rows=32)
    ) == collect_sorted_rows(plan)


def test_handles_nulls_duplicate_rows_long_texts_and_extra_columns(spark):
    rows = [
        (None, "a b", "s"),
        (1, None, "s"),
        (2, "", "t"),
        (3, "c", "s"),
        (3, "c", "s"),
        (4, "w " * 10**6, "u"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    plan = plan_mix(docs, {"s": 1, "t": 1})
    assert collect_sorted_rows(plan, "doc_id", "size", "copies") == [
        (None, 2, 3),
        (1, 0, 3),
        (2, 0, 0),
        (3, 2, 3),
        (4, 10**6, 0),
    ]
    expected = [(doc_id, copy, "size") for doc_id in (None, 1) for copy in range(3)]
    expected += [(3, copy, "size") for copy in (0, 0, 1, 1, 2, 2)]
    assert (
        collect_sorted_rows(apply_mix(docs, plan), "doc_id", "copy", "size") == expected
    )
    assert plan_mix(docs.where("doc_id < 0"), (1, 2, 3)).count() == 0


def reference_targets(sizes: list[int]) -> list[float]:
    weights, capped = [i % 3 + 1 for i in range(len(sizes))], set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        budget_per_weight = remaining_budget / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            3 * sizes[i] if i in capped else weight * budget_per_weight
            for i, weight in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        ):
            return targets
        capped |= over_cap


def test_sample_data_source_totals_are_within_landing_phase_error(spark, sample_data):
    mix = source_mix(spark, str(sample_data / "sf0.1")).toPandas()
    aggregations = {
        "taken": "sum",
        "copies": "sum",
        "doc_id": "count",
        "size": "max",
        "source_size": "max",
        "target": "max",
    }
    sources = mix.groupby("source").agg(aggregations)
    assert sources["target"].tolist() == pytest.approx(
        reference_targets(sources["source_size"].tolist())
    )
    assert (
        abs(
            sources["copies"]
            - sources["doc_id"] * sources["target"] / sources["source_size"]
        )
        < 1
    ).all()
    errors = abs(sources["taken"] - sources["target"])
    assert (errors < sources["size"]).all() and (errors / sources["target"]).quantile(
        0.8
    ) < 0.005
    assert mix["doc_id"].is_unique and (mix["taken"] <= 3 * mix["size"]).all()
