"""Operators that sample, assign indices or iterate must return the same rows after shuffle output is lost."""

import pytest

from roomtide.llm import queries
from tests.support import losing_shuffle_output, collect_sorted_rows

NAMES = [
    "repeated_passages",
    "source_mix",
    "training_order",
    "document_duplicates",
    "packed_pieces",
]
NAMES += ["token_alignments", "embedding_clusters"]


@pytest.fixture(scope="module")
def results(spark, sample_data, side_by_side):
    def run_query(name: str) -> list[tuple]:
        return collect_sorted_rows(
            getattr(queries, name)(spark.newSession(), str(sample_data / "sf0.001"))
        )

    baseline = side_by_side(test_results_survive_lost_shuffle_output, run_query)
    with losing_shuffle_output(spark):
        return baseline, side_by_side(
            test_results_survive_lost_shuffle_output, run_query
        )


@pytest.mark.parametrize("name", NAMES)
def test_results_survive_lost_shuffle_output(results, name):
    baseline, recovered = results
    assert recovered[name].result() == baseline[name].result()
