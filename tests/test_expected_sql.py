"""Compare each job that has expected SQL with that query's result, on both sample and fuzzed tables."""

from pathlib import Path

import pytest

from roomtide.cli import find_jobs
from roomtide.expected_sql import expected_sql, has_expected_sql
from roomtide.jobs.catalogue import adopt_collected_links, import_hotels
from tests.odd_tables import FuzzTableGenerator
from tests.support import (
    Collector,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

JOBS = {name: job for name, job in find_jobs().items() if has_expected_sql(name)}


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_data, tmp_path_factory) -> Path:
    if request.param == "sample":
        return sample_data / "sf0.01"
    collector = Collector(spark, tmp_path_factory.mktemp("odd"))
    for table, rows in FuzzTableGenerator(seed=1).all():
        collector.add(table, *rows)
    return collector.data_dir


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    def run_job_and_sql(name: str):
        result_df = JOBS[name](spark, str(data_dir))
        return (result_df.columns, collect_sorted_rows(result_df)), run_sql(
            expected_sql(name), data_dir
        )

    return side_by_side(test_job_matches_its_sql, run_job_and_sql)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(results, name):
    (columns, rows), (expected_columns, expected_rows) = results[name].result()
    assert expected_rows, "an empty result would prove nothing"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize(
    ("job", "name"),
    [(import_hotels, "imported_hotels"), (adopt_collected_links, "adopted_links")],
)
def test_new_hotels_match_expected_sql_ignoring_ids(spark, data_dir, job, name):
    assert_matches_sql(job(spark, str(data_dir)).drop("hotel_id"), name, data_dir)
