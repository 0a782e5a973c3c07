"""Test jobs on the minimal inputs of a new collector: empty tables, or a single hotel with constant values."""

from datetime import date, timedelta

import pytest

from roomtide.cli import find_jobs
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_MASTER
from tests.support import DEFAULT_DATE, Collector, collect_sorted_rows

JOBS = find_jobs()
METADATA_ROW_COUNTS = {
    "run_crawl_cycle": 5,
    "cascade_delete_hotels": 6,
    "reload_tables_from_dump": 48,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("empty")
    landing_dir = tmp_path_factory.mktemp("landing")

    def run_job(name: str) -> list:
        required_options = {
            "ingest_page_files": {"landing_dir": str(landing_dir)},
            "run_crawl_cycle": {"run_date": DEFAULT_DATE},
        }
        return (
            Collector(spark, base_dir / name)
            .run(JOBS[name], **required_options.get(name, {}))
            .collect()
        )

    return side_by_side(test_every_job_runs_on_empty_tables, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == METADATA_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("days", [13, 60])
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.startswith("roomtide.models")
    ],
)
def test_every_model_handles_single_room_with_constant_availability(
    collector, name, days
):
    collector.add(
        ROOM_MASTER,
        {
            "room_id": 11,
            "max_available": 3,
            "active": True,
            "price": 80 if days == 60 else None,
        },
    )
    nights = (date(2024, 10, 26) - timedelta(days_ago) for days_ago in range(days))
    collector.add(
        DAILY_SNAPSHOTS,
        *({"room_id": 11, "checkin": night, "available_rooms": 2} for night in nights)
    )
    predictions = collect_sorted_rows(
        collector.run(
            JOBS[name], **({"min_nights": 7} if name == "segment_hotels" else {})
        )
    )
    assert predictions and all(0 <= row[-1] <= 100 for row in predictions)
