from datetime import date

import pytest

from roomtide.cli import build_parser, find_jobs, main
from roomtide.plans.probes import DETAIL_REQUESTS
from roomtide.schemas import HOTELS
from tests.support import collect_sorted_rows


def test_runs_job_with_job_specific_options(spark, collector, tmp_path):
    collector.add(HOTELS, {"hotel_id": 1, "priority": 3}, {"hotel_id": 2})
    path_args = [
        "--data",
        str(collector.data_dir),
        "--store",
        str(collector.store_dir),
        "--output",
        str(tmp_path / "out"),
    ]
    main(
        [
            "plan_detail_probes",
            *path_args,
            "--run-date",
            "2024-01-31",
            "--modes",
            "priority",
            "id",
            "--hotel-id",
            "2",
        ]
    )
    expected = [("id", 2, date(2024, 2, 29)), ("priority", 1, date(2024, 2, 29))]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out")), "run_mode", "hotel_id", "checkin"
        )
        == expected
    )
    assert (
        collector.stored(DETAIL_REQUESTS, "run_mode", "hotel_id", "checkin") == expected
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
