"""Jobs that number rows, iterate or write must produce the same result when shuffle output is lost mid-run."""

import pytest

from roomtide.cli import find_jobs
from tests.support import assert_matches_sql, losing_shuffle_output

JOBS = find_jobs()


@pytest.mark.parametrize(
    "name",
    ["take_daily_snapshot", "backfill_snapshots", "nearby_price_index", "room_lineage"],
)
def test_results_survive_lost_shuffle_output(spark, sample_data, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            JOBS[name](spark, str(sample_data / "sf0.01")), name, sample_data / "sf0.01"
        )
