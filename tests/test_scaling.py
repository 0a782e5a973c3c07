"""Check the physical plan properties that jobs need in order to scale to large, skewed tables."""

import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from roomtide.cli import find_jobs
from roomtide.jobs.cycle import STAGES
from roomtide.schemas import DAILY_SNAPSHOTS, HOTELS, ROOM_MASTER
from roomtide.session import default_settings

JOBS = find_jobs()
BATCH_JOBS = [
    name
    for name in JOBS
    if not name.startswith("stream_") and name != "ingest_page_files"
]

# Simulate cluster scale: no table is small enough to broadcast, and the most polled hotel causes partition skew.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
NESTED_PAGE_JOB_COUNTS = {"run_crawl_cycle": len(STAGES), "run_with_lasting_deletes": 2}
PAGE_SCAN = re.compile(r"FileScan parquet \[[^\]]*\bhtml#")


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    normalized_plan = re.sub(
        r"\n(?![ :+])", " ", df._jdf.queryExecution().executedPlan().toString()
    )
    return re.sub(r"\n([ :]*)\+- == Initial Plan ==(?:\n\1 .*)*", "", normalized_plan)


@pytest.fixture(scope="module")
def plans_of(spark):
    """Yield a function that runs a job and returns the final physical plans of its writes and its result."""
    written_dfs_by_job: dict[str, list[DataFrame]] = defaultdict(list)
    spark_context = spark.sparkContext

    def recording_init(writer, df, original_init=DataFrameWriter.__init__):
        written_dfs_by_job[spark_context.getLocalProperty("job under test")].append(df)
        original_init(writer, df)

    def get_job_plans(name: str, *dirs, **options) -> list[str]:
        spark_context.setLocalProperty("job under test", name)
        result_df = JOBS[name](spark, *map(str, dirs), **options)
        return [
            get_final_plan(df) for df in (*written_dfs_by_job.pop(name, ()), result_df)
        ]

    for key, value in LARGE_TABLE_CONFIG.items():
        spark.conf.set(key, value)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield get_job_plans
    for key in LARGE_TABLE_CONFIG:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def sample_plans(plans_of, sample_data, side_by_side):
    test_func = test_no_job_pairs_all_rows_forces_a_broadcast_or_reads_pages_twice
    return side_by_side(test_func, lambda name: plans_of(name, sample_data / "sf0.001"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_job_pairs_all_rows_forces_a_broadcast_or_reads_pages_twice(
    sample_plans, name
):
    plans = "\n".join(sample_plans[name].result())
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BroadcastHashJoin|BatchEvalPython",
        plans,
    )
    assert not re.findall(
        r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )", plans
    )
    assert len(PAGE_SCAN.findall(plans)) <= NESTED_PAGE_JOB_COUNTS.get(name, 1)


@pytest.mark.parametrize(
    ("name", "joins"),
    [("recover_room_ids", 1), ("validate_snapshots", 2), ("cascade_delete_hotels", 1)],
)
def test_raw_snapshot_joins_split_skewed_hotel_partition(
    plans_of, collector, name, joins
):
    collector.add(HOTELS, *({"hotel_id": hotel} for hotel in range(20)))
    collector.add(
        ROOM_MASTER,
        *(
            {"hotel_id": hotel, "room_id": 11, "room_type": "Twin"}
            for hotel in range(20)
        )
    )
    skewed_rows = [
        {"hotel_id": hotel, "room_type": "Twin", "checkin": date(2024, 9, 1)}
        for hotel in [1] * 2000 + [*range(20)]
    ]
    for _ in range(4):
        collector.add(DAILY_SNAPSHOTS, *skewed_rows)
    assert (
        max(plan.count("skew=true") for plan in plans_of(name, collector.data_dir))
        == joins
    )


def test_incremental_snapshot_scans_pages_once(spark, plans_of, sample_data, tmp_path):
    dirs = str(sample_data / "sf0.001"), str(tmp_path)
    JOBS["take_daily_snapshot"](spark, *dirs, shard=0)
    assert (
        len(PAGE_SCAN.findall("\n".join(plans_of("take_daily_snapshot", *dirs)))) == 1
    )


@pytest.mark.parametrize("name", ["take_daily_snapshot", "take_month_snapshot"])
def test_snapshot_skips_parsing_without_new_pages(
    spark, plans_of, sample_data, tmp_path, name
):
    dirs = str(sample_data / "sf0.001"), str(tmp_path)
    assert PAGE_SCAN.findall("\n".join(plans_of(name, *dirs)))
    assert not PAGE_SCAN.findall("\n".join(plans_of(name, *dirs)))


@pytest.mark.parametrize(
    "name", ["update_hotel_details", "refresh_room_master", "run_master_crawl"]
)
def test_hotels_are_filtered_before_page_parsing(plans_of, sample_data, name):
    (plan,) = filter(
        PAGE_SCAN.search, plans_of(name, sample_data / "sf0.01", mode="priority")
    )
    plan_above_scan = plan[: PAGE_SCAN.search(plan).start()]
    assert plan_above_scan.rindex("LeftSemi") > plan_above_scan.rindex("Generate")


def test_duplicate_listing_join_splits_skewed_partition(plans_of, collector):
    for offset in range(4):
        collector.add(
            HOTELS, *({"hotel_id": hotel} for hotel in range(offset, 4000, 4))
        )
    assert any(
        "skew=true" in plan
        for plan in plans_of("duplicate_listing_groups", collector.data_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of, sample_data):
    (plan,) = plans_of("room_stats", sample_data / "sf0.001")
    (columns, filters), *_ = re.findall(
        r"FileScan parquet \[([^\]]*checkin[^\]]*)\].*PushedFilters: \[([^\]]*)", plan
    )
    assert (
        "room_type" not in columns
        and "GreaterThanOrEqual(checkin,2024-09-28)" in filters
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [("recover_room_names", "IsNull(room_type)"), ("misread_prices", ">= 2400.0")]
    + [
        ("repair_snapshot_history", expr)
        for expr in ("IsNull(room_type)", "GreaterThanOrEqual(price,8050)")
    ],
)
def test_repair_jobs_filter_out_valid_rows_before_join(
    spark, plans_of, collector, name, condition
):
    room = {"room_id": 11, "room_type": "Twin", "available_rooms": 1, "price": 80}
    collector.add(ROOM_MASTER, room)
    collector.add(
        DAILY_SNAPSHOTS,
        room,
        room | {"checkin": date(2024, 9, 1), "room_type": None, "price": 8050},
    )
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = re.findall("FileScan .*", "\n".join(plans_of(name, collector.data_dir)))
    assert any(condition in scan for scan in scans)
