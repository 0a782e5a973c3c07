"""Test that compacting small folders changes a table's storage layout without affecting jobs or streams."""

import pytest

from roomtide.jobs.housekeeping import merge_small_writes
from roomtide.jobs.snapshots import daily_ledger, take_daily_snapshot
from roomtide.schemas import DAILY_SNAPSHOTS, HOTEL_LINKS, HOTEL_PAGES, Table
from roomtide.sources import files
from roomtide.sources.small_folders import merge_small_folders
from roomtide.streaming import runner
from roomtide.streaming.availability import stream_latest_availability
from roomtide.streaming.monitoring import FETCH_WINDOWS, stream_fetch_windows
from tests.support import (
    DEFAULT_DATE,
    DEFAULT_TIMESTAMP,
    day,
    inject_commit_failure,
    room_row,
    rooms_page,
    collect_sorted_rows,
)

DAY_PARTITIONED_TABLE = Table(
    "by_day", {"id": "bigint", "day": "date"}, partition_by=("day",)
)


def deliver_page(collector, page_id: int) -> None:
    collector.add(
        HOTEL_PAGES,
        {
            "page_id": page_id,
            "hotel_id": page_id,
            "html": rooms_page(room_row(11, "Twin", 2)),
        },
    )


def test_compaction_after_crash_preserves_rows_ledger_and_reruns(
    collector, monkeypatch
):
    for page_id in (1, 2):
        deliver_page(collector, page_id)
        collector.run(take_daily_snapshot, run_id=f"nightly/{page_id}")
    deliver_page(collector, 3)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, DAILY_SNAPSHOTS)
        collector.run(take_daily_snapshot)
    before = collector.stored(DAILY_SNAPSHOTS)

    report = collect_sorted_rows(collector.run(merge_small_writes))
    assert report == [("daily_snapshots", 2, 1, 2), ("daily_snapshots_ledger", 3, 1, 3)]
    assert collector.stored(DAILY_SNAPSHOTS) == before
    assert collect_sorted_rows(daily_ledger(collector.store()).entries()) == [
        (1, DEFAULT_DATE, 1, True),
        (2, DEFAULT_DATE, 2, True),
    ]
    assert collect_sorted_rows(
        collector.run(take_daily_snapshot, run_id="nightly/2"), "page_id"
    ) == [(2,)]
    assert collect_sorted_rows(collector.run(take_daily_snapshot), "page_id") == [(3,)]
    assert collector.stored(DAILY_SNAPSHOTS, "page_id") == [(1,), (2,), (3,)]


def test_compaction_is_atomic_and_idempotent_and_preserves_source_rows(
    spark, collector, monkeypatch
):
    collector.add(HOTEL_LINKS, {"id": 99})
    for start_id in (0, 4):
        collector.store().append(HOTEL_LINKS, spark.range(start_id, start_id + 4))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, HOTEL_LINKS)
        collector.run(merge_small_writes)
    assert collect_sorted_rows(collector.run(merge_small_writes)) == [
        ("hotel_links", 2, 1, 8)
    ]
    assert collect_sorted_rows(collector.run(merge_small_writes)) == [
        ("hotel_links", 1, 1, 0)
    ]
    assert collector.stored(HOTEL_LINKS, "id") == [
        (link_id,) for link_id in (*range(8), 99)
    ]
    assert collector.store().version(HOTEL_LINKS).number == 3
    assert len(collector.store().read_written(HOTEL_LINKS).inputFiles()) == 1


def test_compacts_only_small_folders_in_fragmented_partitions(spark, collector):
    def append(*rows: tuple) -> None:
        collector.store().append(
            DAY_PARTITIONED_TABLE,
            spark.createDataFrame(rows, DAY_PARTITIONED_TABLE.ddl),
        )

    def compact(**options) -> list[int]:
        return [
            row_id
            for row_id, _ in collect_sorted_rows(
                merge_small_folders(
                    collector.store(),
                    DAY_PARTITIONED_TABLE,
                    2,
                    size_threshold,
                    **options,
                )
            )
        ]

    append(*((100 + 7919 * n, DEFAULT_DATE) for n in range(3000)))
    (large_folder,) = collector.store().folders(DAY_PARTITIONED_TABLE)
    size_threshold = files.total_bytes(spark, large_folder)
    append((1, DEFAULT_DATE), (2, day(1)), (3, None))
    append((4, None))
    append((5, DEFAULT_DATE))
    before = collector.stored(DAY_PARTITIONED_TABLE)
    assert compact(last_write_only=True) == [1, 5]
    assert compact() == [3, 4]
    assert compact() == []
    assert collector.stored(
        DAY_PARTITIONED_TABLE
    ) == before and large_folder in collector.store().folders(DAY_PARTITIONED_TABLE)
    with pytest.raises(ValueError, match="two folders"):
        merge_small_folders(collector.store(), DAY_PARTITIONED_TABLE, 1)


def test_stream_processes_rows_exactly_once_across_compaction(spark, collector):
    def append(row_id: int) -> None:
        columns = "id long, hotel_id long, room_id long, available_rooms int, checkin date, checkout date"
        df = spark.createDataFrame(
            [(row_id, 1, 11, 2, DEFAULT_DATE, day(1), DEFAULT_TIMESTAMP)],
            f"{columns}, created_at timestamp_ntz",
        )
        collector.store().append(DAILY_SNAPSHOTS, df)

    append(1)
    collector.run(stream_latest_availability)
    append(2)
    assert collect_sorted_rows(collector.run(merge_small_writes), "rows_moved") == [
        (2,)
    ]
    assert collect_sorted_rows(
        collector.run(stream_latest_availability), "id", "rows_seen"
    ) == [(2, 2)]


def test_stream_auto_compacts_and_recovers_from_crash_after_compaction(
    spark, collector, monkeypatch
):
    def compact_then_fail(*args, **kwargs):
        if not merge_small_folders(*args, **kwargs).isEmpty():
            raise RuntimeError("power cut")

    monkeypatch.setattr(runner, "MERGE_AT_FOLDERS", 3)
    collector.spark = spark.newSession()
    collector.spark.conf.set("spark.sql.shuffle.partitions", "1")
    for page_id in range(6):
        collector.add(HOTEL_PAGES, {"page_id": page_id}, {"page_id": 0})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(runner, "merge_small_folders", compact_then_fail)
        collector.run(stream_fetch_windows, files_per_batch=1)
    assert set(
        collect_sorted_rows(
            collector.run(stream_fetch_windows, files_per_batch=1), "page_count"
        )
    ) == {(6,)}

    store = collector.store()
    processed_table = runner.processed_pages_table(FETCH_WINDOWS)
    versions = (
        store.version(processed_table, i + 1)
        for i in range(store.version(processed_table).number)
    )
    assert [len(version.folders) for version in versions] == [1, 2, 3, 1, 2, 3, 1, 2]
    assert collector.stored(processed_table, "page_id") == [
        (page_id,) for page_id in range(6)
    ]
