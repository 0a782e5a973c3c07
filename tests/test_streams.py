"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import re
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from roomtide.cli import find_jobs
from roomtide.expected_sql import expected_sql
from roomtide.jobs.compaction import compact_daily_snapshots
from roomtide.schemas import DAILY_SNAPSHOTS, HOTEL_PAGES, ROOM_MASTER, SEARCH_PAGES
from roomtide.sources import files
from roomtide.streaming.availability import (
    LATEST_AVAILABILITY,
    stream_latest_availability,
    stream_sellout_events,
)
from roomtide.streaming.monitoring import (
    FETCH_WINDOWS,
    stream_crawl_sessions,
    stream_fetch_windows,
    stream_retry_matches,
)
from roomtide.streaming.pages import (
    LIVE_SNAPSHOTS,
    LIVE_STAYS,
    stream_daily_snapshot,
    stream_room_master,
)
from tests.odd_tables import FuzzTableGenerator
from tests.support import (
    assert_matches_sql,
    at,
    day,
    min_stay_page,
    page,
    room_row,
    rooms_page,
    collect_sorted_rows,
    run_sql,
)

STREAMING_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_result_with_shuffled_input_and_crash_after_commit(
    collector, monkeypatch, name
):
    streaming_inputs = []
    for table, rows in FuzzTableGenerator(seed=2).all():
        if table in (HOTEL_PAGES, SEARCH_PAGES, DAILY_SNAPSHOTS):
            streaming_inputs.append((table, random.Random(0).sample(rows, len(rows))))
        else:
            collector.add(table, *rows)

    def add_input_chunk(chunk_index: int) -> None:
        for table, rows in streaming_inputs:
            collector.add(table, *rows[chunk_index::4])

    def commit_then_crash(spark, path, content, create_file=files.create_file) -> None:
        create_file(spark, path, content)
        if re.search(r"/_versions/\d+\.json$", path):
            raise RuntimeError("power cut")

    add_input_chunk(0)
    collector.run(STREAMING_JOBS[name])
    add_input_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(files, "create_file", commit_then_crash)
        collector.run(STREAMING_JOBS[name])
    add_input_chunk(2)
    add_input_chunk(3)
    result_df = collector.run(STREAMING_JOBS[name], files_per_batch=1)

    if name == "stream_new_links":
        _, expected = run_sql(expected_sql(name), collector.data_dir)
        assert [(key, link[:255]) for key, link in collect_sorted_rows(result_df)] == [
            (key, key) for key, _ in expected
        ]
    else:
        assert_matches_sql(result_df, name, collector.data_dir)


@pytest.mark.parametrize(
    "name", ["stream_sellout_events", "stream_retry_matches", "stream_crawl_sessions"]
)
def test_matches_batch_result_with_mostly_time_ordered_input(collector, name):
    """Each batch covers a short time range, which checks that the data it skips cannot affect the result."""
    table, time_column = (
        (DAILY_SNAPSHOTS, "checkin")
        if name == "stream_sellout_events"
        else (HOTEL_PAGES, "fetched_at")
    )
    rows = sorted(
        next(
            rows
            for candidate, rows in FuzzTableGenerator(seed=4).all()
            if candidate == table
        ),
        key=lambda row: row[time_column],
    )
    rng, batches = random.Random(0), defaultdict(list)
    for index, row in enumerate(rows):
        batches[5 * index // len(rows) + (rng.random() < 0.02)].append(row)
    for batch_id in sorted(batches):
        collector.add(table, *batches[batch_id])
        result_df = collector.run(STREAMING_JOBS[name])
    assert_matches_sql(result_df, name, collector.data_dir)


def test_batches_do_not_rewrite_earlier_day_partitions(spark, collector):
    for offset in range(40):
        collector.add(HOTEL_PAGES, {"fetched_at": at(offset * 24 * 3600)})
    collector.spark = spark.newSession()
    collector.spark.conf.set("spark.sql.shuffle.partitions", "1")
    assert collector.run(stream_fetch_windows, files_per_batch=1).count() == 4 * 40
    written_partitions = sorted(
        map(str, (collector.store_dir / FETCH_WINDOWS.name).glob("*/day=*"))
    )
    assert len(
        written_partitions
    ) == 40 and written_partitions == collector.store().folders(FETCH_WINDOWS)


def test_daily_stream_is_stateless_and_handles_pages_arriving_weeks_late(
    spark, collector
):
    def make_page(night: int, second: int, available: int) -> dict:
        return {
            "checkin": day(night),
            "fetched_at": at(second),
            "html": rooms_page(room_row(11, "Twin", available)),
        }

    for night in range(40):
        collector.add(HOTEL_PAGES, make_page(night, 0, 1))
    collector.spark = spark.newSession()
    collector.spark.conf.set("spark.sql.shuffle.partitions", "1")
    collector.run(stream_daily_snapshot, files_per_batch=5)
    assert not (collector.store_dir / "streams/daily_snapshot/state").exists()
    for table in (LIVE_STAYS, LIVE_SNAPSHOTS):
        assert len(list((collector.store_dir / table.name).glob("*/checkin=*"))) == 40

    collector.add(HOTEL_PAGES, make_page(0, -1, 2), make_page(1, 1, 3))
    changed_df = collector.run(stream_daily_snapshot).filter("available_rooms > 1")
    assert collect_sorted_rows(changed_df, "checkin", "available_rooms") == [
        (day(1), 3)
    ]
    assert (
        len(list((collector.store_dir / LIVE_SNAPSHOTS.name).glob("*/checkin=*"))) == 41
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_room_master, ROOM_MASTER),
        (stream_latest_availability, LATEST_AVAILABILITY),
    ],
)
def test_batch_rewrites_only_affected_hotel_block_partitions(collector, job, table):
    def add_availability(available: int, *hotel_ids: int) -> None:
        html = rooms_page(room_row(11, "Twin", available))
        collector.add(
            HOTEL_PAGES,
            *(
                {"hotel_id": hotel_id, "crawl": "master", "html": html}
                for hotel_id in hotel_ids
            ),
        )
        collector.add(
            DAILY_SNAPSHOTS,
            *(
                {"hotel_id": n, "room_id": 11, "available_rooms": available}
                for n in hotel_ids
            ),
        )

    add_availability(1, 1, 2, 2000, 3000)
    collector.run(job)
    before = set(collector.store().folders(table))
    add_availability(2, 2)
    assert collector.run(job).count() == 4
    assert [
        folder.rpartition("/")[2]
        for folder in before - set(collector.store().folders(table))
    ] == ["hotel_block=0"]


def test_streams_read_only_committed_appends_exactly_once(
    spark, collector, monkeypatch
):
    def append_snapshot(count: int) -> None:
        column_exprs = (
            "1 AS hotel_id",
            "11 AS room_id",
            f"{count} AS available_rooms",
            f"DATE '{day(count)}' AS checkin",
        )
        collector.store().append(
            DAILY_SNAPSHOTS,
            spark.range(count, count + 1).selectExpr("id", *column_exprs),
        )

    def simulate_crash(*args) -> None:
        raise RuntimeError("power cut")

    collector.add(DAILY_SNAPSHOTS, {"room_id": 11, "available_rooms": 0})
    assert collect_sorted_rows(
        collector.run(stream_latest_availability), "available_rooms", "rows_seen"
    ) == [(0, 1)]
    for count, failing_step in [(9, "create_file"), (2, "finish_move")]:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(files, failing_step, simulate_crash)
            append_snapshot(count)
    assert collect_sorted_rows(
        collector.run(stream_latest_availability), "available_rooms", "rows_seen"
    ) == [(2, 2)]
    append_snapshot(3)
    collector.run(compact_daily_snapshots)
    assert collect_sorted_rows(
        collector.run(stream_latest_availability), "checkin", "rows_seen"
    ) == [(day(3), 3)]


def test_follow_mode_processes_files_as_they_arrive(spark, collector):
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(collector.run, stream_latest_availability, follow=True)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for count in (3, 0):
                collector.add(
                    DAILY_SNAPSHOTS, {"room_id": 11, "available_rooms": count}
                )
                # Wait twice: the first call can return after a directory listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                assert collector.stored(LATEST_AVAILABILITY, "available_rooms") == [
                    (count,)
                ]
            next_day_df = (
                collector.store()
                .read(DAILY_SNAPSHOTS)
                .limit(1)
                .withColumn("checkin", lit(day(1)))
            )
            collector.store().append(DAILY_SNAPSHOTS, next_day_df)
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "checkin", "rows_seen") == [(day(1), 3)]


def test_newer_page_replaces_stay_even_when_empty(collector):
    collector.add(
        HOTEL_PAGES, {"fetched_at": at(10), "html": rooms_page(room_row(11, "Twin", 2))}
    )
    assert collect_sorted_rows(
        collector.run(stream_daily_snapshot), "room_id", "available_rooms"
    ) == [(11, 2)]
    collector.add(HOTEL_PAGES, {"fetched_at": at(20), "html": page()})
    assert collector.run(stream_daily_snapshot).isEmpty()
    collector.add(
        HOTEL_PAGES, {"fetched_at": at(0), "html": rooms_page(room_row(12, "Suite", 1))}
    )
    assert collector.run(stream_daily_snapshot).isEmpty()


def test_later_batch_does_not_deactivate_previously_seen_room(collector):
    collector.add(
        ROOM_MASTER,
        *(
            {"room_id": room_id, "active": True, "max_available": 9}
            for room_id in (11, 12, 13)
        ),
    )
    for room_id in (11, 12):
        collector.add(
            HOTEL_PAGES,
            {"crawl": "master", "html": rooms_page(room_row(room_id, "Twin", 2))},
        )
        collector.run(stream_room_master)
    master_rows = collector.stored(ROOM_MASTER, "room_id", "max_available", "active")
    assert master_rows == [(11, 2, True), (12, 2, True), (13, 9, False)]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, collector):
    original_conf = spark.conf.getAll
    collector.run(stream_latest_availability)
    assert (
        "RocksDB"
        in (collector.store_dir / "streams/latest_availability/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_file_with_old_modification_time_is_processed(collector):
    collector.add(DAILY_SNAPSHOTS, {"room_id": 11, "available_rooms": 1})
    collector.run(stream_latest_availability)
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        collector.add(DAILY_SNAPSHOTS, {"room_id": 11, "available_rooms": 2}),
        (one_year_ago, one_year_ago),
    )
    assert collect_sorted_rows(
        collector.run(stream_latest_availability), "rows_seen"
    ) == [(2,)]


def test_late_row_updates_sellout_date(collector):
    def make_snapshot(night: int, count: int) -> dict:
        return {"room_id": 11, "checkin": day(night), "available_rooms": count}

    collector.add(
        DAILY_SNAPSHOTS, make_snapshot(0, 1), make_snapshot(1, 3), make_snapshot(5, 0)
    )
    assert collect_sorted_rows(
        collector.run(stream_sellout_events), "checkin", "previous_checkin"
    ) == [(day(5), day(1))]
    collector.add(DAILY_SNAPSHOTS, make_snapshot(3, 0))
    assert collect_sorted_rows(
        collector.run(stream_sellout_events), "checkin", "previous_checkin"
    ) == [(day(3), day(1))]


def test_late_retry_matches_original_page_without_self_match(collector):
    collector.add(
        HOTEL_PAGES,
        {"page_id": 1, "nights": 2, "fetched_at": at(5), "html": min_stay_page(2)},
    )
    assert collect_sorted_rows(collector.run(stream_retry_matches)) == [
        (1, 1, 2, None, None)
    ]
    collector.add(
        HOTEL_PAGES,
        {"page_id": 2, "nights": 2, "fetched_at": at(3605), "status": "timeout"},
    )
    assert collect_sorted_rows(collector.run(stream_retry_matches)) == [
        (1, 1, 2, 2, 3600)
    ]


def test_late_page_merges_two_sessions(collector):
    collector.add(
        HOTEL_PAGES, {"fetched_at": at(0)}, {"fetched_at": at(1200), "checkin": day(1)}
    )
    assert collector.run(stream_crawl_sessions).count() == 2
    collector.add(HOTEL_PAGES, {"fetched_at": at(600), "status": "timeout"})
    assert collect_sorted_rows(collector.run(stream_crawl_sessions)) == [
        (1, "daily", at(0), at(1200), 3, 2, 1)
    ]
