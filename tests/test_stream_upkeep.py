"""Tests for long-running streams: deduplication without per-page streaming state, and modified file detection."""

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from roomtide.schemas import HOTEL_PAGES
from roomtide.sources import deliveries
from roomtide.sources.deliveries import ChangedDeliveryError, DeliveryTracker
from roomtide.streaming import runner
from roomtide.streaming.monitoring import (
    CRAWL_SESSIONS,
    FETCH_WINDOWS,
    stream_crawl_sessions,
    stream_fetch_windows,
)
from roomtide.streaming.runner import processed_pages_table, with_page_deduplication
from tests.support import day, inject_commit_failure, collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [(stream_fetch_windows, FETCH_WINDOWS), (stream_crawl_sessions, CRAWL_SESSIONS)],
)
def test_page_is_counted_once_despite_duplicates_and_commit_failure(
    collector, monkeypatch, job, table
):
    collector.add(HOTEL_PAGES, {"page_id": 1}, {"page_id": 1})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        inject_commit_failure(patch, processed_pages_table(table))
        collector.run(job)
    collector.add(HOTEL_PAGES, {"page_id": 1}, {"page_id": 2})
    assert set(collect_sorted_rows(collector.run(job), "page_count")) == {(2,)}
    assert collector.stored(processed_pages_table(table), "page_id") == [(1,), (2,)]
    checkpoint_entries = {
        entry.name for entry in (collector.store_dir / "streams" / table.name).iterdir()
    }
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


def test_deduplication_reads_only_run_date_partitions_in_batch(spark, collector):
    def make_batch(*pages: tuple[int, int]):
        return spark.createDataFrame(
            [(page_id, day(run_day)) for page_id, run_day in pages],
            processed_pages_table(FETCH_WINDOWS).ddl,
        )

    def record_batch(new_pages_df, store) -> None:
        partitions_read = {
            path.split("/")[-2]
            for path in new_pages_df.inputFiles()
            if "run_date=" in path
        }
        recorded_batches.append(
            (collect_sorted_rows(new_pages_df, "page_id"), partitions_read)
        )

    recorded_batches = []
    process_batch = with_page_deduplication(FETCH_WINDOWS, record_batch)
    process_batch(
        make_batch(*((run_day, run_day) for run_day in range(40))), collector.store()
    )
    process_batch(make_batch((3, 3), (100, 3), (101, 40)), collector.store())
    process_batch(make_batch((100, 3)), collector.store())
    assert recorded_batches[1:] == [([(100,), (101,)], {f"run_date={day(3)}"})]


def test_follow_mode_fails_when_processed_file_is_modified(
    spark, collector, monkeypatch
):
    monkeypatch.setattr(runner, "FILE_CHECK_SECONDS", 0.2)
    larger_file = collector.add(HOTEL_PAGES, {"page_id": 1}, {"page_id": 2}).rename(
        collector.data_dir / "grown"
    )
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(collector.run, stream_fetch_windows, follow=True)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            delivered_file = collector.add(HOTEL_PAGES, {"page_id": 1})
            # Wait twice: the first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            larger_file.replace(delivered_file)
            with pytest.raises(ChangedDeliveryError, match=delivered_file.name):
                future.result(timeout=60)
            assert not query.isActive
        finally:
            query.stop()


def test_tracker_records_incrementally_and_detects_changes_to_oldest_file(
    collector, monkeypatch, tmp_path
):
    def create_tracker() -> DeliveryTracker:
        return DeliveryTracker(
            collector.store().deliveries(HOTEL_PAGES), str(records_dir)
        )

    monkeypatch.setattr(deliveries, "_FULL_RECORD_EVERY", 3)
    records_dir = tmp_path / "records"
    delivered_files = []
    tracker = create_tracker()
    for _ in range(4):
        delivered_files.append(collector.add(HOTEL_PAGES, {}))
        tracker.check()
    create_tracker().check()
    assert [
        len(json.loads(path.read_text())) for path in sorted(records_dir.glob("*.json"))
    ] == [1, 1, 3, 1, 1]
    for path in delivered_files[0], delivered_files[3]:
        shutil.copy(collector.add(HOTEL_PAGES, {}, {}), path)
    with pytest.raises(ChangedDeliveryError, match="2 such files"):
        create_tracker()


def test_file_deleted_during_listing_is_skipped(collector):
    rotated_file = collector.add(HOTEL_PAGES, {})
    listing = collector.store().deliveries(HOTEL_PAGES)
    rotated_file.unlink()
    assert list(listing.identities) == ["/part-0.parquet"]
