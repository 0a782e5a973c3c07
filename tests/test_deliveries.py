"""Test interleaved collector and job writes to shared tables, and handling of redelivered files."""

import pytest

from roomtide.jobs.backfill import backfill_snapshots
from roomtide.jobs.catalogue import import_hotels
from roomtide.jobs.compaction import compact_daily_snapshots
from roomtide.jobs.hotels import reset_processed_flags
from roomtide.jobs.intake import (
    SHARED_TABLES,
    IdCollisionError,
    merge_collector_deliveries,
)
from roomtide.jobs.snapshots import take_daily_snapshot
from roomtide.schemas import (
    API_PAYLOADS,
    DAILY_SNAPSHOTS,
    HOTEL_PAGES,
    HOTELS,
    ROOM_MASTER,
)
from roomtide.sources.deliveries import ChangedDeliveryError
from roomtide.sources.ids import JOB_ID_RANGE
from roomtide.sources.removals import REMOVED_HOTELS
from roomtide.sources.store import TableStore
from roomtide.streaming.pages import stream_daily_snapshot
from tests.support import (
    at,
    day,
    link,
    listing,
    room_row,
    rooms_page,
    collect_sorted_rows,
)

OPEN_PAGE = rooms_page(room_row(11, "Twin", 2))


def test_collector_ids_do_not_collide_with_job_generated_ids(collector):
    collector.add(HOTELS, {"hotel_id": 1, "link": link("a")})
    collector.add(DAILY_SNAPSHOTS, {"id": 1})
    collector.add(API_PAYLOADS, listing("b", "c", payload_id=40))
    collector.add(HOTEL_PAGES, {"page_id": 50, "html": OPEN_PAGE})
    imported_id_by_link = dict(
        collect_sorted_rows(collector.run(import_hotels), "link", "hotel_id")
    )
    collector.run(take_daily_snapshot)
    for _ in range(2):
        collector.add(HOTELS, {"hotel_id": 2, "link": link("b")})
        collector.add(DAILY_SNAPSHOTS, {"id": 2})

    rows = collect_sorted_rows(collector.run(merge_collector_deliveries))
    assert [
        (table, None if row_id in JOB_ID_RANGE else row_id, *rest)
        for table, row_id, *rest in rows
    ] == [
        ("daily_snapshots", 1, "collector", 1, None),
        ("daily_snapshots", 2, "collector", 2, None),
        ("daily_snapshots", None, "take_daily_snapshot", 50, "Twin"),
        ("hotels", 1, "collector", 1, link("a")),
        ("hotels", 2, "collector", 2, link("b")),
        ("hotels", None, "import_hotels", 40, link("c")),
    ]
    superseded_hotels = collector.stored(
        REMOVED_HOTELS, "hotel_id", "reason", "successor_id"
    )
    assert superseded_hotels == [(imported_id_by_link[link("b")], "superseded", 2)]

    versions = [collector.store().version(table) for table in SHARED_TABLES]
    collector.add(DAILY_SNAPSHOTS, {"id": 3})
    collector.add(HOTELS, {"hotel_id": imported_id_by_link[link("b")]})
    with pytest.raises(IdCollisionError, match="hotels"):
        collector.run(merge_collector_deliveries)
    assert [collector.store().version(table) for table in SHARED_TABLES] == versions


def test_redelivered_batch_is_ignored_after_compaction_and_file_deletion(collector):
    batch = [{"id": row_id} for row_id in (-1, 0, 63, 64)]
    first_file = collector.add(DAILY_SNAPSHOTS, *batch)
    collector.run(merge_collector_deliveries)
    collector.run(compact_daily_snapshots)
    first_file.unlink()
    collector.add(DAILY_SNAPSHOTS, *batch, {"id": 62})
    assert collect_sorted_rows(collector.run(merge_collector_deliveries), "id") == [
        (62,),
        (64,),
    ]


def test_single_file_table_with_appended_rows_is_rejected_until_merged(
    spark, collector, tmp_path
):
    (data_dir := tmp_path / "single files").mkdir()
    for table in SHARED_TABLES:
        collector.add(table, {"hotel_id": 1, "processed": True}).replace(
            data_dir / f"{table.name}.parquet"
        )
    job_dirs = str(data_dir), str(collector.store_dir)
    reset_processed_flags(spark, *job_dirs)
    updated_file = collector.add(
        HOTELS, *({"hotel_id": hotel_id, "processed": True} for hotel_id in (1, 2))
    )
    updated_file.replace(data_dir / "hotels.parquet")
    with pytest.raises(ChangedDeliveryError, match="hotels.parquet"):
        reset_processed_flags(spark, *job_dirs)
    merge_collector_deliveries(spark, *job_dirs)
    assert collect_sorted_rows(
        TableStore(spark, *job_dirs).read(HOTELS), "hotel_id", "processed"
    ) == [(1, False), (2, True)]


def test_overwritten_page_file_is_read_by_batch_job_and_rejected_by_stream(collector):
    first_file = collector.add(HOTEL_PAGES, {"page_id": 1, "html": OPEN_PAGE})
    collector.run(take_daily_snapshot)
    collector.run(stream_daily_snapshot)
    collector.add(
        HOTEL_PAGES, *({"page_id": page_id, "html": OPEN_PAGE} for page_id in (0, 1))
    ).replace(first_file)
    assert collect_sorted_rows(collector.run(take_daily_snapshot), "page_id") == [(0,)]
    with pytest.raises(ChangedDeliveryError, match=first_file.name):
        collector.run(stream_daily_snapshot)


def test_backfill_updates_only_target_row_when_ids_are_duplicated(collector):
    collector.add(ROOM_MASTER, {"room_id": 11, "max_available": 9})
    collector.add(
        DAILY_SNAPSHOTS,
        {"id": 1, "room_id": 11, "available_rooms": 2},
        {"id": 3, "room_id": 11, "available_rooms": 5, "checkin": day(1)},
        {
            "id": 3,
            "room_id": 11,
            "available_rooms": 7,
            "checkin": day(1),
            "hotel_id": 103,
        },
    )
    collector.run(
        backfill_snapshots, as_of=at(0), first_night=day(1), last_night=day(1)
    )
    stored_rows = collector.stored(DAILY_SNAPSHOTS, "id", "hotel_id", "available_rooms")
    assert stored_rows == [(1, 1, 2), (3, 1, 2), (3, 103, 7)]


def test_raises_when_job_id_range_is_exhausted(collector):
    collector.add(HOTELS, {"hotel_id": JOB_ID_RANGE[-1]})
    collector.add(API_PAYLOADS, listing("new"))
    with pytest.raises(Exception, match="out of ids"):
        collector.run(import_hotels)
