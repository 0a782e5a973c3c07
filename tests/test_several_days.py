"""Integration tests for jobs that share a store while new collector data keeps arriving."""

import json
from datetime import date
from decimal import Decimal

import pytest

from roomtide.jobs import backfill, catalogue, compaction, hotels, room_ids, rooms
from roomtide.jobs.cycle import run_crawl_cycle
from roomtide.jobs.daily_pages import DAILY_RETRIES, process_daily_pages
from roomtide.jobs.ingest import ingest_page_files
from roomtide.jobs.integrity import DEPENDENT_TABLES, cascade_delete_hotels
from roomtide.jobs.master_crawl import MASTER_REQUESTS, MASTER_RETRIES, run_master_crawl
from roomtide.jobs.offer_maxima import OFFER_MAXIMA, accumulate_offer_maxima
from roomtide.jobs.region_discovery import OPEN_API_REQUESTS, run_region_discovery
from roomtide.plans import discovery, probes, resume
from roomtide.schemas import (
    API_PAYLOADS,
    DAILY_SNAPSHOTS,
    HOTEL_PAGES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    ROOMS,
)
from roomtide.sources.ids import JOB_ID_RANGE
from roomtide.streaming.availability import stream_sellout_events
from roomtide.streaming.pages import stream_daily_snapshot
from tests.support import (
    CLOSED_PAGE,
    at,
    day,
    inject_commit_failure,
    listing,
    min_stay_page,
    page,
    room_row,
    rooms_page,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        (resume.resume_daily_run, DAILY_SNAPSHOTS, {"run_date": day(0)}),
        (resume.resume_month_run, MONTH_SNAPSHOTS, {"run_date": day(0)}),
        (
            backfill.backfill_snapshots,
            DAILY_SNAPSHOTS,
            {"as_of": at(0), "first_night": day(0), "last_night": day(1)},
        ),
        (compaction.compact_daily_snapshots, DAILY_SNAPSHOTS, {}),
        (compaction.compact_month_snapshots, MONTH_SNAPSHOTS, {"since": day(0)}),
        (hotels.reset_processed_flags, HOTELS, {}),
    ],
)
def test_rows_arriving_after_a_job_are_visible(collector, job, table, options):
    key = next(iter(table.columns))
    collector.add(ROOM_MASTER, {"room_id": 11, "max_available": 9})
    collector.add(table, {key: 1, "room_id": 11, "available_rooms": 2})
    collector.run(job, **options)
    before = collector.stored(table, key)
    collector.add(
        table,
        {key: 501, "room_id": 11},
        {key: 502, "room_id": 11, "created_at": at(30 * 24 * 3600)},
    )
    assert collector.stored(table, key) == sorted([*before, (501,), (502,)])


@pytest.mark.parametrize(
    ("job", "table", "run_id", "at_last"),
    [
        (resume.resume_daily_run, DAILY_SNAPSHOTS, None, [2, 4]),
        (resume.resume_month_run, MONTH_SNAPSHOTS, "restart/1", [2, 4, 6]),
    ],
)
def test_resume_is_idempotent(collector, job, table, run_id, at_last):
    for input_table in (HOTELS, table):
        collector.add(input_table, *({"hotel_id": hotel} for hotel in (2, 4, 6)))
    for _ in range(2):
        assert set(
            collect_sorted_rows(
                collector.run(job, run_date=day(0), run_id=run_id), "hotel_id", "reason"
            )
        ) == {(6, "redo")}
        assert collector.stored(table, "hotel_id") == [(2,), (4,)]
    collector.add(table, {"hotel_id": 6})
    collector.run(job, run_date=day(0), run_id=run_id)
    assert collector.stored(table, "hotel_id") == [(hotel,) for hotel in at_last]


def test_pipeline_end_to_end_over_three_days(collector, tmp_path):
    collector.add(HOTELS, {"hotel_id": 1}, {"hotel_id": 2})
    collector.add(ROOM_MASTER, {"room_id": 11, "room_type": "Twin", "active": True})
    (landing_dir := tmp_path / "landing").mkdir()
    assigned_ids = [1, 2]
    for offset, html in enumerate(
        [
            rooms_page(room_row(11, "Twin", 2)),
            page(),
            rooms_page(room_row(11, "Twin", 1)),
        ]
    ):
        date_fields = {
            "run_date": day(offset),
            "checkin": day(offset),
            "checkout": day(offset + 1),
        }
        base_record = date_fields | {
            "crawl": "daily",
            "link": "a",
            "status": "ok",
            "fetched_at": at(offset * 86_400).isoformat(),
        }
        pages = [{"page_id": offset, "hotel_id": 1, "html": html}]
        pages.append(
            {"page_id": 10 + offset, "hotel_id": assigned_ids[-1], "html": CLOSED_PAGE}
        )
        (landing_dir / f"{offset}.json").write_text(
            "\n".join(json.dumps(base_record | record, default=str) for record in pages)
        )

        collector.run(ingest_page_files, landing_dir=str(landing_dir))
        counts_df = collector.run(run_crawl_cycle, run_date=day(offset)).filter(
            "table_name = 'daily_snapshots'"
        )
        assert collect_sorted_rows(counts_df, "rows_before", "rows_after") == [
            (offset, offset + 1)
        ]
        assert collector.run(stream_daily_snapshot).count() == offset + 1
        events_df = collector.run(stream_sellout_events)
        collector.run(cascade_delete_hotels)
        assert collector.stored(HOTELS, "hotel_id") == [(1,)]
        collector.add(
            API_PAYLOADS, listing(f"new-{offset}") | {"fetched_at": at(offset * 86_400)}
        )
        (new_hotel,) = collector.run(
            catalogue.import_hotels, since=day(offset)
        ).collect()
        assigned_ids.append(new_hotel.hotel_id)

    assert assigned_ids == sorted(set(assigned_ids))
    assert collect_sorted_rows(events_df, "checkin", "event") == [
        (day(1), "sold_out"),
        (day(2), "reopened"),
    ]


def test_new_hotel_ids_stay_in_job_range_when_max_bigint_is_taken(collector):
    collector.add(HOTELS, {"hotel_id": 7}, {"hotel_id": 2**63 - 1})
    collector.add(API_PAYLOADS, listing("new"))
    assert (
        collector.run(catalogue.import_hotels).first().hotel_id in JOB_ID_RANGE[:1000]
    )


def test_daily_job_recovers_from_failed_commit_and_processes_late_data(
    collector, monkeypatch
):
    photo_page = page('<a data-thumb-url="max300.jpg"></a>')
    collector.add(ROOM_MASTER, {"room_id": 11, "active": True})
    collector.add(
        HOTEL_PAGES,
        {"page_id": 1, "html": photo_page},
        {"hotel_id": 2, "html": min_stay_page(3)},
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, DAILY_RETRIES)
        collector.run(process_daily_pages)
    collector.run(process_daily_pages)

    collector.add(HOTELS, {"hotel_id": 1})
    collector.add(
        HOTEL_PAGES,
        {"page_id": 2, "checkin": day(1), "html": rooms_page(room_row(12, "Suite", 4))},
    )
    assert collect_sorted_rows(collector.run(process_daily_pages, shard=1)) == [
        (1, 1, "empty", 0, 0, 0, "max500.jpg", None, None),
        (2, 1, "rooms", 2, 1, 4, None, None, None),
    ]
    assert collector.stored(DAILY_SNAPSHOTS, "page_id", "origin") == [
        (1, "sold_out"),
        (2, "absent"),
        (2, "page"),
    ]
    assert collector.stored(HOTELS, "images") == [("max500.jpg",)]
    assert collector.stored(DAILY_RETRIES, "hotel_id", "checkout") == [(2, day(3))]


def test_mode_applies_to_every_master_crawl_stage(collector):
    for hotel in (1, 2):
        base_record = {"hotel_id": hotel, "crawl": "master"}
        collector.add(HOTELS, {"hotel_id": hotel, "priority": hotel - 1})
        collector.add(
            ROOM_MASTER,
            *(
                {"hotel_id": hotel, "room_id": room, "active": True}
                for room in (11, 12)
            ),
        )
        collector.add(
            HOTEL_PAGES,
            base_record
            | {
                "checkin": day(21),
                "html": rooms_page(room_row(12, "Twin", 1), room_row(13, "Suite", 1)),
            },
            base_record | {"checkin": day(22), "status": "timeout"},
            base_record | {"checkin": day(23), "html": min_stay_page(2)},
            base_record
            | {
                "checkin": day(22),
                "run_date": day(1),
                "html": rooms_page(room_row(11, "Loft", 1)),
            },
        )
    report_df = collector.run(run_master_crawl, mode="priority")
    assert collect_sorted_rows(report_df.drop("next_url")) == [
        ("priority", 2, 2, day(22), 1, 1, 1, 1)
    ]
    tables = [
        collector.stored(table)
        for table in (MASTER_REQUESTS, MASTER_RETRIES, ROOM_MASTER)
    ]
    assert [row[0] for row in tables[0] + tables[1]] == [2] * 22
    assert [row[:2] for row in tables[2] if not row[4]] == [(11, 2)] and len(
        tables[2]
    ) == 5

    assert collect_sorted_rows(
        collector.run(run_master_crawl, mode="2"), "run_mode", "inserted"
    ) == [("id", 0)]
    assert [
        collector.stored(table)
        for table in (MASTER_REQUESTS, MASTER_RETRIES, ROOM_MASTER)
    ] == tables
    assert (
        collect_sorted_rows(
            collector.run(probes.plan_room_probes, mode="priority"), "hotel_id"
        )
        == [(2,)] * 35
    )


def test_region_discovery_tracks_open_requests_and_deduplicates_hotels(collector):
    collector.add(
        API_PAYLOADS,
        {
            "endpoint": "regions",
            "body": '{"result": [{"region_id": 7}, {"region_id": "007"}]}',
        },
        listing("a", "b", region_id=7, page_number=1),
        listing("b", region_id=7, page_number=2),
        listing(region_id=7, page_number=2) | {"body": "{"},
        listing(region_id=7, page_number=3) | {"body": None},
        listing("outside", region_id=8, page_number=1),
    )
    report_rows = collect_sorted_rows(
        collector.run(run_region_discovery).drop("region_id", "query_string")
    )
    assert report_rows[:4] == [
        (1, 1, "answered", 2),
        (2, 2, "answered", 0),
        (3, 1, "failed", 0),
        (4, 0, "pending", 0),
    ]
    assert collector.run(run_region_discovery).filter("hotels_added > 0").isEmpty()
    assert collector.stored(OPEN_API_REQUESTS, "page_number") == [
        (page_number,) for page_number in range(3, 60)
    ]
    assert len(collector.stored(HOTELS)) == 3


def test_offer_maxima_persist_after_page_deletion_and_failed_merge(
    collector, monkeypatch
):
    def make_offers_page(
        page_id: int, available: int, guests: int, price: str | None
    ) -> dict:
        html = rooms_page(
            room_row(11, "Twin", available, price, guests=f"Max persons: {guests}")
        )
        return {
            "page_id": page_id,
            "crawl": "offers",
            "fetched_at": at(page_id),
            "checkin": day(page_id),
            "html": html,
        }

    collector.add(ROOMS, {"room_type": "Twin", "max_people": 3})
    first_file = collector.add(HOTEL_PAGES, make_offers_page(2, 5, 2, "US$80"))
    initial_maxima = [(1, "Twin", 1, 3, 5, Decimal(80), day(2), day(3), 1)]
    assert collect_sorted_rows(collector.run(accumulate_offer_maxima)) == initial_maxima
    first_file.unlink()
    collector.add(
        HOTEL_PAGES,
        make_offers_page(1, 1, 4, "US$70"),
        make_offers_page(3, 2, 1, None),
        make_offers_page(3, 2, 1, None),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, OFFER_MAXIMA)
        collector.run(accumulate_offer_maxima)
    assert collector.stored(OFFER_MAXIMA, *OFFER_MAXIMA.columns) == initial_maxima
    for _ in range(2):
        assert collect_sorted_rows(collector.run(accumulate_offer_maxima)) == [
            (1, "Twin", 1, 4, 5, None, day(1), day(2), 3)
        ]


@pytest.mark.parametrize("job", [rooms.append_room_peaks, rooms.reconcile_rooms])
def test_rooms_with_duplicate_names_are_retained_and_lowest_id_is_returned(
    collector, job
):
    collector.add(
        ROOMS,
        {"id": 2, "room_type": "Twin", "price": 70},
        {"id": 1, "room_type": "Twin", "price": 90},
    )
    assert collect_sorted_rows(collector.run(job), "room_type", "price") == [
        ("Twin", 90)
    ]
    assert collector.stored(ROOMS, "id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "damage", "rows_left", "rows_returned"),
    [
        (room_ids.recover_room_ids, {"room_id": None}, 4, 4),
        (room_ids.recover_room_names, {"room_type": None}, 4, 1),
        (cascade_delete_hotels, {"hotel_id": 2}, 3, len(DEPENDENT_TABLES) + 1),
    ],
)
def test_repair_rewrites_only_affected_partitions(
    collector, job, damage, rows_left, rows_returned
):
    room = {"hotel_id": 1, "room_id": 11, "room_type": "Twin"}
    first, second, third = (
        room | {"checkin": date(2024, 9, night)} for night in (1, 2, 3)
    )
    collector.add(HOTELS, {"hotel_id": 1})
    collector.add(ROOM_MASTER, room)
    collector.add(DAILY_SNAPSHOTS, first, second, second | damage)
    store = collector.store()
    store.replace(DAILY_SNAPSHOTS, store.read(DAILY_SNAPSHOTS))
    collector.add(DAILY_SNAPSHOTS, third)

    assert collector.run(job).count() == rows_returned
    partition_dirs = set(collector.store().folders(DAILY_SNAPSHOTS))
    assert [
        path[-10:] for path in partition_dirs & set(store.folders(DAILY_SNAPSHOTS))
    ] == ["2024-09-01"]
    collector.run(job).collect()
    assert set(collector.store().folders(DAILY_SNAPSHOTS)) == partition_dirs
    assert (
        collector.stored(DAILY_SNAPSHOTS, *room) == [tuple(room.values())] * rows_left
    )


def test_request_planning_for_many_regions_is_distributed_across_tasks(
    spark, collector
):
    body = json.dumps({"result": [{"region_id": region} for region in range(5000)]})
    collector.add(
        API_PAYLOADS,
        {"endpoint": "regions", "body": body},
        listing("inn", region_id=7, page_number=2),
    )
    report_df = collector.run(run_region_discovery)
    assert collect_sorted_rows(report_df.groupBy("state").count()) == [
        ("answered", 1),
        ("pending", 5000 * 59 - 1),
    ]
    requests_df = spark.read.parquet(*collector.store().folders(discovery.API_REQUESTS))
    assert (
        max(
            row_count
            for _, row_count in requests_df.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        <= 2000 * 59
    )
