"""Test that deletes persist, both for closed hotels and for duplicate listings merged into another hotel."""

import pytest

from roomtide.jobs import catalogue, rooms, snapshots
from roomtide.jobs.duplicates import merge_duplicate_hotels
from roomtide.jobs.integrity import DEPENDENT_TABLES, cascade_delete_hotels
from roomtide.jobs.upkeep import HOTEL_EVENTS, run_with_lasting_deletes
from roomtide.schemas import (
    API_PAYLOADS,
    DAILY_SNAPSHOTS,
    HOTEL_FACILITIES,
    HOTEL_LINKS,
    HOTEL_PAGES,
    HOTELS,
    ROOM_MASTER,
    ROOMS,
)
from roomtide.sources.removals import REMOVED_HOTELS
from tests.support import (
    CLOSED_PAGE,
    at,
    inject_commit_failure,
    link,
    listing,
    page,
    room_row,
    rooms_page,
    collect_sorted_rows,
)

OPEN_PAGE = rooms_page(room_row(11, "Twin", 2))


def test_retried_runs_produce_same_report_as_uninterrupted_runs(collector, monkeypatch):
    collector.add(
        HOTELS,
        *(
            {"hotel_id": hotel_id, "link": link(name)}
            for hotel_id, name in enumerate("abc", start=1)
        )
    )
    collector.add(DAILY_SNAPSHOTS, {"hotel_id": 1}, {"hotel_id": 2})
    collector.add(API_PAYLOADS, listing("b", "d"))
    initial_pages = [OPEN_PAGE, CLOSED_PAGE, OPEN_PAGE]
    rotated_file = collector.add(
        HOTEL_PAGES,
        *({"hotel_id": n, "html": html} for n, html in enumerate(initial_pages, 1))
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, ROOMS)
        collector.run(run_with_lasting_deletes)
    collector.run(run_with_lasting_deletes)

    rotated_file.unlink()
    collector.add(API_PAYLOADS, listing("b", "d", "e"))
    collector.add(
        HOTEL_PAGES,
        {"hotel_id": 1, "html": CLOSED_PAGE, "fetched_at": at(-60)},
        {"hotel_id": 2, "html": OPEN_PAGE, "fetched_at": at(60)},
        {"hotel_id": 3, "html": CLOSED_PAGE, "fetched_at": at(60), "crawl": "month"},
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, HOTEL_EVENTS)
        collector.run(run_with_lasting_deletes)
    assert collect_sorted_rows(collector.run(run_with_lasting_deletes)) == [
        (None, link("d"), 1, None, 0, 0),
        (None, link("e"), 2, None, 0, 0),
        (1, link("a"), None, None, 2, 2),
        (2, link("b"), None, 1, 1, 0),
        (3, link("c"), None, 2, 1, 0),
    ]


def test_standalone_jobs_do_not_reinsert_deleted_hotel(collector):
    collector.add(HOTELS, {"hotel_id": 1, "link": link("a")})
    collector.add(HOTEL_PAGES, {"html": CLOSED_PAGE})
    collector.run(cascade_delete_hotels)
    assert collector.stored(REMOVED_HOTELS, "hotel_id", "link", "reason") == [
        (1, link("a"), "closed")
    ]

    collector.add(API_PAYLOADS, listing("a"))
    collector.add(HOTEL_LINKS, {"link": "https://stays.example/a.html"})
    jobs_by_crawl = {
        "daily": snapshots.take_daily_snapshot,
        "month": snapshots.take_month_snapshot,
        "master": rooms.refresh_room_master,
        "week": rooms.append_room_peaks,
        "far": rooms.reconcile_rooms,
    }
    collector.add(
        HOTEL_PAGES,
        *(
            {"crawl": crawl, "html": OPEN_PAGE, "fetched_at": at(60)}
            for crawl in jobs_by_crawl
        )
    )
    for job in (
        catalogue.import_hotels,
        catalogue.adopt_collected_links,
        *jobs_by_crawl.values(),
    ):
        collector.run(job)
    assert not any(collector.stored(table) for table in (HOTELS, *DEPENDENT_TABLES))


def test_page_with_no_output_rows_is_recorded_in_ledger(collector):
    collector.add(
        HOTEL_PAGES, {"page_id": 1, "html": page()}, {"page_id": 2, "status": "timeout"}
    )
    collector.run(snapshots.take_daily_snapshot)
    collector.add(ROOM_MASTER, {"room_id": 11, "active": True})
    assert collector.run(snapshots.take_daily_snapshot).isEmpty()
    ledger_df = snapshots.daily_ledger(collector.store()).entries()
    assert collect_sorted_rows(ledger_df, "page_id", "is_chosen") == [
        (1, True),
        (2, False),
    ]


def test_retried_hotel_merge_counts_each_room_once(collector, monkeypatch):
    collector.add(
        HOTELS,
        *({"hotel_id": hotel_id} for hotel_id in (2, 3, 5000)),
        {"hotel_id": 7, "link": link("other")}
    )
    collector.add(
        ROOM_MASTER,
        *(
            {"hotel_id": n, "room_id": room_id}
            for n, room_id in [(2, 11), (5000, 11), (5000, 12)]
        )
    )
    collector.add(
        ROOMS,
        *(
            {"id": n, "hotel_id": hotel_id, "room_type": "Twin"}
            for n, hotel_id in enumerate([5000, 3, 3, 7])
        )
    )
    collector.add(
        HOTEL_FACILITIES, *({"hotel_id": hotel_id} for hotel_id in (2, 3, None, 99))
    )
    snapshot_rows = [
        (2, 11, "Twin"),
        (3, 11, "Double"),
        (2, None, "Twin"),
        (3, None, "Twin"),
        (3, None, "Loft"),
        (3, 0, "Twin"),
    ]
    columns = "id", "hotel_id", "room_id", "room_type"
    collector.add(
        DAILY_SNAPSHOTS,
        *(dict(zip(columns, (n, *row))) for n, row in enumerate(snapshot_rows))
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, ROOMS)
        collector.run(merge_duplicate_hotels)
    assert len(collector.stored(HOTELS)) == 4

    report_df = (
        collector.run(merge_duplicate_hotels)
        .filter("table_name = 'rooms'")
        .drop("table_name")
    )
    assert collect_sorted_rows(report_df) == [
        (2, 2, 0, 0, 2),
        (3, 2, 2, 0, 0),
        (7, 7, 1, 0, 1),
        (5000, 2, 1, 1, 0),
    ]
    assert collector.stored(ROOMS, "id", "hotel_id") == [(1, 2), (2, 2), (3, 7)]
    assert collector.stored(ROOM_MASTER, "hotel_id", "room_id", "hotel_block") == [
        (2, 11, 0),
        (2, 12, 0),
    ]
    assert collector.stored(HOTEL_FACILITIES, "hotel_id") == [(None,), (2,), (99,)]
    assert collector.stored(DAILY_SNAPSHOTS, "id", "hotel_id") == [
        (0, 2),
        (2, 2),
        (4, 2),
        (5, 2),
    ]

    collector.add(HOTELS, {"hotel_id": 1})
    collector.add(ROOMS, {"id": 9, "hotel_id": 5000, "room_type": "Loft"})
    collector.run(cascade_delete_hotels)
    collector.run(merge_duplicate_hotels)
    assert collector.stored(REMOVED_HOTELS, "hotel_id", "successor_id") == [
        (2, 1),
        (3, 1),
        (5000, 1),
    ]
    assert collector.stored(ROOMS, "id", "hotel_id") == [(1, 1), (2, 1), (3, 7), (9, 1)]
    assert collector.stored(HOTELS, "hotel_id") == [(1,), (7,)]


def test_stock_photo_stays_excluded_from_matching_after_hotel_merge(collector):
    listings = enumerate("aab", start=1)
    collector.add(
        HOTELS,
        *(
            {"hotel_id": hotel_id, "link": link(name), "images": "stock.jpg"}
            for hotel_id, name in listings
        )
    )
    for _ in range(2):
        collector.run(merge_duplicate_hotels, max_hotels_per_photo=2)
    assert collector.stored(HOTELS, "hotel_id") == [(1,), (3,)]
