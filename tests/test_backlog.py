"""Test that the backlog report matches exactly what each job will process on its next run."""

import pytest

from roomtide.cli import find_jobs
from roomtide.jobs.snapshots import take_daily_snapshot
from roomtide.reports.backlog import PAGE_CONSUMERS, page_backlog
from roomtide.schemas import DAILY_SNAPSHOTS, HOTEL_PAGES, HOTELS
from roomtide.sources.removals import CLOSED, record_removals
from tests.support import (
    at,
    day,
    inject_commit_failure,
    room_row,
    rooms_page,
    collect_sorted_rows,
)

HTML = rooms_page(room_row(11, "Twin", 2))


def fetched(page_id: int, **overrides) -> dict:
    return {"page_id": page_id, "fetched_at": at(page_id), "html": HTML} | overrides


def test_backlog_handles_failed_commit_file_rotation_and_late_data(
    collector, monkeypatch
):
    def get_daily_backlog(**options) -> list[tuple]:
        return collect_sorted_rows(
            collector.run(page_backlog, **options)
            .filter("job = 'take_daily_snapshot'")
            .drop("job")
        )

    first_file = collector.add(HOTEL_PAGES, fetched(1), fetched(2), fetched(2))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, DAILY_SNAPSHOTS)
        collector.run(take_daily_snapshot)
    assert get_daily_backlog() == [(day(0), 2, 0, 2, 0, 0, at(1))]

    collector.run(take_daily_snapshot)
    first_file.unlink()
    collector.add(HOTEL_PAGES, fetched(2), fetched(3), fetched(4, run_date=day(1)))
    next_day_row = (day(1), 1, 0, 1, 0, 0, at(4))
    assert get_daily_backlog() == [(day(0), 2, 1, 1, 0, 1, at(3)), next_day_row]
    assert get_daily_backlog(since=day(1)) == [next_day_row]


def test_each_job_records_pending_pages_and_skips_held_back_pages(collector):
    active_id, removed_id, unknown_id = 1, 2, 3
    collector.add(HOTELS, {"hotel_id": active_id}, {"hotel_id": removed_id})
    store = collector.store()
    record_removals(
        store, store.read(HOTELS).filter(f"hotel_id = {removed_id}"), CLOSED
    )
    store.delete(HOTELS, f"hotel_id = {removed_id}")
    for crawl in ("daily", "month", "tonight", "week", "offers", "details"):
        collector.add(
            HOTEL_PAGES,
            *(
                {"hotel_id": hotel_id, "crawl": crawl, "html": HTML}
                for hotel_id in (active_id, removed_id, unknown_id)
            ),
        )

    initial_backlog = collect_sorted_rows(
        collector.run(page_backlog), "job", "pending", "held_back", "recorded"
    )
    assert initial_backlog == [
        ("accumulate_offer_maxima", 2, 1, 0),
        ("append_room_peaks", 2, 1, 0),
        ("cascade_delete_hotels", 18, 0, 0),
        ("current_availability", 1, 2, 0),
        ("merge_room_offers", 3, 0, 0),
        ("take_daily_snapshot", 2, 1, 0),
        ("take_month_snapshot", 2, 1, 0),
    ]
    for consumer in PAGE_CONSUMERS:
        collector.run(find_jobs()[consumer.job])
    assert (
        collect_sorted_rows(
            collector.run(page_backlog), "job", "recorded", "held_back", "pending"
        )
        == initial_backlog
    )


def test_html_column_is_pruned_from_scan(collector, capsys):
    collector.add(HOTEL_PAGES, fetched(1))
    collector.run(page_backlog).explain("formatted")
    plan = capsys.readouterr().out
    assert "fetched_at" in plan and "html" not in plan
