"""Tests for job options and the tables that jobs write. Return values are compared with SQL elsewhere."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from roomtide.jobs import (
    backfill,
    catalogue,
    compaction,
    hotels,
    integrity,
    room_ids,
    rooms,
    snapshots,
)
from roomtide.jobs.cycle import STAGES, run_crawl_cycle
from roomtide.plans import discovery, probes, resume
from roomtide.reports.room_history import spot_check_room_type
from roomtide.schemas import (
    API_PAYLOADS,
    DAILY_SNAPSHOTS,
    HOTEL_LINKS,
    HOTEL_PAGES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    ROOMS,
)
from tests.odd_tables import FuzzTableGenerator
from tests.support import (
    at,
    day,
    inject_commit_failure,
    page,
    room_row,
    rooms_page,
    collect_sorted_rows,
)


@pytest.fixture
def stocked(collector):
    for table, rows in FuzzTableGenerator(seed=3).all():
        collector.add(table, *rows)
    return collector


def read_text_lines(collector, table) -> list[str]:
    (folder,) = collector.store().folders(table)
    return sorted(
        line
        for part in Path(folder).glob("*.txt")
        for line in part.read_text("utf-8").splitlines()
    )


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (catalogue.collect_links, HOTEL_LINKS, ["id"]),
        (catalogue.import_hotels, HOTELS, ["hotel_id"]),
        (catalogue.adopt_collected_links, HOTELS, ["hotel_id"]),
        (hotels.update_hotel_details, HOTELS, ["hotel_id"]),
        (hotels.reset_processed_flags, HOTELS, ["hotel_id"]),
        (snapshots.take_daily_snapshot, DAILY_SNAPSHOTS, ["id"]),
        (snapshots.take_month_snapshot, MONTH_SNAPSHOTS, ["id"]),
        (
            snapshots.current_availability,
            snapshots.REMAINING_ROOMS,
            ["hotel_id", "room_type", "checkin", "checkout"],
        ),
        (rooms.refresh_room_master, ROOM_MASTER, ["hotel_id", "room_id"]),
        (rooms.append_room_peaks, ROOMS, ["id"]),
        (rooms.reconcile_rooms, ROOMS, ["id"]),
        (rooms.merge_room_offers, rooms.ROOM_OFFERS, ["hotel_id", "row_idx"]),
        (backfill.backfill_snapshots, DAILY_SNAPSHOTS, ["id"]),
        (room_ids.recover_room_ids, DAILY_SNAPSHOTS, ["id"]),
        (compaction.compact_daily_snapshots, DAILY_SNAPSHOTS, ["id"]),
        (compaction.compact_month_snapshots, MONTH_SNAPSHOTS, ["id"]),
    ],
)
def test_job_keeps_keys_unique_and_is_idempotent(stocked, job, table, key):
    before = stocked.stored(table)
    stocked.run(job)
    after = stocked.stored(table)
    keys = stocked.stored(table, *key)
    assert after != before
    assert len(set(keys)) == len(keys) and not any(None in values for values in keys)
    stocked.run(job)
    assert stocked.stored(table) == after


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (hotels.refresh_missing_images, HOTELS, "images"),
        (hotels.update_gallery_images, HOTELS, "images"),
        (hotels.reset_processed_flags, HOTELS, "processed"),
        (room_ids.recover_room_ids, DAILY_SNAPSHOTS, "room_id"),
        (room_ids.recover_room_names, DAILY_SNAPSHOTS, "room_type"),
        (backfill.backfill_snapshots, DAILY_SNAPSHOTS, "available_rooms"),
    ],
)
def test_job_updates_only_target_column_of_existing_rows(stocked, job, table, column):
    other_columns = [name for name in table.columns if name != column]
    before = stocked.stored(table, *other_columns)
    stocked.run(job)
    assert stocked.stored(table, *other_columns)[: len(before)] == before


def test_resumed_cycle_matches_uninterrupted_run(spark, stocked, tmp_path, monkeypatch):
    expected_counts = collect_sorted_rows(stocked.run(run_crawl_cycle, run_date=day(0)))
    expected_tables = [stocked.stored(stage.table) for stage in STAGES]

    stocked.store_dir = tmp_path / "second store"
    assert (
        collect_sorted_rows(
            stocked.run(run_crawl_cycle, run_date=day(0), stage="collect_links")
        )
        == expected_counts[:1]
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, DAILY_SNAPSHOTS)
        stocked.run(run_crawl_cycle, run_date=day(0))
    assert not stocked.store().folders(DAILY_SNAPSHOTS)
    committed_folders = stocked.store().folders(ROOM_MASTER)

    assert (
        collect_sorted_rows(stocked.run(run_crawl_cycle, run_date=day(0)))
        == expected_counts
    )
    assert [stocked.stored(stage.table) for stage in STAGES] == expected_tables
    assert stocked.store().folders(ROOM_MASTER) == committed_folders


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.name)
def test_rerun_with_same_run_id_returns_same_result_without_writing(stocked, stage):
    result = collect_sorted_rows(stocked.run(stage.job, run_id="nightly/1"))
    folders = stocked.store().folders(stage.table)
    assert collect_sorted_rows(stocked.run(stage.job, run_id="nightly/1")) == result
    assert stocked.store().folders(stage.table) == folders


def test_cycle_skips_pages_before_since_date(stocked):
    before = [stocked.stored(stage.table) for stage in STAGES]
    stocked.run(run_crawl_cycle, run_date=day(2), since=day(2))
    assert [stocked.stored(stage.table) for stage in STAGES] == before


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (compaction.compact_daily_snapshots, DAILY_SNAPSHOTS, "checkin"),
        (compaction.compact_month_snapshots, MONTH_SNAPSHOTS, "created_at"),
    ],
)
def test_compaction_preserves_rows_before_since_date(stocked, job, table, column):
    def collect_rows(comparison: str) -> list[tuple]:
        return collect_sorted_rows(
            stocked.store().read(table).filter(f"{column} {comparison} '2024-11-01'")
        )

    earlier_rows = collect_rows("<")
    recent_rows = collect_rows(">=")
    stocked.run(job, since=date(2024, 11, 1))
    compacted_rows = collect_rows(">=")
    assert collect_rows("<") == earlier_rows and len(compacted_rows) < len(recent_rows)
    stocked.run(job)
    assert collect_rows(">=") == compacted_rows


def test_interrupted_cascade_delete_leaves_no_orphaned_rows(stocked, monkeypatch):
    before = stocked.stored(HOTELS, "hotel_id")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        inject_commit_failure(patch, ROOMS)
        stocked.run(integrity.cascade_delete_hotels)
    assert stocked.stored(HOTELS, "hotel_id") == before

    stocked.run(integrity.cascade_delete_hotels)
    remaining_ids = set(stocked.stored(HOTELS, "hotel_id"))
    assert remaining_ids < set(before)
    for table in integrity.DEPENDENT_TABLES:
        assert set(stocked.stored(table, "hotel_id")) <= remaining_ids


def test_validation_marks_every_row_clean_or_quarantined(stocked):
    invalid_ids = set(
        collect_sorted_rows(stocked.run(integrity.validate_snapshots), "id")
    )
    expected = [
        (*row, "quarantined" if row in invalid_ids else "clean")
        for row in stocked.stored(DAILY_SNAPSHOTS, "id")
    ]
    assert stocked.stored(integrity.CHECKED_SNAPSHOTS, "id", "verdict") == expected


@pytest.mark.parametrize(
    "job", [snapshots.take_daily_snapshot, snapshots.take_month_snapshot]
)
def test_snapshot_filters_by_shard_and_since_date(collector, job):
    html = rooms_page(room_row(11, "Twin", 2))
    visits = [
        {"hotel_id": hotel_id, "run_date": day(run_day)}
        for hotel_id, run_day in [(-3, 0), (2, 0), (4, 1)]
    ]
    collector.add(
        HOTEL_PAGES,
        *(
            visit | {"crawl": crawl, "html": html}
            for visit in visits
            for crawl in ("daily", "month")
        ),
    )
    assert collect_sorted_rows(collector.run(job, shard=1), "hotel_id") == [(-3,)]
    assert collect_sorted_rows(collector.run(job, since=day(1)), "hotel_id") == [(4,)]
    assert collect_sorted_rows(collector.run(job), "hotel_id") == [(2,)]


@pytest.mark.parametrize(("name_sold_out", "name"), [(False, None), (True, "Twin")])
def test_sold_out_hotel_records_zero_availability_for_active_rooms(
    collector, name_sold_out, name
):
    collector.add(
        ROOM_MASTER,
        {"room_id": 11, "room_type": "Twin", "active": True},
        {"room_id": 12, "active": False},
    )
    collector.add(HOTEL_PAGES, {"html": page()})
    collector.run(snapshots.take_daily_snapshot, name_sold_out=name_sold_out)
    assert collector.stored(
        DAILY_SNAPSHOTS, "room_id", "room_type", "available_rooms"
    ) == [(11, name, 0)]


def test_month_page_fetched_after_midnight_is_assigned_to_its_run_date(collector):
    html = rooms_page(room_row(11, "Twin", 2), room_row(12, "Twin", 4))
    collector.add(
        HOTEL_PAGES, {"crawl": "month", "fetched_at": at(13 * 3600), "html": html}
    )
    collector.run(snapshots.take_month_snapshot)
    end_of_run_day = datetime(2024, 11, 11, 23, 59, 59)
    assert collector.stored(MONTH_SNAPSHOTS, "max_available_rooms", "created_at") == [
        (6, end_of_run_day)
    ]


@pytest.mark.parametrize(
    ("mode", "selected"), [("all", [1, 2, 3]), ("priority", [2]), ("3", [3])]
)
def test_mode_selects_hotels_to_refresh(collector, mode, selected):
    details_html = page(
        '<h2 class="pp-header__title">Inn</h2><p class="a53cbfa6de b3efd73f69">Nice</p>'
    )
    details_html = details_html.replace(
        "</body>", '<div class="a53cbfa6de f17adf7576">Quay</div></body>'
    )
    for hotel_id, priority in [(1, None), (2, 5), (3, 0)]:
        collector.add(HOTELS, {"hotel_id": hotel_id, "priority": priority})
        collector.add(
            ROOM_MASTER, {"hotel_id": hotel_id, "room_id": 11, "active": True}
        )
        collector.add(
            HOTEL_PAGES,
            *(
                {"hotel_id": hotel_id, "crawl": crawl, "html": details_html}
                for crawl in ("details", "master")
            ),
        )
    expected = [(hotel_id,) for hotel_id in selected]
    assert (
        collect_sorted_rows(
            collector.run(hotels.update_hotel_details, mode=mode).filter("updated"),
            "hotel_id",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            collector.run(rooms.refresh_room_master, mode=mode).filter("NOT active"),
            "hotel_id",
        )
        == expected
    )


def test_room_deactivation_can_skip_unreachable_hotels(collector):
    collector.add(ROOM_MASTER, {"room_id": 11, "active": True})
    collector.add(HOTEL_PAGES, {"crawl": "master", "status": "timeout"})
    assert collect_sorted_rows(
        collector.run(rooms.refresh_room_master, spare_unreachable=True), "outcome"
    ) == [("untouched",)]
    assert collect_sorted_rows(collector.run(rooms.refresh_room_master), "outcome") == [
        ("deactivated",)
    ]


def test_region_import_writes_text_list_and_reports_invalid_payloads(collector):
    bodies = [
        '{"result": [{"region_id": "007"}, 3, {"region_id": 1, "region_id": 8}]}',
        '{"result": []}',
        '{"result": null}',
        None,
    ]
    collector.add(
        API_PAYLOADS,
        *(
            {"payload_id": n, "endpoint": "regions", "body": body}
            for n, body in enumerate(bodies)
        ),
    )
    collector.run(catalogue.import_regions)
    assert collect_sorted_rows(collector.run(catalogue.import_regions)) == [
        (0, 0, 7),
        (0, 2, 8),
    ]
    assert read_text_lines(collector, catalogue.REGION_LIST) == ["7", "8"]
    assert collector.stored(catalogue.UNUSABLE_REGION_PAYLOADS, "payload_id") == [
        (2,),
        (3,),
    ]


def test_hotel_list_is_written_as_text(collector):
    collector.add(
        HOTELS,
        {"hotel_id": 1, "link": "https://stays.example/café"},
        {"hotel_id": 2, "link": None},
    )
    collector.run(snapshots.current_availability)
    assert read_text_lines(collector, snapshots.HOTEL_LIST) == [
        "1, https://stays.example/café",
        "2, ",
    ]


@pytest.mark.parametrize(
    ("keep_observed", "first_night"),
    [(False, (2, 5, "backfill")), (True, (5, None, None))],
)
def test_backfill_preserves_observed_values(collector, keep_observed, first_night):
    collector.add(ROOM_MASTER, {"room_id": 11, "room_type": "Twin", "max_available": 9})
    base_row = {"room_id": 11, "room_type": "Twin", "price": 80}
    collector.add(
        DAILY_SNAPSHOTS,
        base_row | {"available_rooms": 2},
        base_row | {"checkin": day(1), "available_rooms": 5},
    )
    collector.run(
        backfill.backfill_snapshots,
        as_of=at(0),
        first_night=day(1),
        last_night=day(2),
        keep_observed=keep_observed,
    )
    stored_rows = collector.stored(
        DAILY_SNAPSHOTS, "checkin", "available_rooms", "observed_rooms", "origin"
    )
    assert stored_rows == [
        (day(0), 2, None, None),
        (day(1), *first_night),
        (day(2), 2, None, "backfill"),
    ]
    assert collector.stored(backfill.INCOMPLETE_FILLS, "checkin", "price") == [
        (day(2), None)
    ]


@pytest.mark.parametrize(
    ("keep_stored_ids", "ids"), [(False, [(12,), (12,)]), (True, [(7,), (12,)])]
)
def test_room_id_recovery_can_preserve_existing_ids(collector, keep_stored_ids, ids):
    collector.add(
        ROOM_MASTER,
        {"room_id": 11, "room_type": "Twin"},
        {"room_id": 12, "room_type": "Twin"},
    )
    collector.add(
        DAILY_SNAPSHOTS,
        {"room_type": "Twin", "checkin": date(2024, 10, 10)},
        {"room_type": "Twin", "room_id": 7},
    )
    collector.run(room_ids.recover_room_ids, keep_stored_ids=keep_stored_ids)
    assert collector.stored(DAILY_SNAPSHOTS, "room_id") == ids
    assert collector.stored(room_ids.ROOM_ID_REPAIRS) == [(1, "Twin", 12, 2)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (resume.resume_daily_run, DAILY_SNAPSHOTS),
        (resume.resume_month_run, MONTH_SNAPSHOTS),
    ],
)
def test_resume_deletes_only_run_date_rows_of_last_hotel_in_shard(
    collector, job, table
):
    collector.add(HOTELS, *({"hotel_id": hotel_id} for hotel_id in range(1, 8)))
    yesterday = at(-13 * 3600)
    collector.add(
        table,
        *({"hotel_id": hotel_id} for hotel_id in (2, 3, 5)),
        {"hotel_id": 5, "created_at": yesterday},
    )
    requests_df = collector.run(job, run_date=day(0), shard=1)
    assert set(collect_sorted_rows(requests_df, "hotel_id", "reason")) == {
        (1, "pending"),
        (5, "redo"),
        (7, "pending"),
    }
    assert collector.stored(table, "hotel_id", "created_at") == [
        (2, at(0)),
        (3, at(0)),
        (5, yesterday),
    ]


def test_month_requests_are_partitioned_by_shard_with_later_nights_first(
    spark, collector
):
    collector.add(HOTELS, *({"hotel_id": hotel_id} for hotel_id in range(4)))
    collector.run(resume.resume_month_run)
    folders = [
        Path(folder) for folder in collector.store().folders(resume.MONTH_REQUESTS)
    ]
    assert [folder.name for folder in folders] == ["shard=0", "shard=1"]
    for folder in folders:
        part_files = sorted(folder.glob("*.parquet"))
        priorities = [
            row.priority
            for part in part_files
            for row in spark.read.parquet(str(part)).collect()
        ]
        assert priorities == sorted([*range(30)] * 2, reverse=True)


def test_filters_and_regions_can_be_read_from_text_files(collector, tmp_path):
    input_file = tmp_path / "lines.txt"
    input_file.write_bytes("007\r\n\r\n 7\xa0\nSão *\n".encode())
    searches_df = collector.run(
        discovery.plan_search_probes, filters_file=str(input_file)
    )
    assert (
        searches_df.count() == 120
        and searches_df.filter("url LIKE '%nflt=S%C3%A3o%20%2A&offset=976'").count()
        == 1
    )
    requests_df = collector.run(
        discovery.plan_api_requests, regions_file=str(input_file)
    )
    assert collect_sorted_rows(requests_df, "region_id", "page_number") == [
        (7, page_number) for page_number in range(1, 60)
    ]


def test_detail_probes_accept_hotel_id_and_run_date(collector):
    collector.add(HOTELS, {"hotel_id": 1}, {"hotel_id": 2})
    requests_df = collector.run(
        probes.plan_detail_probes, run_date=date(2024, 1, 31), modes=("id",), hotel_id=2
    )
    assert collect_sorted_rows(requests_df, "run_mode", "hotel_id", "checkin") == [
        ("id", 2, date(2024, 2, 29))
    ]


def test_spot_check_filters_by_room_type_and_hotel_ids(stocked):
    result_df = stocked.run(
        spot_check_room_type, room_type="Cabaña", hotel_ids=(1, 2), rooms=2
    )
    assert collect_sorted_rows(result_df, "hotel_id", "room_id") == [(1, 11), (2, 11)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (hotels.update_hotel_details, {"mode": "urgent"}),
        (snapshots.take_daily_snapshot, {"shard": 2}),
        (run_crawl_cycle, {"stage": "everything", "run_date": day(0)}),
        (run_crawl_cycle, {}),
        (
            discovery.plan_api_requests,
            {"regions_file": "regions.txt", "imported_regions": True},
        ),
        (backfill.backfill_snapshots, {"first_night": day(1), "last_night": day(0)}),
    ],
)
def test_invalid_options_are_rejected_before_any_write(collector, job, options):
    with pytest.raises(ValueError):
        collector.run(job, **options)
    assert not collector.store_dir.exists()


def test_validation_writes_both_verdict_partitions_without_sorting(
    spark, collector, monkeypatch
):
    writer_limits = []

    def save_spy(writer, *args, original_save=DataFrameWriter.save, **options):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(writer, *args, **options)

    twin_room = {"room_id": 11, "room_type": "Twin", "price": 80}
    collector.add(HOTELS, {})
    collector.add(ROOM_MASTER, twin_room)
    collector.add(
        DAILY_SNAPSHOTS,
        *(
            twin_room | {"id": row_id, "available_rooms": (-1) ** row_id}
            for row_id in range(3)
        ),
    )
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    collector.run(integrity.validate_snapshots)
    verdicts = collector.stored(integrity.CHECKED_SNAPSHOTS, "id", "verdict")
    assert verdicts == [(0, "clean"), (1, "quarantined"), (2, "clean")]
    # Spark sorts a task's rows unless the concurrent writer limit exceeds the number of output partitions.
    assert min(writer_limits) > 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
