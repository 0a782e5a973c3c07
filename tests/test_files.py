"""Test lossless round trips through CSV dumps and the landing directory."""

import hashlib
import itertools
import json
from datetime import datetime

import pytest

from roomtide.jobs.dumps import DUMPED_TABLES, reload_tables_from_dump
from roomtide.jobs.ingest import QUARANTINED_LINES, ingest_page_files
from roomtide.jobs.snapshots import take_daily_snapshot
from roomtide.schemas import HOTEL_LINKS, HOTEL_PAGES, HOTELS
from roomtide.sources.csv_dumps import read_dump
from tests.support import room_row, rooms_page, collect_sorted_rows

# Synthetic test data: characters and sequences with special meaning in CSV or JSON, combined in every order.
TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "N",
    "\\N",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "﻿",
    " ",
    "\U0001f3e8",
]
TEXTS = [
    None,
    *sorted(
        {
            "".join(fragments)
            for fragments in itertools.product(TEXT_FRAGMENTS, repeat=3)
        }
    ),
]


def test_special_characters_survive_dump_and_repeated_reload(collector):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    collector.add(HOTEL_LINKS, *({"link": text} for text in TEXTS))
    collector.add(
        HOTELS,
        *(
            {"hotel_id": n, "title": text, "created_at": timestamp}
            for n, text in enumerate(TEXTS)
        )
    )
    before = [collector.stored(table) for table in DUMPED_TABLES]
    collector.run(reload_tables_from_dump)
    assert [collector.stored(table) for table in DUMPED_TABLES] == before

    (dump_dir,) = (collector.store_dir / "dumps").iterdir()
    collector.store().delete(HOTELS, "hotel_id > 5")
    collector.run(reload_tables_from_dump, dump_dir=str(dump_dir))
    assert [collector.stored(table) for table in DUMPED_TABLES] == before


def test_reload_preserves_row_processing_metadata(collector):
    collector.add(HOTEL_PAGES, {"html": rooms_page(room_row(11, "Twin", 2))})
    assert collector.run(take_daily_snapshot).count() == 1
    collector.run(reload_tables_from_dump)
    assert collector.run(take_daily_snapshot).isEmpty()


@pytest.mark.parametrize(
    "content", ["id,link\nx,a\n", "link,id\n1,1\n", "id,link\n1\n"]
)
def test_dump_with_schema_mismatch_is_rejected(spark, tmp_path, content):
    (tmp_path / "links.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_dump(spark, HOTEL_LINKS, str(tmp_path)).collect()


def test_page_ingestion_is_idempotent_and_lossless(collector, tmp_path):
    metadata = {
        "hotel_id": 1,
        "crawl": "daily",
        "run_date": "2024-11-11",
        "link": "a",
        "checkin": "2024-11-11",
        "checkout": "2024-11-12",
        "fetched_at": "2024-11-11T12:00:00.000001",
        "status": "ok",
    }
    pages = [
        json.dumps(metadata | {"page_id": n, "html": text}, ensure_ascii=False)
        for n, text in enumerate(TEXTS)
    ]
    # Deliberately corrupted for the test.
    bad_lines = [
        pages[1][:-5],
        "[1, 2]",
        json.dumps(metadata | {"page_id": "seven"}),
        json.dumps(metadata),
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.json").write_text(
        "\n".join([*pages[:99], "", *bad_lines, *pages[:9]]), "utf-8"
    )
    collector.run(ingest_page_files, landing_dir=str(landing_dir))
    (landing_dir / "second.json").write_text("\n".join(pages[50:]), "utf-8")
    collector.run(ingest_page_files, landing_dir=str(landing_dir))
    archive_df = collector.run(ingest_page_files, landing_dir=str(landing_dir))

    assert collector.stored(HOTEL_PAGES, "page_id", "html") == list(enumerate(TEXTS))
    digests = [
        (n, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for n, text in enumerate(TEXTS)
        if n
    ]
    assert collect_sorted_rows(archive_df, "page_id", "html_bytes", "html_sha256") == [
        (0, None, None),
        *digests,
    ]
    assert set(collect_sorted_rows(archive_df, "fetched_at")) == {
        (datetime(2024, 11, 11, 12, 0, 0, 1),)
    }
    assert collector.stored(QUARANTINED_LINES, "line") == [
        (line,) for line in sorted(bad_lines)
    ]
    assert (
        collector.store()
        .folders(HOTEL_PAGES)[0]
        .endswith("/run_date=2024-11-11/crawl=daily")
    )

    # This line would be quarantined if a later run re-read an already ingested file.
    (landing_dir / "first.json").write_text("changed after it was loaded")
    collector.run(ingest_page_files, landing_dir=str(landing_dir))
    assert len(collector.stored(QUARANTINED_LINES)) == len(bad_lines)
