from datetime import date

import duckdb
import pytest

from roomtide.expected_sql import expected_sql
from roomtide.jobs.history import HISTORY_REPAIRS, repair_snapshot_history
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_MASTER
from tests.support import at, day, inject_commit_failure, in_order, collect_sorted_rows

# The reference SQL of the four repair jobs, applied sequentially as in-place database updates.
IN_PLACE_REPAIR_SQL = f"""
CREATE TABLE given AS FROM daily_snapshots;
UPDATE daily_snapshots s SET room_type = r.room_type FROM ({expected_sql("recover_room_names")}) r WHERE s.id = r.id;
UPDATE daily_snapshots s SET room_id = r.room_id FROM ({expected_sql("recover_room_ids")}) r WHERE s.id = r.id;
UPDATE daily_snapshots s SET price = round(corrected_price) FROM ({expected_sql("misread_prices")}) r
WHERE s.hotel_id = r.hotel_id AND s.room_id = r.room_id AND s.checkin = r.checkin AND s.price = r.price
    AND s.checkout = s.checkin + 1;
CREATE TABLE fills AS
SELECT f.*, id FROM ({expected_sql("backfill_snapshots")}) f
LEFT JOIN daily_snapshots USING (hotel_id, room_id, checkin, checkout)
QUALIFY row_number() OVER (PARTITION BY hotel_id, room_id, checkin ORDER BY created_at DESC, id DESC) = 1;

SELECT id, s.hotel_id, s.room_id, s.room_type, s.checkin, s.checkout, s.price,
    coalesce(f.available_rooms, s.available_rooms), s.available_rooms,
    list_where(['price', 'room_id', 'room_type'], [s.price IS DISTINCT FROM g.price,
        s.room_id IS DISTINCT FROM g.room_id, s.room_type IS DISTINCT FROM g.room_type]),
    lowest IS NOT NULL, lowest, highest
FROM daily_snapshots s JOIN given g USING (id) LEFT JOIN fills f USING (id)
UNION ALL
SELECT NULL, hotel_id, room_id, room_type, checkin, checkout, price, available_rooms, NULL, [], true, lowest, highest
FROM fills WHERE id IS NULL
"""


def test_repair_matches_sequential_in_place_sql_updates(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as conn:
        for table in (DAILY_SNAPSHOTS, ROOM_MASTER):
            conn.read_parquet(str(data_dir / f"{table.name}.parquet")).create(
                table.name
            )
        expected = in_order(conn.execute(IN_PLACE_REPAIR_SQL).fetchall())
    assert {name for row in expected for name in row[9]} == {
        "price",
        "room_id",
        "room_type",
    }
    assert (
        collect_sorted_rows(repair_snapshot_history(spark, str(data_dir))) == expected
    )


def test_repair_stages_are_chained_and_commit_atomically(collector, monkeypatch):
    twin_room = {"room_type": "Twin", "max_available": 9, "price": 80}
    collector.add(ROOM_MASTER, twin_room | {"room_id": 11}, twin_room | {"room_id": 12})
    collector.add(
        DAILY_SNAPSHOTS,
        {"id": 1, "room_id": 11, "available_rooms": 3, "price": 80, "checkin": day(-1)},
        {"id": 2, "room_type": "Twin", "available_rooms": 3, "price": 8050},
        {
            "id": 3,
            "room_type": "Twin",
            "available_rooms": 7,
            "price": 80,
            "checkin": day(1),
        },
    )
    options = {
        "last_id_night": date(2024, 12, 31),
        "as_of": at(0),
        "first_night": day(1),
        "last_night": day(2),
    }
    table_states = [collector.stored(DAILY_SNAPSHOTS)]
    for failing_table in (DAILY_SNAPSHOTS, HISTORY_REPAIRS):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            inject_commit_failure(patch, failing_table)
            collector.run(repair_snapshot_history, **options)
        table_states.append(collector.stored(DAILY_SNAPSHOTS))

    report_df = collector.run(repair_snapshot_history, **options)
    assert (
        table_states[0]
        == table_states[1]
        != table_states[2]
        == collector.stored(DAILY_SNAPSHOTS)
    )
    assert collect_sorted_rows(report_df.drop("hotel_id", "checkout")) == [
        (None, 12, "Twin", day(2), 80, 3, None, [], True, 3, 3),
        (1, 12, "Twin", day(-1), 80, 3, 3, ["room_id", "room_type"], False, None, None),
        (2, 12, "Twin", day(0), 81, 3, 3, ["price", "room_id"], False, None, None),
        (3, 12, "Twin", day(1), 80, 3, 7, ["room_id"], True, 3, 3),
    ]
    provenance = collector.stored(DAILY_SNAPSHOTS, "origin", "observed_rooms")
    assert provenance == [
        (None, None),
        (None, None),
        ("backfill", None),
        ("backfill", 7),
    ]
    assert [row[2:] for row in collector.stored(HISTORY_REPAIRS)] == [
        (1, 0),
        (3, 0),
        (1, 0),
        (1, 1),
    ]
