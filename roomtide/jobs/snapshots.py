"""Record availability snapshots: for tonight by room, and for the next 30 nights by room name."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, greatest, least, lit

from roomtide.functions.dates import HOTEL_UTC_OFFSET_HOURS, local_date
from roomtide.operators import pages
from roomtide.operators.keyed import first_per_key, latest_per_key
from roomtide.operators.selection import filter_by_shard
from roomtide.operators.sightings import SNAPSHOT_FIELDS, latest_daily_pages, zero_fill
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    FETCH_ORDER,
    HOTEL_PAGES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    STAY_KEYS,
    Table,
)
from roomtide.session import materialize
from roomtide.sources.ids import with_job_ids
from roomtide.sources.ledger import Ledger
from roomtide.sources.removals import without_removed
from roomtide.sources.store import TableStore

REMAINING_ROOMS = Table(
    "remaining_rooms",
    {
        "hotel_id": "bigint",
        "room_type": "string",
        "checkin": "date",
        "checkout": "date",
        "available_rooms": "int",
        "local_date": "date",
    },
)
HOTEL_LIST = Table("hotel_list", {"value": "string"}, file_format="text")


def take_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shard: int | None = None,
    since: date | None = None,
    name_sold_out: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append each room's availability and price from the daily pages to the daily snapshots and return the new rows.

    Uses the latest informative page per stay among the unprocessed pages. Active rooms missing from that page are
    treated as sold out and get a row with zero availability; if the whole hotel is sold out, these rows have a room
    name only when `name_sold_out` is set. Each page is processed once, even if its rows are later changed or deleted.
    Pages of removed hotels and pages from runs before `since` are excluded.
    """
    store = TableStore(spark, data_dir, store_dir, run_id)
    captured = filter_by_shard(
        pages.filter_by_crawl(store.read_captures(HOTEL_PAGES), "daily", since=since),
        shard,
    )
    return snapshot_new_pages(store, captured, name_sold_out)


def daily_ledger(store: TableStore) -> Ledger:
    """Return the ledger of processed daily pages.

    `is_chosen` is true for pages used in a snapshot and false for failed, uninformative or superseded pages.
    """
    return Ledger(store, DAILY_SNAPSHOTS, hotel_id="bigint", is_chosen="boolean")


def snapshot_new_pages(
    store: TableStore, captured: DataFrame, name_sold_out: bool = False
) -> DataFrame:
    """Append snapshot rows for the unprocessed daily pages in `captured`, which may be raw or already parsed."""
    ledger = daily_ledger(store)
    new_pages = ledger.unseen(
        pages.filter_by_crawl(captured, "daily"), partial(without_removed, store)
    )
    latest = materialize(
        latest_daily_pages(
            pages.with_state(new_pages, *SNAPSHOT_FIELDS)
            if "html" in new_pages.columns
            else new_pages
        )
    )
    ledger.enter(
        new_pages.join(
            latest.select("page_id", lit(True).alias("is_chosen")), "page_id", "left"
        ).fillna(False)
    )
    rows = zero_fill(latest, store.read(ROOM_MASTER), name_sold_out).withColumnRenamed(
        "fetched_at", "created_at"
    )
    rows_with_ids = with_job_ids(
        store, DAILY_SNAPSHOTS, rows, ["page_id", "room_id"], ["row_idx"]
    )
    return store.append(DAILY_SNAPSHOTS, rows_with_ids.drop("row_idx")).select(
        "page_id",
        "hotel_id",
        "room_id",
        "room_type",
        "available_rooms",
        "price",
        "checkin",
        "checkout",
        "origin",
    )


def take_month_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shard: int | None = None,
    since: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append availability per room name from the 30-night pages to the month snapshots and return the new rows.

    Uses the latest complete page per run and stay among the unprocessed pages. Availability is summed across rooms that
    share a name, and each total is stored once. Each page is processed once. Pages of removed hotels and pages from
    runs before `since` are excluded.
    """
    store = TableStore(spark, data_dir, store_dir, run_id)
    captured = filter_by_shard(
        pages.filter_by_crawl(store.read_captures(HOTEL_PAGES), "month", since=since),
        shard,
    )
    return snapshot_new_month_pages(store, captured)


def snapshot_new_month_pages(store: TableStore, captured: DataFrame) -> DataFrame:
    ledger = Ledger(store, MONTH_SNAPSHOTS)
    probe_keys = [*STAY_KEYS, "run_date"]
    new_pages = ledger.unseen(
        pages.filter_by_crawl(captured, "month"), partial(without_removed, store)
    )
    ledger.enter(new_pages)
    parsed = pages.with_rooms(new_pages, "room_type", "available").select(
        *probe_keys, *FETCH_ORDER, "rooms"
    )
    totals = (
        pages.explode_rooms(latest_per_key(parsed, probe_keys, FETCH_ORDER))
        .filter(col("room_type").isNotNull())
        .groupBy(*probe_keys, *FETCH_ORDER, "room_type")
        .agg(F.sum("available").alias("total"))
        .withColumn("max_available_rooms", col("total").try_cast("int"))
        .withColumn(
            "created_at", _clamp_to_run_date(col("fetched_at"), col("run_date"))
        )
        .drop("fetched_at")
    )
    totals_with_ids = with_job_ids(
        store, MONTH_SNAPSHOTS, totals, ["page_id", "room_type"]
    )
    return store.append(MONTH_SNAPSHOTS, totals_with_ids).select(
        "hotel_id",
        "run_date",
        "checkin",
        "checkout",
        "room_type",
        col("total").alias("max_available_rooms"),
    )


def current_availability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    utc_offset_hours: int = HOTEL_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Record the rooms still available tonight in `remaining_rooms` and return that table.

    The first observation per room name and stay is stored with the hotel's `local_date` at fetch time and is never
    updated. Each page is parsed once, as soon as its hotel exists in the hotel table. Also exports all hotels to
    `hotel_list` as "id, link" lines.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = store.read(HOTELS)
    ledger = Ledger(store, REMAINING_ROOMS)
    captured = pages.filter_by_crawl(store.read_captures(HOTEL_PAGES), "tonight")
    new_pages = ledger.unseen(
        captured, lambda df: df.join(hotels, "hotel_id", "left_semi")
    )
    ledger.enter(new_pages)
    key_cols = [*STAY_KEYS, "room_type"]
    order_cols = [*FETCH_ORDER, "row_idx"]
    observations = pages.extract_room_observations(new_pages, "available")
    earliest = first_per_key(
        observations.select(*key_cols, *order_cols, "available"), key_cols, order_cols
    ).select(
        *key_cols,
        col("available").alias("available_rooms"),
        local_date(col("fetched_at"), utc_offset_hours).alias("local_date"),
    )
    store.append(
        REMAINING_ROOMS,
        earliest.join(store.read(REMAINING_ROOMS), key_cols, "left_anti"),
    )
    lines = concat_ws(", ", "hotel_id", coalesce("link", lit("")))
    store.replace(HOTEL_LIST, hotels.select(lines.alias("value")))
    return store.read(REMAINING_ROOMS)


def _clamp_to_run_date(fetched_at: Column, run_date: Column) -> Column:
    """Clamp `fetched_at` to the run date.

    A stored row's run is derived from the date of `created_at`, so a fetch after midnight must keep its run's date.
    """
    run_start = run_date.cast("timestamp_ntz")
    return least(
        greatest(fetched_at, run_start),
        run_start + expr("INTERVAL '23:59:59' HOUR TO SECOND"),
    )
