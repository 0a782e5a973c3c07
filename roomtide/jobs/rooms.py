"""Maintain the room master (keyed by room id), the legacy room list (keyed by name), offers and occupancy."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from roomtide.operators import pages
from roomtide.operators.keyed import first_per_key, latest_per_key
from roomtide.operators.merge import deactivate_missing, upsert
from roomtide.operators.readings import (
    occupancy,
    readings,
    sales_aggregates,
    with_sales,
)
from roomtide.operators.selection import filter_by_run_mode
from roomtide.operators.sightings import OBSERVATION_ORDER, build_room_master_rows
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    FETCH_ORDER,
    HOTEL_PAGES,
    HOTELS,
    ROOM_KEYS,
    ROOM_MASTER,
    ROOM_NAME_KEYS,
    ROOMS,
    STAY_KEYS,
    Table,
)
from roomtide.sources.ids import with_job_ids
from roomtide.sources.ledger import Ledger
from roomtide.sources.removals import without_removed
from roomtide.sources.store import TableStore

ROOM_OFFERS = Table(
    "room_offers",
    {
        "hotel_id": "bigint",
        "row_idx": "int",
        "room_type": "string",
        "max_people": "int",
        "price": "decimal(12,2)",
        "max_available": "int",
        "checkin": "date",
        "checkout": "date",
        "outcome": "string",
    },
)
_OFFER_ROW_SCHEMA = (
    "row_idx: int, is_header: boolean, rowspan: int, room_id: bigint, room_type: string, max_people: int, "
    "exact_price: decimal(12,2), available: int"
)
LATEST_OFFER_PAGES = Table(
    "latest_offer_pages",
    HOTEL_PAGES.pick(*STAY_KEYS, *FETCH_ORDER)
    | {"rooms": f"array<struct<{_OFFER_ROW_SCHEMA}>>"},
)
ROOM_OCCUPANCY = Table(
    "room_occupancy",
    {
        "hotel_id": "bigint",
        "room_type": "string",
        "max_available": "bigint",
        "readings": "bigint",
        "occupancy_rate": "double",
    },
)


def refresh_room_master(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    mode: str = "all",
    since: date | None = None,
    spare_unreachable: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild room capacities from the three sampled weeks and return the room master with each row's `outcome`.

    Rooms observed with an id and a name are upserted from the observation with the highest availability. All other
    rooms of the crawled hotels are deactivated in the same write, even if every fetch for a hotel failed, unless
    `spare_unreachable` is set. `mode` is "all", "priority" or a hotel id; `since` excludes pages from earlier runs.
    """
    store = TableStore(spark, data_dir, store_dir, run_id)
    captured = pages.filter_by_crawl(store.read(HOTEL_PAGES), "master", since=since)
    captured = filter_by_run_mode(captured, store.read(HOTELS), mode)
    observations = pages.extract_room_observations(
        captured, "room_id", "available", "price"
    )
    visited = captured.filter(pages.is_complete()) if spare_unreachable else captured
    merged = upsert_room_master(
        store.read(ROOM_MASTER), without_removed(store, observations), visited
    )
    return store.replace(ROOM_MASTER, merged).select(
        *ROOM_KEYS, "room_type", "max_available", "active", "price", "outcome"
    )


def upsert_room_master(
    master: DataFrame, observations: DataFrame, visited: DataFrame
) -> DataFrame:
    """Upsert rooms observed with an id and a name, and deactivate the other rooms of the `visited` hotels."""
    updates = build_room_master_rows(
        observations.dropna(subset=["room_id", "room_type"])
    )
    return deactivate_missing(upsert(master, updates, ROOM_KEYS), visited)


def append_room_peaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append new room names from the one-week pages to the room list and return the list with an `inserted` flag.

    A new name gets its peak availability and its first observed price. Existing rows are not modified; if several
    share a name, the one with the smallest id is returned. Each page is parsed once.
    """
    store = TableStore(spark, data_dir, store_dir)
    ledger = Ledger(store, ROOMS)
    stored = store.read(ROOMS)
    new_pages = ledger.unseen(
        pages.filter_by_crawl(store.read_captures(HOTEL_PAGES), "week"),
        partial(without_removed, store),
    )
    ledger.enter(new_pages)
    observations = pages.extract_room_observations(new_pages, "available", "price")
    peaks = observations.groupBy(*ROOM_NAME_KEYS).agg(
        F.max("available").alias("max_available"),
        min_by("price", struct(*OBSERVATION_ORDER)).alias("price"),
        lit(True).alias("active"),
        F.min("fetched_at").alias("created_at"),
    )
    new_rooms = peaks.join(stored, ROOM_NAME_KEYS, "left_anti")
    added = store.append(ROOMS, with_job_ids(store, ROOMS, new_rooms, ROOM_NAME_KEYS))
    existing_rooms = first_per_key(stored, ROOM_NAME_KEYS, ["id"], inserted=lit(False))
    all_rooms = existing_rooms.unionByName(added.withColumn("inserted", lit(True)))
    return all_rooms.select(
        *ROOM_NAME_KEYS, "max_available", "active", "price", "inserted"
    )


def reconcile_rooms(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Reconcile the room list with the pages for stays two months ahead and return it with each row's `outcome`.

    Room names with availability are upserted with their peak availability, latest price and first observed room id.
    All other names of the crawled hotels are deactivated. `since` excludes pages from earlier runs. Existing rows that
    share a name are all kept and updated identically; the one with the smallest id is returned.
    """
    store = TableStore(spark, data_dir, store_dir)
    stored = store.read(ROOMS)
    captured = pages.filter_by_crawl(store.read(HOTEL_PAGES), "far", since=since)
    sort_key = struct(*OBSERVATION_ORDER)
    bookable = pages.extract_room_observations(
        captured, "room_id", "available", "price"
    ).filter(col("available") > 0)
    observed = bookable.groupBy(*ROOM_NAME_KEYS).agg(
        min_by("room_id", sort_key).alias("room_id"),
        F.max("available").alias("max_available"),
        max_by("price", sort_key).alias("price"),
        lit(True).alias("active"),
        F.min("fetched_at").alias("first_seen"),
    )
    updates = with_job_ids(
        store, ROOMS, without_removed(store, observed), ROOM_NAME_KEYS
    ).withColumnRenamed("id", "new_id")
    merged = (
        upsert(stored, updates, ROOM_NAME_KEYS)
        .withColumns(
            {
                "id": coalesce("id", "new_id"),
                "created_at": coalesce("created_at", "first_seen"),
            }
        )
        .drop("new_id", "first_seen")
    )
    written = first_per_key(
        store.replace(ROOMS, deactivate_missing(merged, captured)),
        ROOM_NAME_KEYS,
        ["id"],
    )
    return written.select(
        *ROOM_NAME_KEYS, "room_id", "max_available", "price", "active", "outcome"
    )


def merge_room_offers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write every offer on each hotel's latest offers page to `room_offers` and return that table.

    If the name is in the room list, its guest and room counts there act as lower bounds; the price always comes from
    the offer. Each page is parsed once, and each hotel's latest parsed page is persisted in `latest_offer_pages`.
    """
    store = TableStore(spark, data_dir, store_dir)
    ledger = Ledger(store, LATEST_OFFER_PAGES)
    new_pages = ledger.unseen(
        pages.filter_by_crawl(store.read_captures(HOTEL_PAGES), "offers")
    )
    ledger.enter(new_pages)
    parsed = pages.with_offer_rows(new_pages).select(*LATEST_OFFER_PAGES.columns)
    latest = latest_per_key(
        store.read(LATEST_OFFER_PAGES).unionByName(parsed), ["hotel_id"], FETCH_ORDER
    )
    offers = pages.offers(
        without_removed(store, store.replace(LATEST_OFFER_PAGES, latest))
    )
    maxima_struct = struct(
        F.max("max_people").alias("people"), F.max("max_available").alias("rooms")
    )
    room_maxima = (
        store.read(ROOMS).groupBy(*ROOM_NAME_KEYS).agg(maxima_struct.alias("known"))
    )
    merged = offers.join(room_maxima, ROOM_NAME_KEYS, "left").withColumns(
        {
            "max_people": greatest("max_people", "known.people"),
            "max_available": greatest("available", "known.rooms"),
            "outcome": when(col("known").isNull(), "inserted").otherwise("updated"),
        }
    )
    return store.replace(ROOM_OFFERS, merged.select(*ROOM_OFFERS.columns))


def room_occupancy_cache(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite `room_occupancy` with the capacity and occupancy rate over all readings, per hotel and room name."""
    store = TableStore(spark, data_dir, store_dir)
    master = store.read(ROOM_MASTER)
    sales = with_sales(readings(store.read(DAILY_SNAPSHOTS)), master)
    sales_by_name = (
        sales.groupBy(*ROOM_KEYS)
        .agg(count("*").alias("readings"), *sales_aggregates())
        .join(master.filter(col("room_type").isNotNull()), ROOM_KEYS)
        .groupBy(*ROOM_NAME_KEYS)
        .agg(
            F.sum("max_available").alias("max_available"),
            F.sum("readings").alias("readings"),
            *sales_aggregates(),
        )
    )
    rates = sales_by_name.select(
        *ROOM_NAME_KEYS,
        "max_available",
        "readings",
        occupancy().alias("occupancy_rate"),
    )
    return store.replace(ROOM_OCCUPANCY, rates)
