"""Streaming counterparts of the page jobs: the daily snapshot, the room master and new links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from roomtide.operators import pages
from roomtide.operators.merge import find_new_links
from roomtide.operators.sightings import (
    SNAPSHOT_FIELDS,
    latest_daily_pages,
    build_room_master_rows,
    zero_fill,
)
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    FETCH_ORDER,
    HOTEL_LINKS,
    HOTEL_PAGES,
    ROOM_KEYS,
    ROOM_MASTER,
    SEARCH_PAGES,
    STAY_KEYS,
    Table,
)
from roomtide.session import temporary_copy
from roomtide.sources.removals import without_removed
from roomtide.sources.store import TableStore
from roomtide.streaming.runner import (
    arrivals,
    is_first_batch_for_group,
    run_stateful_stream,
    run_stream,
    with_batch_time,
)

LIVE_SNAPSHOTS = Table(
    "live_snapshots",
    DAILY_SNAPSHOTS.pick(
        "page_id",
        "hotel_id",
        "room_id",
        "room_type",
        "available_rooms",
        "price",
        "checkin",
        "checkout",
        "origin",
    ),
    upsert_key=tuple(STAY_KEYS),
    partition_by=("checkin",),
)
LIVE_STAYS = Table(
    "live_stays",
    HOTEL_PAGES.pick(*STAY_KEYS, *FETCH_ORDER),
    upsert_key=(*STAY_KEYS,),
    partition_by=("checkin",),
)
NEW_LINKS = Table("new_links", {"link_key": "string", "link": "string"})


def stream_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return `live_snapshots`, which matches the output of `take_daily_snapshot` on all pages so far.

    A newer page replaces all rows for its stay; an older page is ignored, however late it arrives. The stream is
    stateless: `live_stays` stores the latest fetch per stay, and a batch reads and rewrites only the affected
    check-in partitions.
    """
    store = TableStore(spark, data_dir, store_dir)
    captured = pages.filter_by_crawl(
        arrivals(store, HOTEL_PAGES, files_per_batch), "daily"
    )
    return run_stream(
        store, "daily_snapshot", captured, _overwrite_live_stays, follow
    ).read(LIVE_SNAPSHOTS)


def _overwrite_live_stays(captured: DataFrame, tables: TableStore) -> None:
    """Upsert the stays that have a newer page. `live_stays` is written last, so a replay selects the same pages."""
    with temporary_copy(
        tables.spark, latest_daily_pages(pages.with_state(captured, *SNAPSHOT_FIELDS))
    ) as batch_pages:
        if batch_pages.isEmpty():
            return
        fetch_order = struct(*FETCH_ORDER)
        stored_fetches = tables.read_partitions(LIVE_STAYS, batch_pages).select(
            *STAY_KEYS, fetch_order.alias("standing")
        )
        joined = without_removed(tables, batch_pages).join(
            stored_fetches, STAY_KEYS, "left"
        )
        newer_pages = joined.filter(
            col("standing").isNull() | (fetch_order > col("standing"))
        )
        snapshot_rows = zero_fill(
            newer_pages, tables.read_partitions(ROOM_MASTER, batch_pages)
        ).select(*LIVE_SNAPSHOTS.columns)
        tables.upsert(LIVE_SNAPSHOTS, snapshot_rows, cleared=newer_pages)
        tables.upsert(LIVE_STAYS, newer_pages.select(*LIVE_STAYS.columns))


def stream_room_master(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally upsert rooms into the room master and return it. The final result matches `refresh_room_master`.

    The state holds each room's observation with the highest availability. A hotel's stored rooms are deactivated once,
    when its first page arrives, and reactivated as they are observed, so a later batch never deactivates a room seen
    in an earlier one. A batch reads and rewrites only the partitions that contain its hotels.
    """
    store = TableStore(spark, data_dir, store_dir)
    captured = pages.filter_by_crawl(
        arrivals(store, HOTEL_PAGES, files_per_batch), "master"
    )
    observations = pages.extract_room_observations(
        captured, "room_id", "available", "price"
    ).filter(col("room_id").isNotNull())
    # A row with a null room_id marks the hotel as visited. Failed pages also count as visits.
    with_visits = with_batch_time(
        observations.unionByName(captured.select("hotel_id"), allowMissingColumns=True)
    )

    def upsert_rooms(batch: DataFrame, tables: TableStore) -> None:
        observed_rooms = without_removed(
            tables, batch.filter(col("room_id").isNotNull())
        ).drop("is_first")
        first_visits = batch.filter(col("room_id").isNull() & col("is_first"))
        stored_rooms = tables.read_partitions(ROOM_MASTER, first_visits).select(
            *ROOM_MASTER.columns
        )
        missing_rooms = stored_rooms.join(first_visits, "hotel_id", "left_semi").join(
            observed_rooms, ROOM_KEYS, "left_anti"
        )
        tables.upsert(
            ROOM_MASTER,
            observed_rooms.unionByName(missing_rooms.withColumn("active", lit(False))),
        )

    room_updates = build_room_master_rows(
        with_visits, is_first=is_first_batch_for_group()
    )
    updated_store = run_stateful_stream(
        store, "room_master", room_updates, upsert_rooms, follow
    )
    return updated_store.read(ROOM_MASTER).select(
        *ROOM_KEYS, "room_type", "max_available", "active", "price"
    )


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append links missing from the link table to `new_links` when they are first seen, and return `new_links`."""
    store = TableStore(spark, data_dir, store_dir)
    search_links = with_batch_time(
        pages.extract_search_links(arrivals(store, SEARCH_PAGES, files_per_batch))
    )
    distinct_links = search_links.groupBy("link_key").agg(
        F.min("link").alias("link"), is_first_batch_for_group().alias("is_first")
    )

    def append_new_links(links: DataFrame, tables: TableStore) -> None:
        tables.append(
            NEW_LINKS, find_new_links(links, tables.read(HOTEL_LINKS)).drop("is_first")
        )

    return run_stateful_stream(
        store, "new_links", distinct_links.filter("is_first"), append_new_links, follow
    ).read(NEW_LINKS)
