"""Produce all outputs of the daily job from a single pass over its pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from roomtide.functions import layout
from roomtide.jobs.hotels import write_galleries
from roomtide.jobs.snapshots import snapshot_new_pages
from roomtide.operators import pages
from roomtide.operators.selection import (
    since_date_condition,
    filter_by_shard,
    shard_condition,
)
from roomtide.operators.sightings import SNAPSHOT_FIELDS
from roomtide.plans.retries import RETRY_REQUESTS, build_min_stay_retries
from roomtide.schemas import FETCH_ORDER, HOTEL_PAGES, PROBE_KEYS, Table
from roomtide.session import run_concurrently
from roomtide.sources.ledger import unseen
from roomtide.sources.store import TableStore

DAILY_RETRIES = Table("daily_retries", RETRY_REQUESTS.columns)
PARSED_DAILY_PAGES = Table(
    "parsed_daily_pages",
    HOTEL_PAGES.pick(*PROBE_KEYS, *FETCH_ORDER, "link")
    | {
        "state": "string",
        "min_nights": "int",
        "rooms": "array<struct<row_idx: int, room_id: bigint, room_type: string, available: int, price: bigint>>",
        "photos": "array<string>",
    },
    partition_by=("run_date",),
)


def process_daily_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    shard: int | None = None,
    since: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the daily snapshot, update hotel photos and write `daily_retries`, parsing each page only once.

    New pages are parsed into `parsed_daily_pages`, from which the outputs of `take_daily_snapshot`,
    `update_gallery_images` and `plan_min_stay_retries` are derived. Each write is idempotent, so a restart completes
    any that are missing. Returns every daily page with its `state` and results: the number of new `snapshot_rows`,
    the `filled_rows` among them and their total `rooms_free`; `images`; and the stay to retry.
    """
    store = TableStore(spark, data_dir, store_dir, run_id)
    raw_pages = filter_by_shard(
        pages.filter_by_crawl(store.read_captures(HOTEL_PAGES), "daily", since=since),
        shard,
    )
    unprocessed = unseen(
        raw_pages,
        store.read(PARSED_DAILY_PAGES) if store.folders(PARSED_DAILY_PAGES) else None,
    )
    new_pages = pages.deduplicate_pages(
        pages.with_state(unprocessed, *SNAPSHOT_FIELDS, photos=layout.gallery)
    )
    store.append(PARSED_DAILY_PAGES, new_pages.select(*PARSED_DAILY_PAGES.columns))

    run_filter = (
        f"{shard_condition(shard)} AND {since_date_condition('run_date', since)}"
    )
    parsed = store.read_captures(PARSED_DAILY_PAGES).filter(run_filter)
    writers = (
        lambda: snapshot_new_pages(store, parsed),
        lambda: write_galleries(store, parsed),
        lambda: store.replace(
            DAILY_RETRIES, build_min_stay_retries(parsed, parsed), where=run_filter
        ),
    )
    snapshot, hotels, retries = run_concurrently(spark, lambda write: write(), writers)

    counts = snapshot.groupBy("page_id").agg(
        count("*").alias("snapshot_rows"),
        count_if(col("origin") != "page").alias("filled_rows"),
        F.sum("available_rooms").alias("rooms_free"),
    )
    return (
        parsed.select("page_id", "hotel_id", "state")
        .join(counts, "page_id", "left")
        .fillna(0, counts.columns[1:])
        .join(hotels.select("page_id", "images"), "page_id", "left")
        .join(
            retries.selectExpr(
                "page_id", "checkout AS retry_checkout", "url AS retry_url"
            ),
            "page_id",
            "left",
        )
    )
