"""Hotel discovery jobs: collect links from search results, and import regions and hotels from the listing API."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, struct, transform

from roomtide import defaults
from roomtide.functions.urls import link_key, localise_link
from roomtide.operators.keyed import first_per_key
from roomtide.operators.merge import find_new_links, find_new_listings
from roomtide.operators.pages import extract_search_links
from roomtide.operators.selection import since_date_condition
from roomtide.schemas import (
    API_PAYLOADS,
    FETCH_ORDER,
    HOTEL_LINKS,
    HOTELS,
    SEARCH_PAGES,
    Table,
)
from roomtide.session import materialize
from roomtide.sources.ids import with_job_ids
from roomtide.sources.ledger import Ledger
from roomtide.sources.lists import REGION_LIST
from roomtide.sources.payloads import json_id, json_string, with_items
from roomtide.sources.removals import read_hotels_including_removed
from roomtide.sources.store import TableStore

UNUSABLE_REGION_PAYLOADS = Table(
    "unusable_region_payloads", {"payload_id": "bigint", "fetched_at": "timestamp_ntz"}
)


def collect_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append new hotel links from complete search pages to the link table, and return the full table.

    Links are deduplicated on their first 255 characters, keeping the first occurrence. Added links have `is_new`
    set and the `page_id` of their source page. `since` excludes pages fetched before that date.
    """
    store = TableStore(spark, data_dir, store_dir, run_id)
    written_version = store.version_written(HOTEL_LINKS)
    existing_links = store.read(
        HOTEL_LINKS, written_version - 1 if written_version else None
    )
    search_pages = store.read(SEARCH_PAGES).filter(
        since_date_condition("fetched_at", since)
    )
    candidates = first_per_key(
        extract_search_links(search_pages), ["link_key"], [*FETCH_ORDER, "place"]
    )
    new_links = find_new_links(candidates, existing_links).select("link", "page_id")
    inserted = store.append(
        HOTEL_LINKS, with_job_ids(store, HOTEL_LINKS, new_links, ["link"])
    )
    all_links = existing_links.unionByName(inserted, allowMissingColumns=True)
    return all_links.select(
        "link", col("page_id").isNotNull().alias("is_new"), "page_id"
    )


def adopt_collected_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Insert a hotel for each collected listing that has none, so that the next details crawl populates it.

    Each hotel gets a new id and the listing's earliest link. A listing is skipped if that link shares its first 255
    characters with an existing hotel's link. Removed hotels are not re-added. Returns the inserted hotels with their
    source `link_id`.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = read_hotels_including_removed(store)
    listings = find_new_listings(store.read(HOTEL_LINKS), hotels).withColumn(
        "link_key", link_key("link")
    )
    new_hotels = find_new_links(
        first_per_key(listings, ["link_key"], ["id"]), hotels
    ).select(
        "link",
        col("id").alias("link_id"),
        lit(False).alias("processed"),
        lit(run_date).alias("created_at"),
    )
    inserted = _append_hotels(store, new_hotels)
    return inserted.select("hotel_id", "link", "link_id")


def import_regions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the text list of region ids with the ids in the region API responses.

    Returns each id with its payload id and its index in the result array. Items without a valid id are skipped,
    and responses without a result array are listed in `unusable_region_payloads`.
    """
    store = TableStore(spark, data_dir, store_dir)
    ids = transform("items", lambda item: json_id(item["region_id"])).alias("ids")
    parsed = with_items(store.read(API_PAYLOADS), "regions", "region_id").select(
        "payload_id", "fetched_at", ids
    )
    responses = materialize(parsed.distinct())
    regions = responses.select(
        "payload_id", posexplode("ids").alias("item_idx", "region_id")
    ).dropna()
    store.replace(REGION_LIST, regions.select(col("region_id").alias("value")))
    store.replace(
        UNUSABLE_REGION_PAYLOADS, responses.filter(col("ids").isNull()).drop("ids")
    )
    return regions


def import_hotels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    country: str = "Spain",
    since: date | None = None,
) -> DataFrame:
    """Append new hotels from the listing API responses to the hotel table, and return them.

    Each gets a new id, the link to its English page, and the `country` whose regions were requested. Hotels are
    deduplicated by link, keeping the first fetched, and links of removed hotels are skipped. Each response is
    processed once, and `since` excludes responses fetched before that date.
    """
    store = TableStore(spark, data_dir, store_dir)
    return import_new_payloads(
        store,
        store.read_captures(API_PAYLOADS).filter(
            since_date_condition("fetched_at", since)
        ),
        country,
    )


def import_new_payloads(
    store: TableStore, payloads: DataFrame, country: str = "Spain"
) -> DataFrame:
    ledger = Ledger(store, HOTELS, "payload_id")
    unprocessed = ledger.unseen(
        payloads.withColumn("run_date", col("fetched_at").cast("date"))
    )
    ledger.enter(unprocessed)
    return add_listed_hotels(store, parse_listing_payloads(unprocessed), country)


def parse_listing_payloads(payloads: DataFrame) -> DataFrame:
    """Parse hotel payloads into a `hotels` array of (title, link) structs, or null if there is no result array."""

    def parse_hotel(item: Column) -> Column:
        return struct(
            json_string(item["hotel_name_trans"]).alias("title"),
            json_string(item["url"]).alias("link"),
        )

    responses = with_items(payloads, "hotels", "hotel_name_trans", "url")
    return responses.withColumn("hotels", transform("items", parse_hotel)).drop("items")


def add_listed_hotels(
    store: TableStore, responses: DataFrame, country: str
) -> DataFrame:
    hotels = read_hotels_including_removed(store)
    order_cols = ["fetched_at", "payload_id", "place"]
    candidates = (
        responses.select(
            "fetched_at", "payload_id", posexplode("hotels").alias("place", "hotel")
        )
        .select(*order_cols, "hotel.*")
        .filter(col("link").isNotNull())
        .withColumn("link", localise_link("link"))
        .withColumn("link_key", link_key("link"))
    )
    new_hotels = find_new_links(
        first_per_key(candidates, ["link_key"], order_cols), hotels
    ).select(
        "link",
        "title",
        "payload_id",
        lit(country).alias("country"),
        lit(False).alias("processed"),
        col("fetched_at").alias("created_at"),
    )
    inserted = _append_hotels(store, new_hotels)
    return inserted.select("link", "hotel_id", "title", "country", "payload_id")


def _append_hotels(store: TableStore, hotels: DataFrame) -> DataFrame:
    return store.append(HOTELS, with_job_ids(store, HOTELS, hotels, ["link"]))
