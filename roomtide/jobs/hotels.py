"""Jobs that update columns of the hotel table. None of them inserts or deletes hotels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from roomtide.functions import layout
from roomtide.functions.hotels import (
    format_list_string,
    guest_score,
    image_list,
    position,
    property_type,
    split_address,
)
from roomtide.operators import pages
from roomtide.operators.keyed import latest_per_key
from roomtide.operators.merge import update_by_key
from roomtide.operators.selection import filter_by_run_mode
from roomtide.schemas import FETCH_ORDER, HOTEL_PAGES, HOTELS, Table
from roomtide.sources.store import TableStore

TYPED_HOTELS = Table(
    "typed_hotels",
    {
        name: data_type
        for name, data_type in HOTELS.columns.items()
        if name != "coordinates"
    }
    | {
        "latitude": "double",
        "longitude": "double",
        "score": "double",
        "images": "array<string>",
    },
)


def update_hotel_details(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    mode: str = "all",
    since: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the descriptive columns of the hotels selected by `mode`: "all", "priority" or a single hotel id.

    All values, including nulls, are taken from the hotel's latest details page that has a title, a description and
    an address. `since` excludes pages from earlier runs. Returns those columns for all hotels, with an `updated`
    flag.
    """
    store = TableStore(spark, data_dir, store_dir, run_id)
    hotels = store.read(HOTELS)
    raw_pages = pages.filter_by_crawl(store.read(HOTEL_PAGES), "details", since=since)
    parsed = pages.parse_hotel_fields(filter_by_run_mode(raw_pages, hotels, mode))
    latest = _latest_per_hotel(
        parsed.dropna(subset=["title", "description", "address"]), *layout.HOTEL_FIELDS
    )
    address_parts = split_address("address", always_postcode=True)
    details = latest.select(
        "hotel_id",
        "title",
        "description",
        "star",
        "address",
        address_parts["city"].alias("city"),
        address_parts["country"].alias("country"),
        "coordinates",
        "score",
        array_join("images", ",").alias("images"),
        property_type(col("title"), col("breadcrumb"))["property_type"].alias(
            "property_type"
        ),
        "review_count",
    )
    return store.replace(HOTELS, update_by_key(hotels, details, ["hotel_id"])).select(
        *details.columns, "updated"
    )


def refresh_missing_images(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update hotels whose photo list is "[]" with the large photos from their latest images page, even if it has none.

    Returns every hotel's `images`, with a `refreshed` flag.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = store.read(HOTELS)
    raw_pages = filter_by_run_mode(
        pages.filter_by_crawl(store.read(HOTEL_PAGES), "images"), hotels, "no_images"
    )
    latest = _latest_per_hotel(
        pages.extract(raw_pages, photos=layout.large_photos), "photos"
    )
    images = latest.select("hotel_id", format_list_string("photos").alias("images"))
    written = store.replace(
        HOTELS, update_by_key(hotels, images, ["hotel_id"], flag="refreshed")
    )
    return written.select("hotel_id", "images", "refreshed")


def update_gallery_images(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Update each hotel's images from its latest daily page with a non-empty gallery, so photos are never cleared.

    `since` excludes pages from earlier runs. Returns every hotel's `images`, with the source `page_id` if they
    were replaced.
    """
    store = TableStore(spark, data_dir, store_dir)
    parsed = pages.extract(
        pages.filter_by_crawl(store.read(HOTEL_PAGES), "daily", since=since),
        photos=layout.gallery,
    )
    return write_galleries(store, parsed)


def write_galleries(store: TableStore, parsed: DataFrame) -> DataFrame:
    """Update the hotel table with each hotel's latest non-empty `photos` from the parsed pages."""
    latest = _latest_per_hotel(parsed.filter(size("photos") > 0), "photos")
    images = latest.select(
        "hotel_id", array_join("photos", ",").alias("images"), "page_id"
    )
    return store.replace(
        HOTELS, update_by_key(store.read(HOTELS), images, ["hotel_id"])
    ).select(*images.columns)


def reset_processed_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reset every hotel's `processed` flag and return the new and old values. Intended to run daily at 07:00."""
    store = TableStore(spark, data_dir, store_dir)
    cleared = (
        store.read(HOTELS)
        .withColumnRenamed("processed", "was_processed")
        .withColumn("processed", lit(False))
    )
    return store.replace(HOTELS, cleared).select(
        "hotel_id", "processed", "was_processed"
    )


def normalize_hotels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write `typed_hotels`, with coordinates and score as doubles and images as an array, and return those columns.

    Invalid coordinates and scores become null.
    """
    store = TableStore(spark, data_dir, store_dir)
    typed_hotels = (
        store.read(HOTELS)
        .withColumns(
            {"score": guest_score("score"), "images": image_list(col("images"))}
        )
        .withColumn("position", position(col("coordinates")))
        .select("*", "position.*")
        .drop("coordinates", "position")
    )
    return store.replace(TYPED_HOTELS, typed_hotels).select(
        "hotel_id", "latitude", "longitude", "score", "images"
    )


def _latest_per_hotel(parsed: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(
        parsed.select("hotel_id", *FETCH_ORDER, *columns), ["hotel_id"], FETCH_ORDER
    )
