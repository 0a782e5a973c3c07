"""Reports on the room tables of captured pages. Incomplete pages are skipped and the rest are deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number

from roomtide.functions.numbers import all_digits, decimal_price, first_number
from roomtide.operators import pages
from roomtide.schemas import HOTEL_PAGES, ROOM_NAME_KEYS
from roomtide.sources.store import TableStore


def extract_room_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each page's room table into typed rows with a zero-based `row_idx`.

    A header row starts a room and spans `rowspan` offers. `price` concatenates all digits of the price text, matching
    the stored prices. Unparseable values are null, except for `available`, which defaults to 0.
    """
    hotel_pages = TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES)
    fields = (
        "is_header",
        "rowspan",
        "room_id",
        "room_type",
        "price_text",
        "persons_text",
    )
    room_rows = pages.explode_rooms(
        pages.with_rooms(hotel_pages, *fields, "available", headers_only=False)
    )
    price = all_digits("price_text").alias("price")
    return room_rows.select(
        "page_id", "row_idx", "hotel_id", *fields, price, "available"
    ).distinct()


def extract_offers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each offer with the room whose header row spans it, its guest capacity, exact price and availability."""
    parsed = pages.with_offer_rows(
        TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES)
    )
    offers = pages.offers(
        pages.deduplicate_pages(parsed.select("page_id", "hotel_id", "rooms"))
    )
    return offers.select(
        "page_id",
        "row_idx",
        "hotel_id",
        "room_id",
        "room_type",
        "max_people",
        "price",
        "available",
    )


def parse_price_texts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each distinct price text in three ways. Where `digits_agree` is false, the stored prices are wrong."""
    hotel_pages = TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES)
    parsed = pages.with_rooms(hotel_pages, "price_text", headers_only=False).select(
        "page_id", "rooms"
    )
    return (
        pages.explode_rooms(pages.deduplicate_pages(parsed))
        .filter(col("price_text").isNotNull())
        .groupBy("price_text")
        .agg(
            count("*").alias("row_count"),
            all_digits("price_text").alias("all_digits"),
            first_number("price_text").alias("first_number"),
            decimal_price("price_text").alias("decimal_price"),
        )
        .withColumn(
            "digits_agree",
            coalesce(col("all_digits") == col("decimal_price"), lit(False)),
        )
    )


def running_type_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute cumulative availability per room type within each 30-night page, matching the legacy running totals."""
    page_window = Window.partitionBy("page_id").orderBy("row_idx")
    room_type_window = Window.partitionBy("page_id", "room_type").orderBy("row_idx")
    return (
        _load_named_rooms(TableStore(spark, data_dir, store_dir), "month")
        .withColumn("running_available", F.sum("available").over(room_type_window))
        .withColumn("is_new_name", row_number().over(room_type_window) == 1)
        .withColumn(
            "names_so_far", count_if("is_new_name").over(page_window).cast("int")
        )
        .select(
            "page_id",
            "row_idx",
            "room_type",
            "available",
            "running_available",
            "names_so_far",
        )
    )


def room_type_peaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the peak availability on any one weekly page per hotel and room type, a lower bound on capacity."""
    return (
        _load_named_rooms(TableStore(spark, data_dir, store_dir), "weekly")
        .groupBy("page_id", *ROOM_NAME_KEYS)
        .agg(F.sum("available").alias("available"))
        .groupBy(*ROOM_NAME_KEYS)
        .agg(F.max("available").alias("peak_available"), count("*").alias("pages_seen"))
    )


def _load_named_rooms(store: TableStore, crawl: str) -> DataFrame:
    parsed = pages.with_rooms(
        pages.filter_by_crawl(store.read(HOTEL_PAGES), crawl), "room_type", "available"
    )
    room_rows = pages.explode_rooms(
        pages.deduplicate_pages(parsed.select("page_id", "hotel_id", "rooms"))
    )
    return room_rows.filter(col("room_type").isNotNull())
