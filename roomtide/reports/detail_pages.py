"""Extract hotel attributes from the details pages. Incomplete pages are skipped and duplicates are removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.functions import layout
from roomtide.functions.hotels import property_type, split_address
from roomtide.operators import pages
from roomtide.schemas import HOTEL_PAGES
from roomtide.sources.store import TableStore


def extract_hotel_fields(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract each page's title, description, address, score, breadcrumb, stars, coordinates, photos and review count."""
    return _load_detail_fields(
        TableStore(spark, data_dir, store_dir), *layout.HOTEL_FIELDS
    )


def split_addresses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split each non-null address into street, postcode, city and country; all empty if it has fewer than three parts."""
    addresses = _load_detail_fields(
        TableStore(spark, data_dir, store_dir), "address"
    ).filter(col("address").isNotNull())
    return addresses.withColumn("parts", split_address("address")).select(
        "page_id", "hotel_id", "parts.*"
    )


def classify_property_types(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the property type of each page with a title, and its `basis`: title, breadcrumb or default."""
    titled_df = _load_detail_fields(
        TableStore(spark, data_dir, store_dir), "title", "breadcrumb"
    ).filter(col("title").isNotNull())
    classification = property_type(col("title"), col("breadcrumb"))
    return titled_df.withColumn("kind", classification).select(
        "page_id", "hotel_id", "kind.*"
    )


def _load_detail_fields(store: TableStore, *fields: str) -> DataFrame:
    parsed_pages = pages.parse_hotel_fields(
        pages.filter_by_crawl(store.read(HOTEL_PAGES), "details"), *fields
    )
    return parsed_pages.select("page_id", "hotel_id", *fields).distinct()
