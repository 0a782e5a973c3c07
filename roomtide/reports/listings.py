"""Reports on the hotel catalogue: links, amenities and duplicate listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from roomtide.functions.hotels import image_list
from roomtide.functions.text import trim_to_null
from roomtide.functions.urls import (
    listing,
    pair_name,
    pair_value,
    percent_decode,
    photo_name,
    query_pairs,
)
from roomtide.operators.components import connected_components
from roomtide.operators.keyed import join_aggregate
from roomtide.operators.merge import find_new_listings
from roomtide.schemas import FACILITIES, HOTEL_FACILITIES, HOTEL_LINKS, HOTELS
from roomtide.sources.store import TableStore


def uncatalogued_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return collected listings with no matching hotel, each with its earliest link and link count."""
    store = TableStore(spark, data_dir, store_dir)
    return find_new_listings(store.read(HOTEL_LINKS), store.read(HOTELS))


def link_parameters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the first decoded value and the occurrence count of each query parameter in each hotel's link."""
    hotels = TableStore(spark, data_dir, store_dir).read(HOTELS)
    return (
        hotels.select(
            "hotel_id", posexplode(query_pairs("link")).alias("place", "pair")
        )
        .groupBy("hotel_id", percent_decode(pair_name("pair")).alias("param_name"))
        .agg(
            percent_decode(pair_value(min_by("pair", "place"))).alias("param_value"),
            count("*").cast("int").alias("occurrences"),
        )
    )


def hotel_facility_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every hotel with its sorted, distinct amenity `titles`. Array size is bounded by the amenity catalogue."""
    store = TableStore(spark, data_dir, store_dir)
    facilities = store.read(FACILITIES).select(
        "facility_id", trim_to_null("title").alias("title")
    )
    hotel_facilities = store.read(HOTEL_FACILITIES).join(facilities, "facility_id")
    titles_by_hotel = hotel_facilities.groupBy("hotel_id").agg(
        sort_array(collect_set("title")).alias("titles")
    )
    titles = coalesce("titles", array())
    hotels = store.read(HOTELS).join(titles_by_hotel, "hotel_id", "left")
    return hotels.select(
        "hotel_id", titles.alias("titles"), size(titles).alias("facility_count")
    )


def duplicate_listing_groups(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_hotels_per_photo: int = 20
) -> DataFrame:
    """Group duplicate hotels that share a listing page or a photo, directly or transitively.

    A photo used by more than `max_hotels_per_photo` hotels is treated as a stock photo and ignored. `group_id` is
    the smallest hotel id in the group.
    """
    return group_duplicate_listings(
        TableStore(spark, data_dir, store_dir).read(HOTELS), max_hotels_per_photo
    )


def group_duplicate_listings(
    hotels: DataFrame, max_hotels_per_photo: int, former_hotels: DataFrame | None = None
) -> DataFrame:
    """Group duplicate hotels. `former_hotels` are not grouped, but still count towards the stock photo threshold."""
    pages = hotels.select(
        "hotel_id", lit("page").alias("kind"), listing("link").alias("name")
    )
    photo_names = array_distinct(
        transform(image_list(col("images")), lambda url: photo_name(url))
    )
    photos = hotels.select(
        "hotel_id", lit("photo").alias("kind"), explode(photo_names).alias("name")
    )
    all_photos = (
        photos
        if former_hotels is None
        else photos.select("name").union(former_hotels.select(explode(photo_names)))
    )
    stock_photos = (
        all_photos.groupBy("name").count().filter(col("count") > max_hotels_per_photo)
    )
    match_keys = pages.unionByName(
        join_aggregate(photos, stock_photos, ["name"], "left_anti")
    ).filter(col("name") != "")
    groups = connected_components(
        match_keys.select("hotel_id", struct("kind", "name")).toDF("node", "bond")
    )
    return hotels.join(
        groups.withColumnRenamed("node", "hotel_id"), "hotel_id", "left"
    ).select(
        "hotel_id",
        coalesce("component", "hotel_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
