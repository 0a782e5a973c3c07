"""Occupancy and revenue reports. Rooms sold is the master capacity minus the rooms available that night."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping,
    last,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from roomtide.functions.dates import month_start
from roomtide.functions.text import UNKNOWN, label
from roomtide.operators.readings import (
    room_checkin_window,
    occupancy,
    readings,
    sales_aggregates,
    with_sales,
)
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    FACILITIES,
    HOTEL_FACILITIES,
    HOTELS,
    ROOM_MASTER,
)
from roomtide.session import materialize
from roomtide.sources.store import TableStore


def hotel_daily_occupancy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each hotel's occupancy per observed night and over trailing windows of 7 and 28 calendar days."""

    def rolling_occupancy(days: int) -> Column:
        window = (
            Window.partitionBy("hotel_id")
            .orderBy(unix_date("checkin"))
            .rangeBetween(1 - days, 0)
        )
        return (F.sum("sold").over(window) / F.sum("capacity").over(window)).alias(
            f"occupancy_{days}d"
        )

    return (
        _load_sales(TableStore(spark, data_dir, store_dir))
        .groupBy("hotel_id", "checkin")
        .agg(count("*").alias("rooms_read"), *sales_aggregates())
        .select(
            "*",
            occupancy().alias("occupancy"),
            rolling_occupancy(7),
            rolling_occupancy(28),
        )
    )


def market_occupancy_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up monthly occupancy at city, country and total `grain`. Rolled-up dimensions are labelled "all"."""
    store = TableStore(spark, data_dir, store_dir)
    grouping_sets = [
        ["month_start", "country", "city"],
        ["month_start", "country"],
        ["month_start"],
    ]
    grain = (
        when(grouping("country") == 1, "total")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        _load_sales(store)
        .groupBy("hotel_id", month_start("checkin").alias("month_start"))
        .agg(*sales_aggregates())
        .join(_load_hotel_locations(store), "hotel_id", "left")
        .fillna(UNKNOWN)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grain.alias("grain"), count("*").alias("hotel_count"), *sales_aggregates())
        .fillna("all")
        .select(
            "month_start", "grain", "country", "city", "hotel_count", "capacity", "sold"
        )
        .withColumn("occupancy", occupancy())
    )


def hotel_monthly_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each hotel's monthly `revenue`, average daily rate (`adr`) and revenue per available room (`revpar`).

    Sold-out rooms have no price, so the room's latest nightly price is forward-filled, with its master price as
    the fallback.
    """
    store = TableStore(spark, data_dir, store_dir)
    nights = datediff("checkout", "checkin")
    nightly_price = when((col("price") > 0) & (nights > 0), col("price") / nights)
    fill_window = room_checkin_window().rowsBetween(Window.unboundedPreceding, 0)
    rate = coalesce(
        last(nightly_price, ignorenulls=True).over(fill_window),
        when(col("master_price") > 0, col("master_price")),
    )
    return (
        _load_sales(store, "price", "checkout")
        .withColumn("rate", rate)
        .groupBy("hotel_id", month_start("checkin").alias("month_start"))
        .agg(
            *sales_aggregates(),
            F.sum(when(col("rate").isNotNull(), col("sold")).otherwise(0)).alias(
                "priced_sold"
            ),
            F.sum(col("sold") * coalesce("rate", lit(0.0))).alias("revenue"),
        )
        .withColumns(
            {
                "adr": try_divide("revenue", "priced_sold"),
                "revpar": col("revenue") / col("capacity"),
            }
        )
    )


def top_hotels_by_city(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    places: int = 5,
    min_nights: int = 14,
) -> DataFrame:
    """Return the top `places` hotels by occupancy in each known city.

    Only hotels observed on at least `min_nights` nights are ranked. Ties are broken by higher capacity, then lower id.
    """
    store = TableStore(spark, data_dir, store_dir)
    # Spark applies the rank limit within each task before the shuffle, so a very large city does not cause skew.
    rank_window = Window.partitionBy("country", "city").orderBy(
        desc("occupancy"), desc("capacity"), "hotel_id"
    )
    return (
        _load_sales(store)
        .groupBy("hotel_id")
        .agg(count_distinct("checkin").alias("nights"), *sales_aggregates())
        .filter(col("nights") >= min_nights)
        .join(_load_hotel_locations(store).dropna(), "hotel_id")
        .withColumn("occupancy", occupancy())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("country", "city", "place", "hotel_id", "capacity", "sold", "occupancy")
    )


def facility_occupancy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the count and occupancy of hotels with and without each amenity."""
    store = TableStore(spark, data_dir, store_dir)
    hotel_sales = materialize(
        _load_sales(store).groupBy("hotel_id").agg(*sales_aggregates())
    )
    measures = [count("*").alias("hotels"), *sales_aggregates()]
    facilities = (
        store.read(FACILITIES)
        .select("facility_id", label("title").alias("amenity"))
        .dropna()
    )
    amenities = (
        store.read(HOTEL_FACILITIES)
        .join(facilities, "facility_id")
        .select("hotel_id", "amenity")
        .distinct()
    )

    def total_without_amenity(measure: str) -> Column:
        return col("market")[measure] - col(measure)

    return (
        amenities.join(hotel_sales, "hotel_id")
        .groupBy("amenity")
        .agg(*measures)
        .withColumn("market", hotel_sales.agg(struct(*measures)).scalar())
        .select(
            "amenity",
            col("hotels").alias("hotels_with"),
            total_without_amenity("hotels").alias("hotels_without"),
            occupancy().alias("occupancy_with"),
            try_divide(
                total_without_amenity("sold"), total_without_amenity("capacity")
            ).alias("occupancy_without"),
        )
    )


def _load_sales(store: TableStore, *columns: str) -> DataFrame:
    return with_sales(
        readings(store.read(DAILY_SNAPSHOTS), *columns), store.read(ROOM_MASTER)
    )


def _load_hotel_locations(store: TableStore) -> DataFrame:
    return store.read(HOTELS).select(
        "hotel_id", label("country").alias("country"), label("city").alias("city")
    )
