"""Price reports: history, misread prices, percentiles by country and comparison with nearby hotels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    when,
)

from roomtide.functions.binding import materialize_columns
from roomtide.functions.dates import month_start
from roomtide.functions.hotels import position
from roomtide.functions.numbers import MISREAD_PRICE_FACTOR
from roomtide.functions.text import UNKNOWN, label
from roomtide.operators.keyed import join_aggregate
from roomtide.operators.neighbours import neighbour_medians
from roomtide.operators.readings import (
    is_one_night_price,
    room_checkin_window,
    readings,
)
from roomtide.schemas import DAILY_SNAPSHOTS, HOTELS, ROOM_KEYS, ROOM_MASTER
from roomtide.session import materialize
from roomtide.sources.store import TableStore

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_PERCENTILE_ACCURACY = 2000

MISREAD_RATIO = 30.0


def price_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each room's one-night price history as SCD Type 2 periods. Missing and sold-out days do not end a period.

    `valid_to` is the first night of the next period, or null for the current period.
    """
    room_window = room_checkin_window()
    unbounded_window = room_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _priced_readings(TableStore(spark, data_dir, store_dir).read(DAILY_SNAPSHOTS))
        .withColumns(
            {
                "price_change": col("price") - lag("price").over(room_window),
                "place": row_number().over(room_window),
                "past_the_end": count("*").over(unbounded_window) + 1,
            }
        )
        .filter(~col("price_change").eqNullSafe(0))
        .select(
            *ROOM_KEYS,
            col("checkin").alias("valid_from"),
            lead("checkin").over(room_window).alias("valid_to"),
            "price",
            (
                coalesce(lead("place").over(room_window), "past_the_end") - col("place")
            ).alias("readings"),
            "price_change",
        )
    )


def misread_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_ratio: float = MISREAD_RATIO,
) -> DataFrame:
    """Return one-night readings whose price was stored without its decimal separator, with the `corrected_price`.

    A price is flagged if it is at least `min_ratio` times the room's baseline, `usual_price`. Because every price of
    a room or hotel may be misread, the baseline starts at the market median and is refined to the hotel's lower
    quartile, the master price and then the room's lower quartile. A level is skipped if it is itself at least
    `min_ratio` times the current baseline.
    """
    store = TableStore(spark, data_dir, store_dir)
    return find_misread_prices(
        store.read(DAILY_SNAPSHOTS), store.read(ROOM_MASTER), min_ratio
    )


def find_misread_prices(
    snapshots: DataFrame, room_master: DataFrame, min_ratio: float = MISREAD_RATIO
) -> DataFrame:
    prices = materialize(_priced_readings(snapshots))
    room_quartiles = materialize(
        prices.groupBy(*ROOM_KEYS).agg(_exact_quantile("price", 0.25).alias("of_room"))
    )
    hotel_quartiles = room_quartiles.groupBy("hotel_id").agg(
        _exact_quantile("of_room", 0.25).alias("of_hotel")
    )
    master_prices = room_master.filter(col("price") > 0).select(
        *ROOM_KEYS, col("price").alias("of_master")
    )
    candidates = join_aggregate(room_quartiles, hotel_quartiles, ["hotel_id"]).join(
        master_prices, ROOM_KEYS, "left"
    )
    (market_median,) = hotel_quartiles.agg(_exact_quantile("of_hotel", 0.5)).first()
    usual_price = aggregate(
        array("of_hotel", "of_master", "of_room"),
        lit(market_median).cast("double"),
        lambda baseline, candidate: when(
            candidate < baseline * min_ratio, candidate
        ).otherwise(baseline),
    )
    corrected_price = (col("price").cast("decimal(19,0)") / MISREAD_PRICE_FACTOR).cast(
        "decimal(19,2)"
    )
    baselines = materialize(
        candidates.select(*ROOM_KEYS, usual_price.alias("usual_price"))
    )
    threshold = col("usual_price") * min_ratio
    (min_threshold,) = baselines.agg(F.min(threshold)).first()
    return (
        prices.filter(col("price") >= lit(min_threshold))
        .join(baselines, ROOM_KEYS)
        .filter(col("price") >= threshold)
        .select(
            *ROOM_KEYS,
            "checkin",
            "price",
            "usual_price",
            corrected_price.alias("corrected_price"),
        )
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate one-night price percentiles per country and month using mergeable sketches (rank error within 0.05%)."""
    store = TableStore(spark, data_dir, store_dir)
    countries = store.read(HOTELS).select("hotel_id", label("country").alias("country"))
    percentiles = percentile_approx(
        "price", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_columns = (
        percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        _priced_readings(store.read(DAILY_SNAPSHOTS))
        .join(countries, "hotel_id", "left")
        .groupBy(
            coalesce("country", lit(UNKNOWN)).alias("country"),
            month_start("checkin").alias("month_start"),
        )
        .agg(count("*").alias("price_count"), *percentile_columns)
    )


def nearby_price_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    radius_km: float = 1.0,
) -> DataFrame:
    """Divide each hotel's lowest active price by the exact median lowest price of its neighbours within `radius_km`.

    Only hotels with valid coordinates and a price are included. The index is null for hotels without neighbours.
    """
    store = TableStore(spark, data_dir, store_dir)
    active_rooms = store.read(ROOM_MASTER).filter(col("active") & (col("price") > 0))
    hotel_points = (
        store.read(HOTELS)
        .select("hotel_id", materialize_columns(position=position(col("coordinates"))))
        .select("hotel_id", "position.*")
        .dropna()
        .join(
            active_rooms.groupBy("hotel_id").agg(F.min("price").alias("lowest_price")),
            "hotel_id",
        )
    )
    return neighbour_medians(hotel_points, "lowest_price", radius_km).select(
        "hotel_id",
        "lowest_price",
        "neighbours",
        col("median").alias("median_price"),
        (col("lowest_price") / col("median")).alias("price_index"),
    )


def _priced_readings(snapshots: DataFrame) -> DataFrame:
    return readings(snapshots, "price", "checkout").filter(is_one_night_price())


def _exact_quantile(column: str, fraction: float) -> Column:
    """Compute an exact quantile. Each task pre-aggregates counts per distinct value before the shuffle."""
    return expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {column})")
