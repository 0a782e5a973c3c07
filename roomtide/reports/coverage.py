"""Coverage reports for the daily snapshots: distinct hotel and room counts, and frequent room names."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from roomtide.functions.binding import materialize_columns
from roomtide.functions.dates import week_start, month_start
from roomtide.functions.text import plain_name
from roomtide.operators.readings import has_room_id
from roomtide.operators.selection import since_date_condition
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_KEYS, Table
from roomtide.sources.store import TableStore

DAILY_COVERAGE = Table(
    "daily_coverage",
    {"checkin": "date", "row_count": "bigint", "hotels": "binary", "rooms": "binary"},
)

# 2**14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_room_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Return row counts and approximate distinct hotel and room counts per checkin day, week and month.

    Writes one pair of sketches per day to `daily_coverage` and rolls them up to all three grains. With `since`,
    the stored sketches of earlier days are reused, and their rows are not read again.
    """
    store = TableStore(spark, data_dir, store_dir)
    date_filter = since_date_condition("checkin", since)
    daily_sketches = (
        store.read(DAILY_SNAPSHOTS)
        .filter(date_filter)
        .groupBy("checkin")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("hotel_id", _HLL_LG_CONFIG_K).alias("hotels"),
            hll_sketch_agg(
                when(has_room_id(), xxhash64(*ROOM_KEYS)), _HLL_LG_CONFIG_K
            ).alias("rooms"),
        )
    )
    store.replace(DAILY_COVERAGE, daily_sketches, date_filter)
    return coverage_by_period(store.read(DAILY_COVERAGE))


def coverage_by_period(daily_coverage: DataFrame) -> DataFrame:
    """Roll up daily row counts and sketches by day, week and month."""
    day = col("checkin")
    periods = create_map(
        lit("day"), day, lit("week"), week_start(day), lit("month"), month_start(day)
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # Union the sketch with itself: until it has been merged, its estimate depends on the input row order.
        merged = hll_union_agg(sketch_col)
        return hll_sketch_estimate(hll_union(merged, merged))

    return (
        daily_coverage.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("hotels").alias("hotel_estimate"),
            estimate_distinct("rooms").alias("room_estimate"),
        )
    )


def approx_frequent_room_types(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_percent: float = 1.0
) -> DataFrame:
    """Return the room names, ignoring case and spacing, found in at least `min_percent` of the named snapshot rows.

    The counts are exact, since map-side aggregation of the raw names costs no more than a sketch would.
    """
    snapshots = TableStore(spark, data_dir, store_dir).read(DAILY_SNAPSHOTS)
    name_counts = (
        snapshots.groupBy("room_type")
        .count()
        .select("count", materialize_columns(room_name=plain_name("room_type")))
    )
    non_empty_names = name_counts.filter(col("room_name") != "")
    return (
        non_empty_names.groupBy("room_name")
        .agg(F.sum("count").alias("row_estimate"))
        .withColumn("total_rows", non_empty_names.agg(F.sum("count")).scalar())
        .filter(col("row_estimate") * 100 >= col("total_rows") * min_percent)
    )
