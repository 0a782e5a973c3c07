"""Reduce stored snapshots, which contain duplicates and gaps, to one valid reading per room and night.

After deduplication a room has at most one row per calendar day, however often it was polled. This keeps
downstream windows partitioned by room or hotel safe on skewed data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from roomtide.functions.dates import in_last_month
from roomtide.operators.keyed import latest_per_key
from roomtide.schemas import INSERT_ORDER, ROOM_KEYS, ROOM_NAME_KEYS

BACKFILLED = "backfill"


def has_room_id() -> Column:
    """Check for a valid `room_id`. Both null and 0 mean the id could not be parsed."""
    return col("room_id").isNotNull() & (col("room_id") != 0)


def is_usable() -> Column:
    return has_room_id() & (col("available_rooms") >= 0)


def is_one_night_price() -> Column:
    return (col("price") > 0) & (datediff("checkout", "checkin") == 1)


def room_checkin_window() -> WindowSpec:
    return Window.partitionBy(*ROOM_KEYS).orderBy("checkin")


def undo_backfills(daily_snapshots_df: DataFrame) -> DataFrame:
    """Restore the observed counts on backfilled rows, so imputed values never feed into further estimates."""
    observed_count = when(col("origin") == BACKFILLED, col("observed_rooms")).otherwise(
        col("available_rooms")
    )
    return daily_snapshots_df.withColumn("available_rooms", observed_count)


def readings(daily_snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid row per room and night, with `available_rooms` and any extra `columns`."""
    valid_df = daily_snapshots_df.filter(is_usable()).select(
        *ROOM_KEYS, "checkin", *INSERT_ORDER, "available_rooms", *columns
    )
    return latest_per_key(valid_df, [*ROOM_KEYS, "checkin"], INSERT_ORDER).drop(
        *INSERT_ORDER
    )


def with_sales(readings_df: DataFrame, room_master_df: DataFrame) -> DataFrame:
    """Add `capacity`, `sold` and `master_price` to the readings, dropping rooms with no known capacity."""
    capacities_df = room_master_df.filter(col("max_available") > 0).select(
        *ROOM_KEYS,
        col("max_available").alias("capacity"),
        col("price").alias("master_price")
    )
    sold = greatest(col("capacity") - col("available_rooms"), lit(0))
    return readings_df.join(capacities_df, ROOM_KEYS).withColumn("sold", sold)


def sales_aggregates() -> list[Column]:
    return [F.sum("capacity").alias("capacity"), F.sum("sold").alias("sold")]


def occupancy() -> Column:
    return try_divide("sold", "capacity")


def recent_room_stats(
    daily_snapshots_df: DataFrame, room_master_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each master room's mean and half-range of availability over all its rows in the month up to `as_of`."""
    available = col("available_rooms")
    recent_df = undo_backfills(daily_snapshots_df).filter(
        in_last_month(col("checkin"), as_of) & has_room_id() & available.isNotNull()
    )
    stats_df = recent_df.groupBy(*ROOM_KEYS).agg(
        count("*").alias("row_count"),
        avg(available).alias("avg_available"),
        ((F.max(available).cast("bigint") - F.min(available)) / 2).alias("variation"),
    )
    return stats_df.join(room_master_df, ROOM_KEYS).select(
        *ROOM_KEYS,
        "room_type",
        "row_count",
        "avg_available",
        "variation",
        "max_available",
        "price"
    )


def forward_counts(month_snapshots_df: DataFrame) -> DataFrame:
    """Return the latest `available` count per room name, future night and 30-night run. Earlier rows are subtotals."""
    keys = [*ROOM_NAME_KEYS, "checkin", "run_date"]
    counts_df = month_snapshots_df.withColumnRenamed("max_available_rooms", "available")
    valid_df = counts_df.filter(col("available") >= 0).select(
        *keys, *INSERT_ORDER, "available"
    )
    return latest_per_key(valid_df, keys, INSERT_ORDER).drop(*INSERT_ORDER)


def forward_totals(month_snapshots_df: DataFrame) -> DataFrame:
    """Sum the `available` rooms per hotel, future night and 30-night run."""
    by_night = forward_counts(month_snapshots_df).groupBy(
        "hotel_id", "checkin", "run_date"
    )
    return by_night.agg(F.sum("available").alias("available"))
