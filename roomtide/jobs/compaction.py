"""Deduplicate the snapshot tables to one row per key, a constraint the collector's database never enforced."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from roomtide.operators.keyed import latest_per_key
from roomtide.operators.readings import has_room_id
from roomtide.operators.selection import since_date_condition
from roomtide.schemas import DAILY_SNAPSHOTS, INSERT_ORDER, MONTH_SNAPSHOTS
from roomtide.sources.store import TableStore


def compact_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Keep only the latest row per room and stay, and return those rows with the original row count in `versions`.

    Rows without a room id are keyed by room name. With `since`, earlier nights are left unchanged.
    """
    store = TableStore(spark, data_dir, store_dir)
    room_key = {
        "by_id": when(has_room_id(), col("room_id")),
        "by_name": when(~has_room_id(), col("room_type")),
    }
    date_filter = since_date_condition("checkin", since)
    snapshots = store.read(DAILY_SNAPSHOTS).filter(date_filter).withColumns(room_key)
    latest = latest_per_key(
        snapshots,
        ["checkin", "hotel_id", "checkout", *room_key],
        INSERT_ORDER,
        versions=count("*"),
    )
    written = store.replace(DAILY_SNAPSHOTS, latest.drop(*room_key), date_filter)
    return written.select(*DAILY_SNAPSHOTS.columns, "versions")


def compact_month_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Keep only each run's final count per room name and stay, and return those rows with the number of `versions`.

    Stored rows are running totals, so the latest non-null count is the total and no summing is needed. With
    `since`, earlier runs are left unchanged.
    """
    store = TableStore(spark, data_dir, store_dir)
    stay_cols = ["room_type", "checkin", "checkout"]
    order_cols = [col("max_available_rooms").isNotNull(), *INSERT_ORDER]
    date_filter = since_date_condition("run_date", since)
    snapshots = store.read(MONTH_SNAPSHOTS).filter(date_filter)
    latest = latest_per_key(
        snapshots, ["run_date", "hotel_id", *stay_cols], order_cols, versions=count("*")
    )
    written = store.replace(MONTH_SNAPSHOTS, latest, date_filter)
    return written.select(
        "hotel_id", "run_date", *stay_cols, "id", "max_available_rooms", "versions"
    )
