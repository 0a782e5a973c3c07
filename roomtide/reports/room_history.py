"""Reports on each room's history in the daily snapshots."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    struct,
    when,
)

from roomtide import defaults
from roomtide.functions.dates import in_last_month
from roomtide.functions.numbers import clamp_room_count
from roomtide.operators.components import connected_components
from roomtide.operators.keyed import join_aggregate
from roomtide.operators.readings import (
    undo_backfills,
    has_room_id,
    is_usable,
    room_checkin_window,
    readings,
    recent_room_stats,
)
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_KEYS, ROOM_MASTER, ROOM_NAME_KEYS
from roomtide.session import materialize
from roomtide.sources.store import TableStore


def room_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = defaults.OUTAGE_START,
) -> DataFrame:
    """Return the backfill inputs: each master room's availability mean and half-range over the month up to `as_of`."""
    store = TableStore(spark, data_dir, store_dir)
    return recent_room_stats(
        store.read(DAILY_SNAPSHOTS), store.read(ROOM_MASTER), as_of
    )


def spot_check_room_type(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    room_type: str = "Two-Bedroom Villa",
    hotel_ids: tuple[int, ...] | None = None,
    as_of: datetime = defaults.OUTAGE_START,
    rooms: int = 10,
) -> DataFrame:
    """Return last month's mean availability for the first `rooms` rooms of a type, by id, to spot-check backfills."""
    snapshots = TableStore(spark, data_dir, store_dir).read(DAILY_SNAPSHOTS)
    recent = snapshots.filter(
        (col("room_type") == room_type)
        & has_room_id()
        & in_last_month(col("checkin"), as_of)
    )
    if hotel_ids is not None:
        recent = recent.filter(col("hotel_id").isin(*hotel_ids))
    means = recent.groupBy(*ROOM_KEYS).agg(
        avg("available_rooms").alias("avg_available")
    )
    return means.orderBy("room_id", "hotel_id").limit(rooms)


def capacity_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return master rooms whose observed availability exceeded their capacity. A null capacity is treated as 0."""
    store = TableStore(spark, data_dir, store_dir)
    exceeds_capacity = col("available_rooms") > coalesce("max_available", lit(0))
    return (
        readings(store.read(DAILY_SNAPSHOTS))
        .join(store.read(ROOM_MASTER), ROOM_KEYS)
        .groupBy(*ROOM_KEYS, "max_available")
        .agg(
            F.max("available_rooms").alias("peak_available"),
            count("*").alias("nights_read"),
            count_if(exceeds_capacity).alias("nights_over"),
            F.max(when(exceeds_capacity, col("checkin"))).alias("last_over"),
        )
        .filter(col("nights_over") > 0)
    )


def sold_out_streaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each room's streaks of consecutive sold-out nights. `reopened` is false if the next night has no reading."""
    room_window = room_checkin_window()
    checkin = col("checkin")
    sold_out_date = when(col("available_rooms") == 0, checkin)
    is_streak_start = ~lag(sold_out_date).over(room_window).eqNullSafe(checkin - 1)
    is_streak_end = ~lead(sold_out_date).over(room_window).eqNullSafe(checkin + 1)
    reopened = lead(checkin).over(room_window).eqNullSafe(checkin + 1)
    return (
        readings(TableStore(spark, data_dir, store_dir).read(DAILY_SNAPSHOTS))
        .withColumns(
            {"begins": is_streak_start, "ends": is_streak_end, "reopened": reopened}
        )
        .filter(sold_out_date.isNotNull() & (col("begins") | col("ends")))
        .withColumn(
            "first_night",
            when(col("begins"), checkin).otherwise(lag(checkin).over(room_window)),
        )
        .filter("ends")
        .select(
            *ROOM_KEYS,
            "first_night",
            checkin.alias("last_night"),
            (datediff(checkin, "first_night") + 1).alias("nights"),
            "reopened",
        )
    )


def snapshot_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each active room's date ranges without a reading, from its first reading to the table's latest check-in.

    `is_open` is true if the gap extends to that latest check-in date.
    """
    store = TableStore(spark, data_dir, store_dir)
    snapshots = store.read(DAILY_SNAPSHOTS)
    max_checkin = snapshots.agg(F.max("checkin")).scalar()
    gap_start = col("checkin") + 1
    gap_end = coalesce(col("next_read") - 1, max_checkin)
    return (
        snapshots.filter(is_usable())
        .select(*ROOM_KEYS, "checkin")
        .distinct()
        .join(store.read(ROOM_MASTER).filter("active"), ROOM_KEYS, "left_semi")
        .withColumn("next_read", lead("checkin").over(room_checkin_window()))
        .select(
            *ROOM_KEYS,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "checkin").alias("missing_days"),
            col("next_read").isNull().alias("is_open"),
        )
        .filter(col("missing_days") > 0)
    )


def backfill_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_night: date = defaults.HOLDOUT_FIRST_NIGHT,
    last_night: date = defaults.HOLDOUT_LAST_NIGHT,
    history_days: int = 30,
) -> DataFrame:
    """Measure, per hotel, the error of imputing holdout nights with each room's mean over the prior `history_days`."""
    store = TableStore(spark, data_dir, store_dir)
    checkin = col("checkin")
    observed = undo_backfills(store.read(DAILY_SNAPSHOTS))
    history = readings(
        observed.filter(
            (checkin >= first_night - timedelta(history_days)) & (checkin < first_night)
        )
    )
    estimates = (
        history.groupBy(*ROOM_KEYS)
        .agg(avg("available_rooms").alias("mean"))
        .join(store.read(ROOM_MASTER), ROOM_KEYS)
        .select(
            *ROOM_KEYS,
            clamp_room_count(col("mean"), "max_available")
            .cast("bigint")
            .alias("estimate"),
        )
    )
    error = col("estimate") - col("available_rooms")
    return (
        readings(observed.filter(checkin.between(first_night, last_night)))
        .join(estimates, ROOM_KEYS)
        .groupBy("hotel_id")
        .agg(
            count("*").alias("tests"),
            count_if(error == 0).alias("exact_hits"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def room_lineage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track rooms across name and id changes. `lineage_id` is the smallest room id in the lineage.

    Two rooms of a hotel are linked if they have had the same name and one was last seen available before the other
    was first seen available. Rooms with the same name and overlapping date ranges are not directly linked.
    """
    snapshots = TableStore(spark, data_dir, store_dir).read(DAILY_SNAPSHOTS)
    available = snapshots.filter(
        (col("available_rooms") > 0) & has_room_id() & (col("room_type") != "")
    )
    name_ranges = materialize(
        available.groupBy(*ROOM_KEYS, "room_type").agg(
            F.min("checkin").alias("since"), F.max("checkin").alias("until")
        )
    )
    rooms = name_ranges.groupBy(*ROOM_KEYS).agg(
        F.min("since").alias("first_seen"), F.max("until").alias("last_seen")
    )
    room_names = join_aggregate(name_ranges, rooms, ROOM_KEYS)

    # Within a name, any room with a predecessor links to the earliest-ending room, any room with a successor links
    # to the latest-starting room, and those two link to each other. The linked rooms of a name therefore form one
    # connected component, so no pairwise self-join is needed.
    name_bounds = room_names.groupBy(*ROOM_NAME_KEYS).agg(
        F.min("last_seen").alias("first_end"), F.max("first_seen").alias("last_start")
    )
    is_linked = (col("first_seen") > col("first_end")) | (
        col("last_seen") < col("last_start")
    )
    linked = join_aggregate(room_names, name_bounds, ROOM_NAME_KEYS).filter(is_linked)
    lineages = connected_components(
        linked.select(
            struct(*ROOM_KEYS).alias("node"), struct(*ROOM_NAME_KEYS).alias("bond")
        )
    )
    return rooms.join(
        lineages.select("node.*", "component", "size"), ROOM_KEYS, "left"
    ).select(
        *rooms.columns,
        coalesce("component.room_id", "room_id").alias("lineage_id"),
        coalesce("size", lit(1)).alias("lineage_size"),
    )
