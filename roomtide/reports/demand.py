"""Reports on how demand builds up before checkin, based on the 30-night runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from roomtide.operators.keyed import join_aggregate
from roomtide.operators.medians import compute_group_stats
from roomtide.operators.readings import (
    forward_counts,
    forward_totals,
    occupancy,
    readings,
)
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    ROOM_NAME_KEYS,
)
from roomtide.session import materialize
from roomtide.sources.store import TableStore

UNKNOWN_STARS = -1


def multi_night_availability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stay_lengths: tuple[int, ...] = (3, 7)
) -> DataFrame:
    """Return the bookable stays per room name as of each hotel's latest run, with `rooms_free` for the whole stay.

    A night without a count is treated as sold out.
    """
    snapshots = TableStore(spark, data_dir, store_dir).read(MONTH_SNAPSHOTS)
    valid_df = snapshots.filter(col("max_available_rooms") >= 0)
    # Materialize so Spark knows the size: it filters the raw rows if this can be broadcast, and the aggregates otherwise.
    latest_runs = materialize(
        valid_df.groupBy("hotel_id").agg(F.max("run_date").alias("run_date"))
    )
    available_df = (
        forward_counts(snapshots)
        .join(latest_runs, latest_runs.columns, "left_semi")
        .filter(col("available") > 0)
    )
    room_window = Window.partitionBy(*ROOM_NAME_KEYS).orderBy("checkin")

    def build_stay(nights: int) -> Column:
        is_consecutive = lead("checkin", nights - 1).over(room_window) == col(
            "checkin"
        ) + (nights - 1)
        rooms_free = when(
            is_consecutive,
            F.min("available").over(room_window.rowsBetween(0, nights - 1)),
        )
        return struct(lit(nights).alias("nights"), rooms_free.alias("rooms_free"))

    return (
        available_df.withColumn("stays", array(*map(build_stay, stay_lengths)))
        .select(*ROOM_NAME_KEYS, "checkin", "run_date", inline("stays"))
        .filter(col("rooms_free").isNotNull())
        .select(*ROOM_NAME_KEYS, "checkin", "nights", "run_date", "rooms_free")
    )


def pickup_between_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the rooms sold per hotel and night between consecutive runs; negative values indicate cancellations."""
    run_window = Window.partitionBy("hotel_id", "checkin").orderBy("run_date")
    return (
        forward_totals(TableStore(spark, data_dir, store_dir).read(MONTH_SNAPSHOTS))
        .withColumn("previous_run", lag("run_date").over(run_window))
        .withColumn("previous_available", lag("available").over(run_window))
        .filter(col("previous_run").isNotNull())
        .withColumn("pickup", col("previous_available") - col("available"))
        .withColumn(
            "pickup_per_day", col("pickup") / datediff("run_date", "previous_run")
        )
    )


def lead_time_curve(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the mean and exact median share of rooms still available, by star rating and lead time in days.

    The share is relative to the hotel's maximum observed availability. Unknown star ratings are reported as -1.
    """
    store = TableStore(spark, data_dir, store_dir)
    shares = (
        forward_totals(store.read(MONTH_SNAPSHOTS))
        .withColumn("most", F.max("available").over(Window.partitionBy("hotel_id")))
        .filter(col("most") > 0)
        .join(store.read(HOTELS), "hotel_id", "left")
        .select(
            coalesce("star", lit(UNKNOWN_STARS)).alias("star"),
            datediff("checkin", "run_date").alias("lead_days"),
            (col("available") / col("most")).alias("share"),
        )
    )
    curve = compute_group_stats(
        shares, ["star", "lead_days"], "share", bucket_width=1 / 1024
    )
    return curve.withColumnsRenamed(
        {"count": "observations", "mean": "mean_share", "median": "median_share"}
    )


def forward_vs_actual(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_lead_days: int = 7
) -> DataFrame:
    """Compare same-day availability with the latest count at least `min_lead_days` earlier, per hotel and observed night.

    The difference is `late_pickup`. The forward columns are null if there is no such count.
    """
    store = TableStore(spark, data_dir, store_dir)
    join_keys = ["hotel_id", "checkin"]
    daily_readings = readings(store.read(DAILY_SNAPSHOTS))
    actual_df = daily_readings.groupBy(*join_keys).agg(
        F.sum("available_rooms").alias("actual_available")
    )
    forward_df = (
        forward_totals(store.read(MONTH_SNAPSHOTS))
        .filter(datediff("checkin", "run_date") >= min_lead_days)
        .groupBy(*join_keys)
        .agg(
            F.max("run_date").alias("run_date"),
            max_by("available", "run_date").alias("forward_available"),
        )
    )
    late_pickup = col("forward_available") - col("actual_available")
    return actual_df.join(forward_df, join_keys, "left").withColumn(
        "late_pickup", late_pickup
    )


def forward_occupancy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each hotel's occupancy as of every 30-night run, for each night that has counts in that run.

    `capacity` is the total for the hotel's active, named rooms. The site omits sold-out rooms, so any capacity not
    listed as available is `sold`. Available rooms whose name has no known capacity count as `unmatched_available`.
    """
    store = TableStore(spark, data_dir, store_dir)
    rooms = store.read(ROOM_MASTER).filter(
        "active AND max_available > 0 AND room_type IS NOT NULL"
    )
    capacity = col("capacity")
    available = col("available")
    total_capacity = F.sum("max_available").alias("capacity")
    counts = forward_counts(store.read(MONTH_SNAPSHOTS))
    nightly_totals = (
        join_aggregate(
            counts,
            rooms.groupBy(*ROOM_NAME_KEYS).agg(total_capacity),
            ROOM_NAME_KEYS,
            "left",
        )
        .groupBy("hotel_id", "run_date", "checkin")
        .agg(
            F.sum(when(capacity.isNotNull(), least(capacity, available))).alias("free"),
            F.sum(when(capacity.isNull(), available)).alias("unmatched_available"),
        )
    )
    return (
        join_aggregate(
            nightly_totals,
            rooms.groupBy("hotel_id").agg(total_capacity),
            ["hotel_id"],
            "left",
        )
        .fillna(0, ["capacity", "free", "unmatched_available"])
        .selectExpr(
            "hotel_id",
            "run_date",
            "checkin",
            "capacity",
            "capacity - free AS sold",
            "unmatched_available",
        )
        .withColumn("occupancy", occupancy())
    )
