"""Resume an interrupted run.

Each crawler machine processes its hotels in ascending id order, so only the highest id that it stored
rows for can be incomplete. However, responses can arrive out of order, so every hotel without rows is fetched
regardless of its id.

Resuming is idempotent per `run_id`: a rerun returns the same requests and deletes no further rows. Without a `run_id`,
a call is treated as a rerun until new snapshot rows have arrived.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from roomtide import defaults
from roomtide.operators.selection import filter_by_shard, hotel_shard
from roomtide.plans.probes import build_one_night_probes
from roomtide.schemas import DAILY_SNAPSHOTS, HOTELS, MONTH_SNAPSHOTS, Table
from roomtide.sources.store import TableStore

DAILY_REQUESTS = Table(
    "daily_requests",
    {
        "hotel_id": "bigint",
        "shard": "int",
        "reason": "string",
        "rows_deleted": "bigint",
        "checkin": "date",
        "checkout": "date",
        "url": "string",
    },
)
MONTH_REQUESTS = Table(
    "month_requests",
    {
        "hotel_id": "bigint",
        "checkin": "date",
        "checkout": "date",
        "shard": "int",
        "reason": "string",
        "priority": "int",
        "url": "string",
    },
    partition_by=("shard",),
)


def resume_daily_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date = defaults.INTERRUPTED_RUN_DATE,
    shard: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the remaining daily requests, and delete the day's snapshot rows for the hotels to refetch.

    `reason` is "redo" for a hotel that may be incomplete and "pending" for one without rows.
    """
    store = TableStore(spark, data_dir, store_dir)
    store.run_id = run_id or _restart_id(store, DAILY_SNAPSHOTS, run_date, shard)
    hotels, delete_condition = _find_remaining_work(
        store, DAILY_SNAPSHOTS, run_date, shard
    )
    requests = build_one_night_probes(hotels, run_date, ("daily",)).select(
        *DAILY_REQUESTS.columns
    )
    written_df = store.replace(DAILY_REQUESTS, requests)
    store.delete(DAILY_SNAPSHOTS, delete_condition)
    return written_df


def resume_month_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date = defaults.INTERRUPTED_RUN_DATE,
    shard: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the remaining 30-night requests, and delete the day's snapshot rows for the hotels to refetch.

    Each shard's files are sorted by descending `priority`, which is the number of days until checkin.
    """
    store = TableStore(spark, data_dir, store_dir)
    store.run_id = run_id or _restart_id(store, MONTH_SNAPSHOTS, run_date, shard)
    hotels, delete_condition = _find_remaining_work(
        store, MONTH_SNAPSHOTS, run_date, shard
    )
    requests = (
        build_one_night_probes(
            hotels.filter(col("link").isNotNull()), run_date, ("month",)
        )
        .withColumn("priority", col("seq") - 1)
        .select(*MONTH_REQUESTS.columns)
        .orderBy("shard", desc("priority"), "hotel_id")
    )
    written_df = store.replace(MONTH_REQUESTS, requests)
    store.delete(MONTH_SNAPSHOTS, delete_condition)
    return written_df


def _restart_id(
    store: TableStore, snapshot_table: Table, run_date: date, shard: int | None
) -> str:
    return f"resume-{'all' if shard is None else shard}/{run_date}-{store.arrivals(snapshot_table)}"


def _find_remaining_work(
    store: TableStore, snapshot_table: Table, run_date: date, shard: int | None
) -> tuple[DataFrame, str]:
    """Return the hotels to fetch and a SQL predicate matching the stored rows that may be incomplete."""
    run_condition = f"created_at >= TIMESTAMP_NTZ '{run_date}'"
    stored_df = filter_by_shard(store.read(snapshot_table).filter(run_condition), shard)
    # Collects only one id per shard to the driver.
    max_hotel_ids = [
        row.last
        for row in stored_df.groupBy(hotel_shard())
        .agg(F.max("hotel_id").alias("last"))
        .collect()
    ]
    redo_condition = (
        f"hotel_id IN ({', '.join(map(str, max_hotel_ids))})"
        if max_hotel_ids
        else "false"
    )
    hotels = (
        filter_by_shard(store.read(HOTELS), shard)
        .join(stored_df.groupBy("hotel_id").count(), "hotel_id", "left")
        .filter(expr(redo_condition) | col("count").isNull())
        .select(
            "hotel_id",
            "link",
            hotel_shard().alias("shard"),
            when(expr(redo_condition), "redo").otherwise("pending").alias("reason"),
            coalesce("count", lit(0)).alias("rows_deleted"),
        )
    )
    return hotels, f"{run_condition} AND {redo_condition}"
