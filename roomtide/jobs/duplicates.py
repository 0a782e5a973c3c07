"""Merge duplicate listings of the same property into a single hotel, across all stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from roomtide.jobs.integrity import DEPENDENT_TABLES
from roomtide.operators.keyed import join_aggregate
from roomtide.operators.readings import has_room_id
from roomtide.reports.listings import group_duplicate_listings
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    HOTEL_FACILITIES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    ROOMS,
    Table,
)
from roomtide.session import run_concurrently, materialize
from roomtide.sources.removals import DUPLICATE, REMOVED_HOTELS, record_removals
from roomtide.sources.store import TableStore


def merge_duplicate_hotels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_hotels_per_photo: int = 20
) -> DataFrame:
    """Keep the smallest hotel id in each of the `duplicate_listing_groups`, and reassign the other hotels' rows to it.

    If several hotels in a group have rows for the same room, stay or amenity, only those of the smallest id are kept,
    to avoid double counting. `removed_hotels` is written first and maps each removed hotel to its successor; the hotel
    table is written last, so an interrupted run never leaves orphaned rows. Late-arriving rows with a removed id are
    reassigned by the next run. Returns the before, dropped and after row counts per hotel and table.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = store.read(HOTELS)
    already_merged = (
        store.read(REMOVED_HOTELS)
        .filter(col("reason") == DUPLICATE)
        .join(hotels, "hotel_id", "left_anti")
    )
    groups = group_duplicate_listings(
        hotels, max_hotels_per_photo, already_merged
    ).filter("hotel_id != group_id")
    record_removals(
        store,
        hotels.join(groups.withColumnRenamed("group_id", "successor_id"), "hotel_id"),
        DUPLICATE,
    )

    id_mapping = (
        store.read(REMOVED_HOTELS)
        .select("hotel_id", col("successor_id").alias("group_id"))
        .dropna()
    )
    members = materialize(
        id_mapping.union(id_mapping.select("group_id", "group_id").distinct())
    )
    count_dfs = run_concurrently(
        spark,
        lambda table: _merge_duplicate_hotel_rows(store, table, members),
        DEPENDENT_TABLES,
    )
    store.replace(HOTELS, hotels.join(id_mapping, "hotel_id", "left_anti"))

    count_cols = ("rows_before", "rows_dropped", "rows_after")
    table_names = explode(lit([table.name for table in DEPENDENT_TABLES])).alias(
        "table_name"
    )
    totals = (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("hotel_id", "table_name")
        .sum(*count_cols)
    )
    return (
        hotels.join(id_mapping, "hotel_id", "left")
        .select(
            "hotel_id", table_names, coalesce("group_id", "hotel_id").alias("group_id")
        )
        .join(
            totals.toDF("hotel_id", "table_name", *count_cols),
            ["hotel_id", "table_name"],
            "left",
        )
        .fillna(0, count_cols)
    )


def _merge_duplicate_hotel_rows(
    store: TableStore, table: Table, members: DataFrame
) -> DataFrame:
    """Rewrite the partitions that contain rows of removed hotels. Only rows in duplicate groups are compared."""
    before = store.read(table)
    key_cols = ["group_id", "subject"]
    member_rows = before.join(members, "hotel_id").withColumn(
        "subject", _dedup_key(table)
    )
    owners = member_rows.groupBy(*key_cols).agg(F.min("hotel_id").alias("owner"))
    with_owner = materialize(
        join_aggregate(member_rows, owners, key_cols).drop("subject")
    )
    deduped = (
        with_owner.filter("hotel_id = owner")
        .withColumn("hotel_id", col("group_id"))
        .select(*table.types)
    )
    partition_filter = store.partitions_with(
        table, with_owner.filter("hotel_id != group_id")
    )
    store.replace(
        table,
        before.join(members, "hotel_id", "left_anti")
        .unionByName(deduped)
        .filter(partition_filter),
        partition_filter,
    )

    rows_by_metric = {
        "rows_before": before,
        "rows_dropped": with_owner.filter("hotel_id > owner"),
        "rows_after": store.read(table),
    }
    indicator_dfs = (
        rows.select(
            "hotel_id",
            *(lit(int(name == metric)).alias(name) for name in rows_by_metric)
        )
        for metric, rows in rows_by_metric.items()
    )
    return reduce(DataFrame.union, indicator_dfs).withColumn(
        "table_name", lit(table.name)
    )


def _dedup_key(table: Table) -> Column:
    """Return the table's deduplication key, excluding the hotel id. Using a struct makes comparisons null-safe."""
    fallback_name = when(~has_room_id(), col("room_type"))
    keys_by_table = {
        DAILY_SNAPSHOTS.name: ["room_id", "checkin", "checkout", fallback_name],
        MONTH_SNAPSHOTS.name: ["room_type", "checkin", "checkout", "run_date"],
        ROOM_MASTER.name: ["room_id"],
        ROOMS.name: ["room_type"],
        HOTEL_FACILITIES.name: ["facility_id"],
    }
    return struct(*keys_by_table[table.name])
