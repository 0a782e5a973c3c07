"""Repair missing room ids and room names in the daily snapshots using the room master."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, struct, when

from roomtide import defaults
from roomtide.functions.text import is_blank, plain_name
from roomtide.operators.keyed import first_per_key
from roomtide.operators.readings import has_room_id
from roomtide.operators.similar_names import fuzzy_join_names
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    ROOM_KEYS,
    ROOM_MASTER,
    ROOM_NAME_KEYS,
    Table,
)
from roomtide.session import materialize
from roomtide.sources.store import TableStore

ROOM_ID_REPAIRS = Table(
    "room_id_repairs",
    {
        "hotel_id": "bigint",
        "room_type": "string",
        "master_id": "bigint",
        "candidates": "bigint",
    },
)

log = logging.getLogger(__name__)


def recover_room_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_night: date = defaults.MISSING_IDS_FIRST_NIGHT,
    last_night: date = defaults.MISSING_IDS_LAST_NIGHT,
    keep_stored_ids: bool = False,
) -> DataFrame:
    """Repair room ids in the daily snapshots and return every row's old and new id.

    A room name is repaired if it has an exact match in the room master and at least one row with a null id between
    `first_night` and `last_night`. All rows with that name get the master's id (the largest if several match); with
    `keep_stored_ids`, only null ids are filled. Only affected partitions are rewritten, and the matched names are
    written to `room_id_repairs`.
    """
    store = TableStore(spark, data_dir, store_dir)
    snapshots = store.read(DAILY_SNAPSHOTS)
    repairs = store.replace(
        ROOM_ID_REPAIRS,
        plan_id_repairs(snapshots, store.read(ROOM_MASTER), first_night, last_night),
    )
    log.info("matched %d room names to the room master", repairs.count())

    repaired = with_master_ids(snapshots, repairs, keep_stored_ids)
    partition_filter = store.partitions_with(
        DAILY_SNAPSHOTS, repaired.filter("room_id IS DISTINCT FROM old_room_id")
    )
    written = store.replace(
        DAILY_SNAPSHOTS, repaired.filter(partition_filter), partition_filter
    )
    unchanged = snapshots.filter(~expr(partition_filter)).withColumn(
        "old_room_id", col("room_id")
    )
    return written.unionByName(unchanged).select(
        "id", *ROOM_NAME_KEYS, "checkin", "old_room_id", "room_id"
    )


def plan_id_repairs(
    snapshots: DataFrame, room_master: DataFrame, first_night: date, last_night: date
) -> DataFrame:
    """Return the `master_id` for each room master name that has a snapshot row with a null id in the date range."""
    names_to_repair = (
        snapshots.filter(_is_missing_room_id(first_night, last_night))
        .select(*ROOM_NAME_KEYS)
        .distinct()
    )
    return _master_ids_by_name(room_master).join(names_to_repair, ROOM_NAME_KEYS)


def with_master_ids(
    snapshots: DataFrame, repairs: DataFrame, keep_stored_ids: bool = False
) -> DataFrame:
    id_precedence = (
        ("old_room_id", "master_id")
        if keep_stored_ids
        else ("master_id", "old_room_id")
    )
    return (
        snapshots.withColumnRenamed("room_id", "old_room_id")
        .join(repairs.drop("candidates"), ROOM_NAME_KEYS, "left")
        .withColumn("room_id", coalesce(*id_precedence))
        .drop("master_id")
    )


def recover_room_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fill in the room name from the room master for daily snapshot rows that have a room id but no name.

    Rows for nights when a whole hotel was sold out were stored without names, so metrics grouped by room name miss
    the peak nights. Only affected partitions are rewritten. Returns the rows whose name was filled in.
    """
    store = TableStore(spark, data_dir, store_dir)
    repaired = with_master_names(store.read(DAILY_SNAPSHOTS), store.read(ROOM_MASTER))
    partition_filter = store.partitions_with(
        DAILY_SNAPSHOTS, repaired.filter("was_named")
    )
    written = store.replace(
        DAILY_SNAPSHOTS, repaired.filter(partition_filter), partition_filter
    )
    return written.filter("was_named").select("id", *ROOM_KEYS, "checkin", "room_type")


def with_master_names(snapshots: DataFrame, room_master: DataFrame) -> DataFrame:
    """Fill null room names from the room master and flag those rows as `was_named`. Named rows skip the join."""
    has_name = col("room_type").isNotNull()
    names = room_master.filter(has_room_id() & ~is_blank("room_type")).select(
        *ROOM_KEYS, "room_type"
    )
    filled = (
        snapshots.filter(~has_name)
        .drop("room_type")
        .join(names, ROOM_KEYS, "left")
        .withColumn("was_named", has_name)
    )
    return (
        snapshots.filter(has_name)
        .withColumn("was_named", lit(False))
        .unionByName(filled)
    )


def recoverable_room_keys(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_night: date = defaults.MISSING_IDS_FIRST_NIGHT,
    last_night: date = defaults.MISSING_IDS_LAST_NIGHT,
) -> DataFrame:
    """Preview `recover_room_ids` without writing.

    Returns each room name's new id, its number of `candidates` in the room master, and the number of rows that would
    be filled or overwritten.
    """
    store = TableStore(spark, data_dir, store_dir)
    by_stored_id = store.read(DAILY_SNAPSHOTS).groupBy(*ROOM_NAME_KEYS, "room_id")
    counts = by_stored_id.agg(
        count("*").alias("rows"),
        bool_or(_is_missing_room_id(first_night, last_night)).alias("due"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        counts.join(_master_ids_by_name(store.read(ROOM_MASTER)), ROOM_NAME_KEYS)
        .groupBy(*ROOM_NAME_KEYS, "master_id", "candidates")
        .agg(
            count_rows_where(col("room_id").isNull()).alias("rows_filled"),
            count_rows_where(col("room_id") != col("master_id")).alias(
                "rows_overwritten"
            ),
            bool_or("due").alias("due"),
        )
        .filter("due")
        .drop("due")
        .withColumnRenamed("master_id", "room_id")
    )


def suggest_room_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_edits: int = 3,
) -> DataFrame:
    """Suggest a fuzzy match for each room name that has missing ids and no exact match in the hotel's room master.

    The suggestion is the master room with the smallest edit distance, ignoring case and spacing, with ties broken by
    the smallest id. It is null if no room is within `max_edits`.
    """
    store = TableStore(spark, data_dir, store_dir)
    master = store.read(ROOM_MASTER).filter(col("room_type").isNotNull())
    without_id = store.read(DAILY_SNAPSHOTS).filter(
        ~has_room_id() & col("room_type").isNotNull()
    )
    name_counts = without_id.groupBy(*ROOM_NAME_KEYS).agg(count("*").alias("row_count"))
    unmatched = materialize(name_counts.join(master, ROOM_NAME_KEYS, "left_anti"))

    unmatched_names = unmatched.select(
        *ROOM_NAME_KEYS, plain_name("room_type").alias("name")
    )
    master_names = master.select(
        "hotel_id",
        "room_id",
        col("room_type").alias("master_type"),
        plain_name("room_type").alias("known_name"),
    )
    unique_master_names = first_per_key(
        master_names, ["hotel_id", "known_name"], ["room_id"]
    )
    candidates = fuzzy_join_names(
        unmatched_names, unique_master_names, ["hotel_id"], max_edits, rank="room_id"
    )
    best_matches = candidates.groupBy(*ROOM_NAME_KEYS).agg(
        F.min(struct("distance", "room_id", "master_type")).alias("best")
    )
    return unmatched.join(best_matches, ROOM_NAME_KEYS, "left").select(
        *ROOM_NAME_KEYS,
        "row_count",
        "best.room_id",
        "best.master_type",
        "best.distance",
    )


def _is_missing_room_id(first_night: date, last_night: date) -> Column:
    return col("room_id").isNull() & col("checkin").between(first_night, last_night)


def _master_ids_by_name(room_master: DataFrame) -> DataFrame:
    return room_master.groupBy(*ROOM_NAME_KEYS).agg(
        F.max("room_id").alias("master_id"), count("*").alias("candidates")
    )
