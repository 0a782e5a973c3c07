"""Data integrity checks for required fields, unique keys and foreign keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    split,
    when,
)

from roomtide.functions import layout
from roomtide.functions.text import is_blank
from roomtide.functions.urls import link_key
from roomtide.operators import pages
from roomtide.operators.keyed import latest_per_key
from roomtide.operators.merge import find_duplicate_keys
from roomtide.operators.readings import has_room_id
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    FACILITIES,
    FETCH_ORDER,
    HOTEL_FACILITIES,
    HOTEL_LINKS,
    HOTEL_PAGES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_KEYS,
    ROOM_MASTER,
    ROOM_NAME_KEYS,
    ROOMS,
    Table,
)
from roomtide.session import (
    run_concurrently,
    default_settings,
    materialize,
    small_task_conf,
    task_count,
)
from roomtide.sources.ledger import Ledger
from roomtide.sources.removals import CLOSED, REMOVED_HOTELS, record_removals
from roomtide.sources.store import TableStore

CHECKED_SNAPSHOTS = Table(
    "checked_snapshots",
    DAILY_SNAPSHOTS.columns | {"problems": "array<string>", "verdict": "string"},
    provenance=DAILY_SNAPSHOTS.provenance,
    partition_by=("verdict",),
)
HOTEL_STATES = Table(
    "hotel_states",
    HOTEL_PAGES.pick("hotel_id", *FETCH_ORDER) | {"is_closed": "boolean"},
)

DEPENDENT_TABLES = (
    DAILY_SNAPSHOTS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    ROOMS,
    HOTEL_FACILITIES,
)

# One open writer per `verdict` partition avoids a sort in each task. Spark falls back to sorting at this many writers.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def validate_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the daily snapshots and return one row per snapshot row and failed rule (`problem`).

    A single write routes every row to the "clean" or "quarantined" partition of `checked_snapshots`.
    """
    store = TableStore(spark, data_dir, store_dir)
    available_rooms = col("available_rooms")
    price = col("price")
    rules = {
        "missing_room_id": ~has_room_id(),
        "missing_room_type": is_blank("room_type"),
        "bad_count": available_rooms.isNull() | (available_rooms < 0),
        "bad_price": (available_rooms > 0) & (price.isNull() | (price <= 0)),
        "bad_stay": col("checkout") <= col("checkin"),
        "unknown_room": has_room_id() & col("room_exists").isNull(),
        "unknown_hotel": col("hotel_exists").isNull(),
    }
    has_problems = col("problems") != ""
    snapshots = store.read(DAILY_SNAPSHOTS)
    validated = (
        snapshots.join(
            store.read(ROOM_MASTER).select(*ROOM_KEYS, lit(True).alias("room_exists")),
            ROOM_KEYS,
            "left",
        )
        .join(
            store.read(HOTELS).select("hotel_id", lit(True).alias("hotel_exists")),
            "hotel_id",
            "left",
        )
        .withColumn(
            "problems",
            concat_ws(
                ",", *(when(is_violated, name) for name, is_violated in rules.items())
            ),
        )
        .select(
            *DAILY_SNAPSHOTS.types,
            when(has_problems, split("problems", ",")).alias("problems"),
            when(has_problems, "quarantined").otherwise("clean").alias("verdict"),
        )
    )
    with small_task_conf(spark, task_count(snapshots)), default_settings(
        spark, _CONCURRENT_WRITER_CONF
    ):
        quarantined = store.replace(CHECKED_SNAPSHOTS, validated).filter(
            col("verdict") == "quarantined"
        )
    return quarantined.select("id", explode("problems").alias("problem"), "hotel_id")


def unique_key_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the duplicate values of each table's declared or intended unique key."""
    store = TableStore(spark, data_dir, store_dir)
    unique_keys = [
        (HOTELS, [link_key("link")]),
        (HOTEL_LINKS, [link_key("link")]),
        (ROOMS, ROOM_NAME_KEYS),
        (ROOM_MASTER, ["room_id"]),
        (DAILY_SNAPSHOTS, [*ROOM_KEYS, "checkin", "checkout"]),
        (
            MONTH_SNAPSHOTS,
            [*ROOM_NAME_KEYS, "checkin", "checkout", col("created_at").cast("date")],
        ),
        (FACILITIES, ["title"]),
        (HOTEL_FACILITIES, ["hotel_id", "facility_id"]),
    ]
    violations = (
        find_duplicate_keys(store.read(table), key_cols).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, key_cols in unique_keys
    )
    return reduce(DataFrame.unionByName, violations)


def cascade_delete_hotels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete hotels whose latest complete page marks them as closed, their dependent rows, and all orphaned rows.

    The hotels are first recorded in `removed_hotels` so that later pages or payloads cannot reinsert them. The hotel
    table is written last, so an interrupted run never leaves orphaned rows. Partitions without deletions are not
    rewritten. Rows of a merged or superseded hotel are kept or deleted along with its successor until
    `merge_duplicate_hotels` reassigns them. Returns the row counts for each table.
    """
    store = TableStore(spark, data_dir, store_dir)
    return delete_closed_hotels(store, store.read_captures(HOTEL_PAGES))


def delete_closed_hotels(store: TableStore, captured: DataFrame) -> DataFrame:
    """Run the cascading delete using the given pages and the hotel states saved by earlier runs."""
    hotels = store.read(HOTELS)
    closed = _update_hotel_states(store, captured).filter("is_closed")
    record_removals(store, hotels.join(closed, "hotel_id", "left_semi"), CLOSED)
    removed = store.read(REMOVED_HOTELS)
    statuses = hotels.join(removed, "hotel_id", "left").selectExpr(
        "hotel_id", f"reason <=> '{CLOSED}' AS is_closed"
    )
    inherited = removed.join(
        statuses.withColumnRenamed("hotel_id", "successor_id"), "successor_id"
    )
    all_statuses = materialize(
        statuses.union(
            inherited.join(hotels, "hotel_id", "left_anti").select(statuses.columns)
        )
    )

    def rewrite_table(table: Table) -> DataFrame:
        before = store.read(table)
        open_hotels = all_statuses.filter(~col("is_closed"))
        partition_filter = store.partitions_with(
            table, before.join(open_hotels, "hotel_id", "left_anti")
        )
        store.replace(
            table,
            before.filter(partition_filter).join(open_hotels, "hotel_id", "left_semi"),
            partition_filter,
        )
        return _removal_counts(table, before, store.read(table), all_statuses)

    counts = run_concurrently(store.spark, rewrite_table, DEPENDENT_TABLES)
    return reduce(DataFrame.union, counts, rewrite_table(HOTELS))


def _removal_counts(
    table: Table, before: DataFrame, after: DataFrame, statuses: DataFrame
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    counts = before.groupBy("hotel_id").count().join(statuses, "hotel_id", "left")
    return counts.agg(
        lit(table.name).alias("table_name"),
        count_rows_where(lit(True)).alias("rows_before"),
        count_rows_where(col("is_closed")).alias("rows_deleted"),
        count_rows_where(col("is_closed").isNull()).alias("rows_orphaned"),
    ).withColumn("rows_after", after.agg(count("*")).scalar())


def _update_hotel_states(store: TableStore, captured: DataFrame) -> DataFrame:
    """Update each hotel's `is_closed` flag from its latest complete page.

    Only unprocessed pages that contain the not-bookable marker are parsed.
    """
    ledger = Ledger(store, HOTEL_STATES)
    new_pages = ledger.unseen(captured)
    ledger.enter(new_pages)
    candidate_html = when(col("html").contains(layout.NOT_BOOKABLE), col("html"))
    parsed = pages.with_state(
        new_pages.filter(pages.is_complete()).withColumn("html", candidate_html)
    )
    states = store.read(HOTEL_STATES).union(
        parsed.select("hotel_id", *FETCH_ORDER, col("state") == "not_bookable")
    )
    return store.replace(
        HOTEL_STATES, latest_per_key(states, ["hotel_id"], FETCH_ORDER)
    )
