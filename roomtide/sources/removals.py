"""Permanent tombstones for removed hotels, which prevent old pages and payloads from recreating them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from roomtide.schemas import HOTELS, Table
from roomtide.sources.store import TableStore

CLOSED = "closed"
DUPLICATE = "duplicate"
SUPERSEDED = "superseded"

_IDENTITY_COLUMNS = HOTELS.pick("hotel_id", "link", "images", *HOTELS.provenance)

# `successor_id` is the hotel that a duplicate or superseded hotel was merged into.
REMOVED_HOTELS = Table(
    "removed_hotels", _IDENTITY_COLUMNS | {"reason": "string", "successor_id": "bigint"}
)


def record_removals(store: TableStore, hotels_df: DataFrame, reason: str) -> None:
    """Write tombstones, with an optional `successor_id`, for hotels about to be deleted. Each is recorded only once.

    Existing tombstones whose successor is now being removed are repointed to that hotel's own successor, if it has one.
    """
    if "successor_id" not in hotels_df.columns:
        hotels_df = hotels_df.withColumn("successor_id", lit(None).cast("bigint"))
    existing_df = store.read(REMOVED_HOTELS)
    new_df = hotels_df.join(existing_df, "hotel_id", "left_anti").withColumn(
        "reason", lit(reason)
    )
    successor_map_df = new_df.select(
        col("hotel_id").alias("successor_id"), col("successor_id").alias("next_id")
    )
    repointed_df = (
        existing_df.filter("successor_id IS NOT NULL")
        .join(successor_map_df, "successor_id", "left")
        .withColumn("successor_id", coalesce("next_id", "successor_id"))
    )
    columns = list(REMOVED_HOTELS.columns)
    removals_df = (
        existing_df.filter("successor_id IS NULL")
        .union(repointed_df.select(columns))
        .union(new_df.select(columns))
    )
    store.replace(REMOVED_HOTELS, removals_df)


def without_removed(store: TableStore, rows: DataFrame) -> DataFrame:
    """Filter out rows that belong to removed hotels."""
    return (
        rows.join(store.read(REMOVED_HOTELS), "hotel_id", "left_anti")
        if store.folders(REMOVED_HOTELS)
        else rows
    )


def read_hotels_including_removed(store: TableStore) -> DataFrame:
    """Read the id, link, images and provenance columns of all hotels, active or removed."""
    active_df = without_removed(store, store.read(HOTELS))
    return active_df.select(*_IDENTITY_COLUMNS).union(
        store.read(REMOVED_HOTELS).select(*_IDENTITY_COLUMNS)
    )
