"""Transformations of room observations from parsed pages, shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, min_by, struct, when

from roomtide.operators import pages
from roomtide.operators.keyed import latest_per_key
from roomtide.schemas import FETCH_ORDER, ROOM_KEYS, STAY_KEYS

# Observations within a crawl are ordered by night, then page, then row position.
OBSERVATION_ORDER = ["checkin", "page_id", "row_idx"]

# Room fields required to build a snapshot or the room master.
SNAPSHOT_FIELDS = ("room_id", "room_type", "available", "price")

# Pages in these states have no availability data for the requested stay.
_UNINFORMATIVE_STATES = (*pages.INCOMPLETE_STATES, "min_stay")


def latest_daily_pages(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return each stay's latest parsed daily page that has availability data, with `state`, `rooms` and `columns`."""
    valid_df = parsed_df.filter(
        ~col("state").isin(*_UNINFORMATIVE_STATES) & col("hotel_id").isNotNull()
    )
    return latest_per_key(
        valid_df.select(*STAY_KEYS, *FETCH_ORDER, "state", "rooms", *columns),
        STAY_KEYS,
        FETCH_ORDER,
    )


def zero_fill(
    daily_pages_df: DataFrame, room_master_df: DataFrame, name_sold_out: bool = False
) -> DataFrame:
    """Build a snapshot row for each room on a page, plus a zero-availability row for each missing active room.

    The site omits sold-out rooms. `origin` is "page" for a listed room, "absent" for one missing from a page
    that lists others, and "sold_out" if the page lists no rooms. To match the stored history, "sold_out" rows
    have a null `room_type` unless `name_sold_out` is set.
    """
    page_columns = [*STAY_KEYS, *FETCH_ORDER]
    listed_df = pages.explode_rooms(
        daily_pages_df.select(*page_columns, "rooms")
    ).withColumn("origin", lit("page"))
    has_rooms = col("state") == "rooms"
    missing_df = (
        daily_pages_df.join(
            room_master_df.filter("active").select(*ROOM_KEYS, "room_type"), "hotel_id"
        )
        .filter(array_position("rooms.room_id", col("room_id")) == 0)
        .select(
            *page_columns,
            "room_id",
            when(has_rooms | name_sold_out, col("room_type")).alias("room_type"),
            lit(0).alias("available"),
            when(has_rooms, "absent").otherwise("sold_out").alias("origin"),
        )
    )
    return listed_df.unionByName(
        missing_df, allowMissingColumns=True
    ).withColumnRenamed("available", "available_rooms")


def build_room_master_rows(
    observations_df: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Build a room master row from each room's observation with the highest availability, used as its capacity."""
    values = struct(
        "room_type",
        col("available").alias("max_available"),
        lit(True).alias("active"),
        "price",
    )
    peak_observation = min_by(
        values, struct(-col("available"), *OBSERVATION_ORDER)
    ).alias("best")
    rooms_df = observations_df.groupBy(*ROOM_KEYS).agg(
        peak_observation, *(column.alias(name) for name, column in extra_aggs.items())
    )
    return rooms_df.select(*ROOM_KEYS, "best.*", *extra_aggs)
