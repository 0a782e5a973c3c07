"""Filters that select the hotels and dates a run covers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from roomtide.schemas import ALL_ROWS
from roomtide.session import materialize

# The collector shards its fetching across this many machines.
NUM_SHARDS = 2

NO_IMAGES = "[]"


def run_mode_condition(mode: str | int) -> Column:
    """Build the hotel filter for a run mode: "all", "priority", "no_images", or a single hotel id."""
    if str(mode).lstrip("-").isdigit():
        return col("hotel_id") == int(mode)
    conditions = {
        "all": lit(True),
        "priority": col("priority") > 0,
        "no_images": col("images") == NO_IMAGES,
    }
    if mode not in conditions:
        raise ValueError(
            f"mode must be a hotel id or one of {', '.join(conditions)}, not {mode!r}"
        )
    return conditions[mode]


def filter_by_run_mode(
    df: DataFrame, hotels_df: DataFrame, mode: str | int
) -> DataFrame:
    """Filter rows to the hotels selected by `mode`. "all" keeps every row, even for hotels not in `hotels_df`."""
    return (
        df
        if mode == "all"
        else filter_by_hotels(df, hotels_df.filter(run_mode_condition(mode)))
    )


def filter_by_hotels(df: DataFrame, hotels_df: DataFrame) -> DataFrame:
    """Filter rows to the given hotels. The ids are materialized so Spark can tell if they are small enough to broadcast."""
    return df.join(materialize(hotels_df.select("hotel_id")), "hotel_id", "left_semi")


def hotel_shard(hotel_id: Column | str = "hotel_id") -> Column:
    return pmod(hotel_id, lit(NUM_SHARDS)).cast("int")


def shard_condition(shard: int | None) -> str:
    """Build the SQL predicate for one collector shard's hotels. Matches all rows if `shard` is None."""
    if shard not in (None, *range(NUM_SHARDS)):
        raise ValueError(f"shard must be from 0 to {NUM_SHARDS - 1}, not {shard}")
    return ALL_ROWS if shard is None else f"pmod(hotel_id, {NUM_SHARDS}) = {shard}"


def filter_by_shard(df: DataFrame, shard: int | None) -> DataFrame:
    return df.filter(shard_condition(shard))


def since_date_condition(column: str, since: date | None) -> str:
    """Build the SQL predicate for a date or timestamp column on or after `since`. Matches all rows if it is None."""
    return f"{column} >= '{since}'" if since else ALL_ROWS
