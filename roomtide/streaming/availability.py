"""Streaming jobs that track room availability as snapshot rows arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, max_by, struct, when

from roomtide.operators.keyed import latest_per_key
from roomtide.operators.readings import is_usable, room_checkin_window
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    INSERT_ORDER,
    ROOM_KEYS,
    Table,
    partition_by_hotel_block,
)
from roomtide.sources.store import TableStore
from roomtide.streaming.runner import arrivals, run_stateful_stream, run_stream

_READING_COLUMNS = DAILY_SNAPSHOTS.pick(
    *ROOM_KEYS, "id", "checkin", "available_rooms", "created_at"
)
_HISTORY_ORDER = ["checkin", *INSERT_ORDER]

LATEST_AVAILABILITY = partition_by_hotel_block(
    Table(
        "latest_availability",
        _READING_COLUMNS | {"last_price": "bigint", "rows_seen": "bigint"},
        upsert_key=tuple(ROOM_KEYS),
    )
)
READING_HISTORY = Table(
    "reading_history",
    _READING_COLUMNS | {"next_checkin": "date"},
    upsert_key=(*ROOM_KEYS, "checkin"),
    partition_by=("checkin",),
)
SELLOUT_EVENTS = Table(
    "sellout_events",
    {
        "hotel_id": "bigint",
        "room_id": "bigint",
        "checkin": "date",
        "event": "string",
        "available_rooms": "int",
        "previous_checkin": "date",
        "previous_available": "int",
    },
    upsert_key=(*ROOM_KEYS, "checkin"),
    partition_by=("checkin",),
)


def stream_latest_availability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return `latest_availability`: each room's latest usable row, latest positive price and row count.

    Late-arriving rows are counted but never overwrite newer values. The state holds one row per room, and each
    micro-batch rewrites only the hotel block partitions that it has rows for.
    """
    store = TableStore(spark, data_dir, store_dir)
    readings_df = (
        arrivals(store, DAILY_SNAPSHOTS, files_per_batch)
        .filter(is_usable())
        .select(*_READING_COLUMNS, "price")
    )
    last_price = max_by("price", when(col("price") > 0, struct(*_HISTORY_ORDER)))
    latest_df = latest_per_key(
        readings_df,
        ROOM_KEYS,
        _HISTORY_ORDER,
        last_price=last_price,
        rows_seen=count("*"),
    )

    def upsert_batch(batch_df: DataFrame, tables: TableStore) -> None:
        tables.upsert(LATEST_AVAILABILITY, batch_df.drop("price"))

    output_store = run_stateful_stream(
        store, "latest_availability", latest_df, upsert_batch, follow
    )
    return output_store.read(LATEST_AVAILABILITY).select(*LATEST_AVAILABILITY.columns)


def stream_sellout_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return `sellout_events`: the nights a room "sold_out" or "reopened" since its previous reading.

    A late-arriving row can invalidate an event of any age, so readings are stored in `reading_history` rather than in
    streaming state.
    """
    store = TableStore(spark, data_dir, store_dir)
    readings_df = (
        arrivals(store, DAILY_SNAPSHOTS, files_per_batch)
        .filter(is_usable())
        .select(*_READING_COLUMNS)
    )
    return run_stream(
        store, "sellout_events", readings_df, _recompute_sellout_events, follow
    ).read(SELLOUT_EVENTS)


def _recompute_sellout_events(rows: DataFrame, tables: TableStore) -> None:
    """Recompute each room's events from its earliest check-in date in the micro-batch.

    This needs the stored readings from that date onward plus the preceding one, i.e. those whose `next_checkin` is
    null or not before that date.
    """
    (min_checkin,) = rows.agg(F.min("checkin").cast("string")).first()
    if min_checkin is None:
        return

    def is_affected_from(start_date: Column) -> Column:
        return col("next_checkin").isNull() | (col("next_checkin") >= start_date)

    start_dates_df = rows.groupBy(*ROOM_KEYS).agg(F.min("checkin").alias("revise_from"))
    recent_df = tables.read(READING_HISTORY).filter(
        is_affected_from(lit(min_checkin).cast("date"))
    )
    affected_df = (
        recent_df.join(start_dates_df, ROOM_KEYS)
        .filter(is_affected_from(col("revise_from")))
        .select(*_READING_COLUMNS)
    )
    window = room_checkin_window()
    history_df = latest_per_key(
        rows.unionByName(affected_df), [*ROOM_KEYS, "checkin"], INSERT_ORDER
    ).withColumns(
        {
            "next_checkin": lead("checkin").over(window),
            "previous_checkin": lag("checkin").over(window),
            "previous_available": lag("available_rooms").over(window),
        }
    )
    written_df = tables.upsert(READING_HISTORY, history_df)

    recomputed_df = written_df.filter(col("previous_checkin").isNotNull())
    is_sold_out = col("available_rooms") == 0
    transitions_df = recomputed_df.filter(
        is_sold_out != (col("previous_available") == 0)
    )
    events_df = transitions_df.withColumn(
        "event", when(is_sold_out, "sold_out").otherwise("reopened")
    )
    tables.upsert(
        SELLOUT_EVENTS, events_df.select(*SELLOUT_EVENTS.columns), cleared=recomputed_df
    )
