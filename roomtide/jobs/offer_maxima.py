"""Maintain a cumulative table of offers whose guest and room maxima never decrease between runs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, min_by, row_number, struct

from roomtide.operators import pages
from roomtide.operators.keyed import join_aggregate
from roomtide.schemas import FETCH_ORDER, HOTEL_PAGES, ROOM_NAME_KEYS, ROOMS, Table
from roomtide.sources.ledger import Ledger
from roomtide.sources.removals import without_removed
from roomtide.sources.store import TableStore

_FETCH_SCHEMA = "struct<fetched_at: timestamp_ntz, page_id: bigint>"

OFFER_MAXIMA = Table(
    "offer_maxima",
    {
        "hotel_id": "bigint",
        "room_type": "string",
        "offer_no": "int",
        "max_people": "int",
        "max_available": "int",
        "price": "decimal(12,2)",
        "checkin": "date",
        "checkout": "date",
        "runs_seen": "bigint",
    },
    provenance={"first_seen": _FETCH_SCHEMA, "last_seen": _FETCH_SCHEMA},
)


def accumulate_offer_maxima(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Merge unprocessed offers pages into `offer_maxima` and return that table.

    An offer is keyed by hotel, room name and its position among that name's offers on a page. Each offer keeps the
    maximum guest and room counts across all observations and the room list, the stay dates of its first observation
    and the price of its latest. The result does not depend on the order or batching of the pages.
    """
    store = TableStore(spark, data_dir, store_dir)
    ledger = Ledger(store, OFFER_MAXIMA)
    captured = pages.filter_by_crawl(
        store.read_captures(HOTEL_PAGES), "offers", since=since
    )
    new_pages = ledger.unseen(captured, partial(without_removed, store))
    ledger.enter(new_pages)
    observations = pages.offers(
        pages.deduplicate_pages(pages.with_offer_rows(new_pages))
    ).dropna(subset="room_type")
    new_offers = observations.withColumns(
        {
            "offer_no": row_number().over(
                Window.partitionBy("page_id", "room_type").orderBy("row_idx")
            ),
            "max_available": col("available"),
            "runs_seen": lit(1),
            "first_seen": struct(*FETCH_ORDER),
            "last_seen": struct(*FETCH_ORDER),
        }
    )
    merged = _merge_offer_maxima(
        store.read(OFFER_MAXIMA).union(new_offers.select(*OFFER_MAXIMA.types)),
        store.read(ROOMS),
    )
    return store.replace(OFFER_MAXIMA, merged).select(*OFFER_MAXIMA.columns)


def _merge_offer_maxima(offers: DataFrame, rooms: DataFrame) -> DataFrame:
    max_cols = ("max_people", "max_available")
    merged = offers.groupBy(*ROOM_NAME_KEYS, "offer_no").agg(
        *(F.max(name).alias(name) for name in (*max_cols, "last_seen")),
        *(
            min_by(name, "first_seen").alias(name)
            for name in ("checkin", "checkout", "first_seen")
        ),
        max_by("price", "last_seen").alias("price"),
        F.sum("runs_seen").alias("runs_seen"),
    )
    room_maxima = rooms.groupBy(*ROOM_NAME_KEYS).agg(
        struct(*(F.max(name).alias(name) for name in max_cols)).alias("known")
    )
    max_exprs = {name: greatest(name, f"known.{name}") for name in max_cols}
    return (
        join_aggregate(merged, room_maxima, ROOM_NAME_KEYS, "left")
        .withColumns(max_exprs)
        .drop("known")
    )
