"""Recurring job that runs the hotel import, daily snapshot and cleanup against a single store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from roomtide.jobs.catalogue import import_new_payloads
from roomtide.jobs.integrity import delete_closed_hotels
from roomtide.jobs.snapshots import daily_ledger, snapshot_new_pages
from roomtide.schemas import API_PAYLOADS, DAILY_SNAPSHOTS, HOTEL_PAGES, HOTELS, Table
from roomtide.sources.removals import REMOVED_HOTELS, read_hotels_including_removed
from roomtide.sources.store import TableStore

HOTEL_EVENTS = Table(
    "hotel_events", {"hotel_id": "bigint", "event": "string", "run_no": "int"}
)


def run_with_lasting_deletes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    country: str = "Spain"
) -> DataFrame:
    """Import hotels from new payloads, snapshot new daily pages, and permanently delete closed hotels.

    Pages and payloads may arrive late, be redelivered or be removed. Returns one row per hotel, including deleted ones:
    its `link`, its `hotel_id` if the collector assigned one, the runs it was `added_in` and `deleted_in`, its
    `pages_recorded` in the daily snapshot (including pages that produced no rows), and its current `snapshot_rows`.
    Runs are numbered from 1. Hotels that other jobs add or remove between runs are attributed to the next run.
    """
    store = TableStore(spark, data_dir, store_dir)
    return apply_delivery(
        store,
        store.read_captures(HOTEL_PAGES),
        store.read_captures(API_PAYLOADS),
        country,
    )


def apply_delivery(
    store: TableStore, pages: DataFrame, payloads: DataFrame, country: str = "Spain"
) -> DataFrame:
    """Process the captures in one run. Safe to retry: every step is idempotent and the last write commits the run."""
    import_new_payloads(store, payloads, country)
    snapshot_new_pages(store, pages)
    delete_closed_hotels(store, pages)

    added = (
        read_hotels_including_removed(store)
        .filter(_was_added_by_job())
        .select("hotel_id", lit("added").alias("event"))
    )
    events = added.union(store.read(REMOVED_HOTELS).select("hotel_id", lit("deleted")))
    run_no = lit(store.version(HOTEL_EVENTS).number + 1)
    store.append(
        HOTEL_EVENTS,
        events.subtract(store.read(HOTEL_EVENTS).drop("run_no")).withColumn(
            "run_no", run_no
        ),
    )
    return _summarize_hotel_lifecycles(store)


def _summarize_hotel_lifecycles(store: TableStore) -> DataFrame:
    event_runs = (
        store.read(HOTEL_EVENTS)
        .groupBy("hotel_id")
        .pivot("event", ["added", "deleted"])
        .min("run_no")
    )
    selected_pages = daily_ledger(store).entries().filter("is_chosen")
    return (
        read_hotels_including_removed(store)
        .join(event_runs, "hotel_id", "left")
        .join(
            selected_pages.groupBy("hotel_id").agg(count("*").alias("pages")),
            "hotel_id",
            "left",
        )
        .join(
            store.read(DAILY_SNAPSHOTS)
            .groupBy("hotel_id")
            .agg(count("*").alias("rows")),
            "hotel_id",
            "left",
        )
        .select(
            when(~_was_added_by_job(), col("hotel_id")).alias("hotel_id"),
            "link",
            col("added").alias("added_in"),
            col("deleted").alias("deleted_in"),
            zeroifnull("pages").alias("pages_recorded"),
            zeroifnull("rows").alias("snapshot_rows"),
        )
    )


def _was_added_by_job() -> Column:
    return coalesce(*HOTELS.provenance).isNotNull()
