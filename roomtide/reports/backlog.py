"""Report each recurring job's backlog of captured pages, which shows when page files can safely be removed."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from roomtide.jobs.integrity import HOTEL_STATES
from roomtide.jobs.offer_maxima import OFFER_MAXIMA
from roomtide.jobs.rooms import LATEST_OFFER_PAGES
from roomtide.jobs.snapshots import REMAINING_ROOMS
from roomtide.operators.selection import since_date_condition
from roomtide.schemas import (
    CHAIN_KEYS,
    DAILY_SNAPSHOTS,
    FETCH_ORDER,
    HOTEL_PAGES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOMS,
    Table,
)
from roomtide.sources.ledger import Ledger
from roomtide.sources.removals import REMOVED_HOTELS
from roomtide.sources.store import TableStore


@dataclass(frozen=True)
class PageConsumer:
    """A job with a ledger for its `target` table. It reads one `crawl` (all if None) and processes pages matching `due`."""

    job: str
    target: Table
    crawl: str | None
    due: str = "NOT is_removed"

    def claim(self) -> Column:
        matches_crawl = col("crawl") == self.crawl if self.crawl else lit(True)
        return when(
            matches_crawl,
            struct(lit(self.job).alias("job"), expr(self.due).alias("is_due")),
        )

    def entries(self, store: TableStore) -> DataFrame:
        return (
            Ledger(store, self.target)
            .entries()
            .withColumns({"job": lit(self.job), "is_recorded": lit(True)})
        )


PAGE_CONSUMERS = (
    PageConsumer("take_daily_snapshot", DAILY_SNAPSHOTS, "daily"),
    PageConsumer("take_month_snapshot", MONTH_SNAPSHOTS, "month"),
    PageConsumer("current_availability", REMAINING_ROOMS, "tonight", due="is_listed"),
    PageConsumer("append_room_peaks", ROOMS, "week"),
    PageConsumer("merge_room_offers", LATEST_OFFER_PAGES, "offers", due="true"),
    PageConsumer("accumulate_offer_maxima", OFFER_MAXIMA, "offers"),
    PageConsumer("cascade_delete_hotels", HOTEL_STATES, None, due="true"),
)


def page_backlog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Reconcile the delivered pages with each job's ledger, per job and run. No page is parsed and nothing is written.

    Each `delivered` page is `recorded`, `pending` for the job's next run, or `held_back` because its hotel was
    removed or is not known yet. `rotated` counts recorded pages whose files were removed, and `oldest_pending` is the
    earliest fetch time of a pending page. Removing a run's files loses its pending pages. Duplicate pages are counted
    once. Ledger entries from uncommitted writes and runs before `since` are excluded.
    """
    store = TableStore(spark, data_dir, store_dir)
    date_filter = since_date_condition("run_date", since)
    entries = reduce(
        DataFrame.union, (consumer.entries(store) for consumer in PAGE_CONSUMERS)
    ).filter(date_filter)
    joined_df = (
        _page_consumer_pairs(store, date_filter)
        .join(entries, ["job", "run_date", "page_id"], "full")
        .fillna(False)
    )
    is_delivered = col("fetched_at").isNotNull()
    is_recorded = col("is_recorded")
    is_pending = col("is_due") & ~is_recorded
    return joined_df.groupBy("job", "run_date").agg(
        count_if(is_delivered).alias("delivered"),
        count_if(is_delivered & is_recorded).alias("recorded"),
        count_if(is_pending).alias("pending"),
        count_if(~is_recorded & ~is_pending).alias("held_back"),
        count_if(~is_delivered).alias("rotated"),
        F.min(when(is_pending, col("fetched_at"))).alias("oldest_pending"),
    )


def _page_consumer_pairs(store: TableStore, date_filter: str) -> DataFrame:
    """Return one row per distinct page and job that consumes it."""
    pages = (
        store.read(HOTEL_PAGES)
        .filter(date_filter)
        .select(*CHAIN_KEYS, *FETCH_ORDER)
        .distinct()
    )
    for flag, table in {"is_listed": HOTELS, "is_removed": REMOVED_HOTELS}.items():
        pages = pages.join(
            store.read(table).select("hotel_id", lit(True).alias(flag)),
            "hotel_id",
            "left",
        )
    matching_consumers = array_compact(
        array(*(consumer.claim() for consumer in PAGE_CONSUMERS))
    )
    return pages.fillna(False).select(
        "run_date", *FETCH_ORDER, inline(matching_consumers)
    )
