"""Compact small writes so that reads stay fast as runs accumulate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from roomtide.jobs.daily_pages import PARSED_DAILY_PAGES
from roomtide.jobs.integrity import HOTEL_STATES
from roomtide.jobs.offer_maxima import OFFER_MAXIMA
from roomtide.jobs.rooms import LATEST_OFFER_PAGES
from roomtide.jobs.snapshots import REMAINING_ROOMS, daily_ledger
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    HOTEL_LINKS,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOMS,
    Table,
)
from roomtide.session import run_concurrently
from roomtide.sources.ledger import Ledger
from roomtide.sources.small_folders import SMALL_FOLDER_MAX_BYTES, merge_small_folders
from roomtide.sources.store import TableStore

_APPEND_TABLES = (
    HOTEL_LINKS,
    HOTELS,
    ROOMS,
    DAILY_SNAPSHOTS,
    MONTH_SNAPSHOTS,
    REMAINING_ROOMS,
    PARSED_DAILY_PAGES,
)
_TABLES_WITH_PAGE_LEDGER = (
    MONTH_SNAPSHOTS,
    REMAINING_ROOMS,
    ROOMS,
    LATEST_OFFER_PAGES,
    OFFER_MAXIMA,
    HOTEL_STATES,
)


def merge_small_writes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_folders: int = 2,
    small_bytes: int = SMALL_FOLDER_MAX_BYTES,
) -> DataFrame:
    """Compact the small folders that runs, shards and late-arriving pages add to append tables and their ledgers.

    Rows are unchanged, no page is reprocessed, streams receive no duplicates, and the collector's files are not read.
    Each table is compacted atomically, or skipped if there is nothing to merge. Streaming jobs and page file
    ingestion compact their own tables as they run. Schedule this between the other jobs, for example weekly.

    Returns one row per table that has stored folders, with its `folders_before`, `folders_after` and `rows_moved`.
    """
    store = TableStore(spark, data_dir, store_dir)

    def compact_table(table: Table) -> DataFrame:
        folders_before = len(store.folders(table))
        return merge_small_folders(store, table, min_folders, small_bytes).agg(
            lit(table.name).alias("table_name"),
            lit(folders_before).alias("folders_before"),
            lit(len(store.folders(table))).alias("folders_after"),
            count("*").alias("rows_moved"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, compact_table, list_compactable_tables(store)),
    ).filter("folders_before > 0")


def list_compactable_tables(store: TableStore) -> list[Table]:
    """Return the tables that gain folders on every run, except `hotel_events`, whose versions serve as run numbers."""
    ledgers = [daily_ledger(store), Ledger(store, HOTELS, "payload_id")]
    ledgers += [Ledger(store, target) for target in _TABLES_WITH_PAGE_LEDGER]
    return [*_APPEND_TABLES, *(ledger.table for ledger in ledgers)]
