"""Merge the collector's hotels and snapshots into store tables that jobs also append to."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.urls import link_key
from roomtide.operators.keyed import first_per_key
from roomtide.operators.readings import BACKFILLED
from roomtide.schemas import DAILY_SNAPSHOTS, HOTELS, MONTH_SNAPSHOTS, Table
from roomtide.session import run_concurrently, materialize
from roomtide.sources.ids import job_id_condition, id_column
from roomtide.sources.removals import (
    REMOVED_HOTELS,
    SUPERSEDED,
    record_removals,
    without_removed,
)
from roomtide.sources.store import TableStore

SHARED_TABLES = (HOTELS, DAILY_SNAPSHOTS, MONTH_SNAPSHOTS)
COLLECTOR = "collector"

# SQL predicates that identify the rows written by each job.
_WRITER_CONDITIONS = {
    HOTELS.name: {
        "import_hotels": "payload_id IS NOT NULL",
        "adopt_collected_links": "link_id IS NOT NULL",
    },
    DAILY_SNAPSHOTS.name: {
        "take_daily_snapshot": "page_id IS NOT NULL",
        "backfill_snapshots": f"origin = '{BACKFILLED}' AND {job_id_condition(DAILY_SNAPSHOTS)}",
    },
    MONTH_SNAPSHOTS.name: {"take_month_snapshot": "page_id IS NOT NULL"},
}

log = logging.getLogger(__name__)


class IdCollisionError(ValueError):
    """Raised when a delivery contains an id that a job has already assigned to another row."""


def merge_collector_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge newly delivered hotels and snapshots into the store and return the provenance of each row in those tables.

    Only rows with previously undelivered ids are inserted, so a file can safely be redelivered (unchanged or with extra
    rows, under any name), even after its rows were compacted or deleted. Run this job first after each delivery. If a
    delivered id collides with a job-assigned id, nothing is written. A hotel added by a job is superseded by a
    delivered hotel with the same link and is recorded in `removed_hotels`.

    `source_id` is the delivered id, or the id of the source payload, link or page. `label` is the hotel link or room name.
    """
    store = TableStore(spark, data_dir, store_dir)
    run_concurrently(
        spark, lambda table: _check_id_collisions(store, table), SHARED_TABLES
    )
    run_concurrently(spark, lambda table: _ingest_table(store, table), SHARED_TABLES)
    return reduce(
        DataFrame.union,
        (_get_row_provenance(store.read(table), table) for table in SHARED_TABLES),
    )


def _check_id_collisions(store: TableStore, table: Table) -> None:
    id_col, (_, delivered) = id_column(table), store.read_deliveries(table)
    stored = store.read_written(table)
    if table == HOTELS:
        stored = stored.unionByName(
            store.read(REMOVED_HOTELS), allowMissingColumns=True
        )
    job_rows = stored.filter(job_id_condition(table)).filter(
        _infer_writer(table) != COLLECTOR
    )
    collision_count, min_id = (
        delivered.join(job_rows, id_col, "left_semi")
        .agg(count("*"), F.min(id_col))
        .first()
    )
    if collision_count:
        raise IdCollisionError(
            f"{collision_count} rows delivered to {table.name} have ids that jobs have used, such as {min_id}"
        )


def _ingest_table(store: TableStore, table: Table) -> None:
    """Insert the delivered rows whose ids have not been delivered before.

    Delivered ids are tracked in a bitmap of 64-bit words. The bitmap is written last because, after an interrupted
    run, the missing ids can be recovered from the table itself.
    """
    id_col, (previous, delivered) = id_column(table), store.read_deliveries(table)
    bitmap_table = Table(
        f"{table.name}_delivered_ids", {"word": "bigint", "bits": "bigint"}
    )
    word_index = shiftright(id_col, 6).alias("word")
    bit_mask = expr(f"shiftleft(1L, int({id_col} & 63))")

    def add_to_bitmap(bitmap: DataFrame, *dfs: DataFrame) -> DataFrame:
        masks = reduce(
            DataFrame.union, (df.select(word_index, bit_mask) for df in dfs), bitmap
        )
        return masks.groupBy("word").agg(bit_or("bits").alias("bits"))

    stored = store.read_written(table)
    seen_ids = materialize(
        add_to_bitmap(
            store.read(bitmap_table),
            previous,
            stored.filter(_infer_writer(table) == COLLECTOR),
        )
    )
    is_unseen = zeroifnull("bits").bitwiseAND(bit_mask) == 0
    unseen = (
        delivered.select("*", word_index)
        .join(seen_ids, "word", "left")
        .filter(is_unseen)
        .select(*table.columns)
    )
    new_rows = first_per_key(unseen, [id_col], ["created_at", xxhash64(*table.columns)])
    if table == HOTELS:
        _replace_hotels(
            store,
            stored.unionByName(
                without_removed(store, new_rows), allowMissingColumns=True
            ),
        )
    else:
        store.take_in(table, new_rows)
    store.replace(bitmap_table, add_to_bitmap(seen_ids, delivered))


def _replace_hotels(store: TableStore, hotels: DataFrame) -> None:
    keyed = materialize(hotels).withColumn("link_key", link_key("link"))
    is_delivered = _infer_writer(HOTELS) == COLLECTOR
    successors = (
        keyed.filter(is_delivered)
        .groupBy("link_key")
        .agg(F.min("hotel_id").alias("successor_id"))
    )
    superseded = materialize(keyed.filter(~is_delivered).join(successors, "link_key"))
    log.info("%d added hotels gave way to delivered ones", superseded.count())
    record_removals(store, superseded, SUPERSEDED)
    store.replace(
        HOTELS, keyed.join(superseded, "hotel_id", "left_anti").drop("link_key")
    )


def _infer_writer(table: Table) -> Column:
    job_cases = (
        when(expr(condition), job)
        for job, condition in _WRITER_CONDITIONS[table.name].items()
    )
    return coalesce(*job_cases, lit(COLLECTOR))


def _get_row_provenance(df: DataFrame, table: Table) -> DataFrame:
    row_id = col(id_column(table))
    source_cols = HOTELS.provenance if table == HOTELS else ["page_id"]
    return df.select(
        lit(table.name).alias("table_name"),
        row_id.alias("id"),
        _infer_writer(table).alias("writer"),
        when(_infer_writer(table) == COLLECTOR, row_id)
        .otherwise(coalesce(*source_cols))
        .alias("source_id"),
        col("link" if table == HOTELS else "room_type").alias("label"),
    )
