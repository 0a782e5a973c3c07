"""Repair the daily snapshots in a single write: fix room names, ids and prices, then backfill the outage."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from roomtide import defaults
from roomtide.jobs.backfill import nights_between, plan_backfill, upsert_fills
from roomtide.jobs.room_ids import plan_id_repairs, with_master_ids, with_master_names
from roomtide.operators.readings import BACKFILLED, undo_backfills
from roomtide.reports.prices import find_misread_prices
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_KEYS, ROOM_MASTER, Table
from roomtide.session import materialize
from roomtide.sources.store import TableStore

HISTORY_REPAIRS = Table(
    "history_repairs",
    {
        "stage_no": "int",
        "stage": "string",
        "rows_changed": "bigint",
        "rows_added": "bigint",
    },
)

# The column repaired by each stage that runs before the backfill.
_REPAIRED_COLUMN_BY_STAGE = {
    "recover_room_names": "room_type",
    "recover_room_ids": "room_id",
    "misread_prices": "price",
}

log = logging.getLogger(__name__)


def repair_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_id_night: date = defaults.MISSING_IDS_FIRST_NIGHT,
    last_id_night: date = defaults.MISSING_IDS_LAST_NIGHT,
    as_of: datetime = defaults.OUTAGE_START,
    first_night: date = defaults.OUTAGE_FIRST_NIGHT,
    last_night: date = defaults.OUTAGE_LAST_NIGHT,
    seed: int = 0,
) -> DataFrame:
    """Repair room names, room ids and misread prices, then backfill the outage from the repaired rows.

    Each stage applies the logic of the job of the same name to the previous stage's output. A misread price is
    corrected, rounded to whole dollars, on every row with the same room, stay and price. All stages are committed in
    one write of the affected partitions, and `history_repairs` records the row counts per stage. A rerun writes
    nothing unless the options or input tables have changed.

    Returns every row with its stored id as `source_id`, its `observed` count and the repaired column names in
    `repairs`. Backfilled rows have `is_imputed` set and a count between `lowest` and `highest`.
    """
    outage_filter = nights_between(first_night, last_night)
    store = TableStore(spark, data_dir, store_dir)
    input_state = (
        store.arrivals(DAILY_SNAPSHOTS),
        store.arrivals(ROOM_MASTER),
        store.version(ROOM_MASTER).number,
    )
    options = first_id_night, last_id_night, as_of, first_night, last_night, seed
    store.run_id = f"repair_history/{' '.join(map(str, input_state + options))}"
    written_version = store.version_written(DAILY_SNAPSHOTS)
    room_master = store.read(ROOM_MASTER)
    snapshots = store.read(
        DAILY_SNAPSHOTS, written_version - 1 if written_version else None
    )

    # Name recovery only affects rows that have an id, so id repairs can be planned from the original snapshots.
    id_repairs = materialize(
        plan_id_repairs(snapshots, room_master, first_id_night, last_id_night)
    )
    with_ids = materialize(
        with_master_ids(with_master_names(snapshots, room_master), id_repairs)
    )
    corrected = _with_corrected_prices(_with_original_values(with_ids), room_master)
    fills = materialize(
        plan_backfill(corrected, room_master, as_of, first_night, last_night, seed)
    )
    backfilled = upsert_fills(
        store, corrected.filter(outage_filter), fills, "lowest", "highest"
    )
    repaired = backfilled.unionByName(
        corrected.filter(f"({outage_filter}) IS NOT TRUE"), allowMissingColumns=True
    )

    repairs = array_compact(
        array(
            *(
                when(_differs_from_original(name), name)
                for name in sorted(_REPAIRED_COLUMN_BY_STAGE.values())
            )
        )
    )
    partition_filter = store.partitions_with(
        DAILY_SNAPSHOTS,
        repaired.filter((size(repairs) > 0) | col("lowest").isNotNull()),
    )
    store.replace(
        DAILY_SNAPSHOTS,
        repaired.filter(partition_filter).select(*DAILY_SNAPSHOTS.types),
        partition_filter,
    )
    for row in store.replace(HISTORY_REPAIRS, _stage_counts(repaired)).collect():
        log.info(
            "%s changed %d rows and added %d",
            row.stage,
            row.rows_changed,
            row.rows_added,
        )

    is_imputed = col("origin").eqNullSafe(BACKFILLED)
    return repaired.select(
        col("given.id").alias("source_id"),
        *ROOM_KEYS,
        "room_type",
        "checkin",
        "checkout",
        "price",
        "available_rooms",
        when(is_imputed, col("observed_rooms"))
        .otherwise(col("available_rooms"))
        .alias("observed"),
        repairs.alias("repairs"),
        is_imputed.alias("is_imputed"),
        "lowest",
        "highest",
    )


def _with_original_values(snapshots: DataFrame) -> DataFrame:
    """Add a `given` struct of original values, rebuilt from the repair metadata to avoid carrying a copy."""
    room_type = when(~col("was_named"), col("room_type")).alias("room_type")
    original_values = struct(
        "id", room_type, col("old_room_id").alias("room_id"), "price"
    )
    return snapshots.withColumn("given", original_values).drop(
        "was_named", "old_room_id"
    )


def _with_corrected_prices(snapshots: DataFrame, room_master: DataFrame) -> DataFrame:
    """Correct misread prices. Only rows at or above the lowest misread price are joined, and materialized for reuse."""
    join_keys = [*ROOM_KEYS, "checkin", "checkout", "price"]
    misread = find_misread_prices(undo_backfills(snapshots), room_master).withColumn(
        "checkout", col("checkin") + 1
    )
    corrections = materialize(
        misread.select(
            *join_keys, F.round("corrected_price").cast("bigint").alias("corrected")
        )
    )
    (min_misread_price,) = corrections.agg(F.min("price")).first()
    is_candidate = col("price") >= lit(min_misread_price)
    candidates = snapshots.filter(is_candidate).join(corrections, join_keys, "left")
    corrected = materialize(
        candidates.withColumn("price", coalesce("corrected", "price")).drop("corrected")
    )
    return snapshots.filter(~is_candidate.eqNullSafe(True)).unionByName(corrected)


def _differs_from_original(column_name: str) -> Column:
    return col("given").isNotNull() & ~col(column_name).eqNullSafe(
        col("given")[column_name]
    )


def _stage_counts(repaired: DataFrame) -> DataFrame:
    is_existing = col("given").isNotNull()
    conditions = {
        stage: (_differs_from_original(name), lit(False))
        for stage, name in _REPAIRED_COLUMN_BY_STAGE.items()
    }
    conditions["backfill_snapshots"] = (
        is_existing & col("lowest").isNotNull(),
        ~is_existing,
    )
    stage_aggs = (
        struct(lit(stage_no), lit(stage), count_if(is_changed), count_if(is_added))
        for stage_no, (stage, (is_changed, is_added)) in enumerate(
            conditions.items(), start=1
        )
    )
    return (
        repaired.agg(array(*stage_aggs).alias("stages"))
        .select(inline("stages"))
        .toDF(*HISTORY_REPAIRS.columns)
    )
