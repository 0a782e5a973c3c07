"""Backfill nights that the collector missed with values sampled around each room's recent mean."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from roomtide import defaults
from roomtide.functions.numbers import clamp_room_count, deterministic_uniform
from roomtide.operators.keyed import latest_per_key
from roomtide.operators.merge import update_by_key
from roomtide.operators.readings import (
    BACKFILLED,
    undo_backfills,
    has_room_id,
    recent_room_stats,
)
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    INSERT_ORDER,
    ROOM_KEYS,
    ROOM_MASTER,
    Table,
)
from roomtide.session import materialize
from roomtide.sources.ids import with_job_ids
from roomtide.sources.store import TableStore

_KEY = [*ROOM_KEYS, "checkin", "checkout"]
_FIELDS = [*_KEY, "room_type", "price", "available_rooms"]

INCOMPLETE_FILLS = Table("incomplete_fills", DAILY_SNAPSHOTS.pick(*_FIELDS))


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = defaults.OUTAGE_START,
    first_night: date = defaults.OUTAGE_FIRST_NIGHT,
    last_night: date = defaults.OUTAGE_LAST_NIGHT,
    seed: int = 0,
    keep_observed: bool = False,
) -> DataFrame:
    """Upsert a sampled count for every room and night of an outage into the daily snapshots, and return those rows.

    Samples lie between `lowest` and `highest`: the room's mean over the month up to `as_of`, plus or minus half its
    range. If the night already exists, its latest row is updated and the original count is saved in `observed_rooms`;
    with `keep_observed`, observed counts are not overwritten. Only the outage nights are rewritten. Rows with a null
    field are still written, and are also listed in `incomplete_fills`.
    """
    outage_filter = nights_between(first_night, last_night)
    store = TableStore(spark, data_dir, store_dir)
    snapshots = store.read(DAILY_SNAPSHOTS)
    planned = plan_backfill(
        snapshots, store.read(ROOM_MASTER), as_of, first_night, last_night, seed
    )
    fills = materialize(
        planned.filter(col("observed_rooms").isNull()) if keep_observed else planned
    )
    store.replace(
        DAILY_SNAPSHOTS,
        upsert_fills(store, snapshots.filter(outage_filter), fills),
        where=outage_filter,
    )
    store.replace(
        INCOMPLETE_FILLS,
        fills.select(*_FIELDS).filter(
            " OR ".join(f"{name} IS NULL" for name in _FIELDS)
        ),
    )
    outcome = when(col("updated"), "updated").otherwise("inserted")
    return fills.select(*_FIELDS, "lowest", "highest", outcome.alias("outcome"))


def nights_between(first_night: date, last_night: date) -> str:
    """Return a SQL predicate for an inclusive range of check-in dates."""
    if last_night < first_night:
        raise ValueError(
            f"the last night {last_night} is before the first night {first_night}"
        )
    return f"checkin BETWEEN DATE '{first_night}' AND DATE '{last_night}'"


def plan_backfill(
    snapshots: DataFrame,
    room_master: DataFrame,
    as_of: datetime,
    first_night: date,
    last_night: date,
    seed: int,
) -> DataFrame:
    """Sample a count per room and night. Existing keys are flagged `updated`, with their latest `id` and values."""
    samples = sample_room_counts(
        recent_room_stats(snapshots, room_master, as_of), first_night, last_night, seed
    )
    return update_by_key(
        samples,
        _get_latest_observations(
            snapshots.filter(nights_between(first_night, last_night))
        ),
        _KEY,
    )


def upsert_fills(
    store: TableStore, existing: DataFrame, fills: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the existing rows with the planned fills upserted. Updates match on room, stay and id."""
    tagged = fills.withColumn("origin", lit(BACKFILLED))
    metadata_cols = ["origin", *extra_cols]
    updates = tagged.filter("updated").select(
        *_KEY, "id", "available_rooms", "observed_rooms", *metadata_cols
    )
    # Set `created_at` to the start of the check-in day so that late-arriving real observations take precedence.
    inserts = tagged.filter(~col("updated")).select(
        *_FIELDS, *metadata_cols, col("checkin").alias("created_at")
    )
    updated = update_by_key(existing, updates, [*_KEY, "id"]).drop("updated")
    return updated.unionByName(
        with_job_ids(store, DAILY_SNAPSHOTS, inserts, _KEY), allowMissingColumns=True
    )


def sample_room_counts(
    room_stats: DataFrame, first_night: date, last_night: date, seed: int = 0
) -> DataFrame:
    """Return one row per room and night, sampled uniformly from the room's mean plus or minus its variation."""
    mean = col("avg_available")
    variation = col("variation")
    noise = (
        2 * deterministic_uniform(*ROOM_KEYS, "checkin", seed=seed) - 1
    ) * variation
    return room_stats.withColumn(
        "checkin", explode(sequence(lit(first_night), lit(last_night)))
    ).select(
        *ROOM_KEYS,
        "checkin",
        (col("checkin") + 1).alias("checkout"),
        "room_type",
        "price",
        clamp_room_count(mean + noise, "max_available").alias("available_rooms"),
        clamp_room_count(mean - variation, "max_available").alias("lowest"),
        clamp_room_count(mean + variation, "max_available").alias("highest"),
    )


def _get_latest_observations(snapshots: DataFrame) -> DataFrame:
    observed = undo_backfills(snapshots).filter(has_room_id())
    rows = observed.select(
        *_KEY,
        *INSERT_ORDER,
        "room_type",
        "price",
        col("available_rooms").alias("observed_rooms"),
    )
    return latest_per_key(rows, _KEY, INSERT_ORDER).drop("created_at")
