"""Run the main daily jobs in order against one store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from roomtide import defaults
from roomtide.jobs.catalogue import collect_links
from roomtide.jobs.hotels import update_hotel_details
from roomtide.jobs.rooms import refresh_room_master
from roomtide.jobs.snapshots import take_daily_snapshot, take_month_snapshot
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    HOTEL_LINKS,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    Table,
)
from roomtide.sources.store import TableStore


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: a job and its single output table."""

    name: str
    job: Callable[..., DataFrame]
    table: Table


STAGES = (
    Stage("collect_links", collect_links, HOTEL_LINKS),
    Stage("update_hotel_details", update_hotel_details, HOTELS),
    Stage("refresh_room_master", refresh_room_master, ROOM_MASTER),
    Stage("take_daily_snapshot", take_daily_snapshot, DAILY_SNAPSHOTS),
    Stage("take_month_snapshot", take_month_snapshot, MONTH_SNAPSHOTS),
)


def run_crawl_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date | None = None,
    since: date | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run all stages, or only the named `stage`, and return each table's row count before and after its stage.

    Each stage commits its output and the day's run id atomically, so a rerun after a failure at any point skips
    exactly the completed stages and reports the same counts. A stage run by name uses the current tables, whether
    or not its upstream stages have run. `since` excludes pages from earlier days in every stage. `run_date` is
    required with `store_dir`; otherwise every day would be treated as a restart of the same run.
    """
    if store_dir and run_date is None:
        raise ValueError("a cycle over a store needs its run_date")
    selected_stages = [
        (stage_no, step)
        for stage_no, step in enumerate(STAGES, start=1)
        if stage in (None, step.name)
    ]
    if not selected_stages:
        raise ValueError(
            f"stage must be one of {', '.join(step.name for step in STAGES)}, not {stage!r}"
        )
    run_id = f"crawl_cycle/{run_date or defaults.RUN_DATE}"
    store_before = TableStore(spark, data_dir, store_dir, run_id)
    for _, step in selected_stages:
        if store_before.version_written(step.table) is None:
            step.job(spark, data_dir, store_before.root, since=since, run_id=run_id)

    store_after = TableStore(spark, data_dir, store_before.root, run_id)
    return reduce(
        DataFrame.union,
        (
            _stage_row_counts(store_after, stage_no, step)
            for stage_no, step in selected_stages
        ),
    )


def _stage_row_counts(store: TableStore, stage_no: int, stage: Stage) -> DataFrame:
    written_version = store.version_written(stage.table)
    before = store.read(stage.table, written_version - 1).select(
        lit(False).alias("is_after")
    )
    after = store.read(stage.table, written_version).select(lit(True).alias("is_after"))
    return before.union(after).agg(
        lit(stage_no).alias("stage_no"),
        lit(stage.name).alias("stage"),
        lit(stage.table.name).alias("table_name"),
        count_if(~col("is_after")).alias("rows_before"),
        count_if("is_after").alias("rows_after"),
    )
