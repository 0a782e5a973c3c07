"""Run the room master crawl, from request planning to upsert, for the hotels selected by a run mode."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from roomtide import defaults
from roomtide.jobs.rooms import upsert_room_master
from roomtide.operators import pages
from roomtide.operators.selection import filter_by_hotels, run_mode_condition
from roomtide.operators.sightings import SNAPSHOT_FIELDS
from roomtide.plans.probes import build_one_night_probes
from roomtide.plans.retries import RETRY_REQUESTS, build_min_stay_retries
from roomtide.schemas import HOTEL_PAGES, HOTELS, ROOM_MASTER, STAY_KEYS, Table
from roomtide.session import run_concurrently, materialize
from roomtide.sources.store import TableStore

MASTER_REQUESTS = Table(
    "master_requests",
    HOTEL_PAGES.pick(*STAY_KEYS) | {"url": "string", "is_captured": "boolean"},
)
MASTER_RETRIES = Table("master_retries", RETRY_REQUESTS.columns)

_OUTCOMES = ("inserted", "updated", "deactivated")


def run_master_crawl(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    mode: str | None = None,
) -> DataFrame:
    """Write `master_requests` and `master_retries` for a run date and merge its pages into the room master.

    `mode` selects the hotels for all three tables: "all", "priority", a hotel id, or "id" for the smallest hotel id.
    Hotels without a link are excluded. If no mode is given, "all" is persisted, and "priority" and "id" are dry runs
    on the same tables for comparison. Returns one row per `run_mode` and hotel with the number of nights captured,
    the next night to fetch, the retry count and the room counts by outcome.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = store.read(HOTELS).filter(col("link").isNotNull())
    master = store.read(ROOM_MASTER)

    def select_hotels(run_mode: str) -> DataFrame:
        return (
            hotels.orderBy("hotel_id").limit(1)
            if run_mode == "id"
            else hotels.filter(run_mode_condition(run_mode))
        )

    modes = [mode] if mode else ["all", "priority", "id"]
    captured = pages.filter_by_crawl(store.read(HOTEL_PAGES), "master").filter(
        col("run_date") == run_date
    )
    # Nearly every page belongs to a hotel with a link, so in "all" mode filtering is not worth the shuffle.
    selected_pages = (
        captured
        if modes[0] == "all"
        else filter_by_hotels(captured, select_hotels(modes[0]))
    )
    parsed = materialize(pages.with_state(selected_pages, *SNAPSHOT_FIELDS))

    def run_for_mode(run_mode: str) -> DataFrame:
        target_store = store if run_mode == modes[0] else TableStore(spark, data_dir)
        report = _run_master_crawl(
            target_store, select_hotels(run_mode), parsed, master, run_date
        )
        return report.select(
            lit(run_mode if run_mode.isidentifier() else "id").alias("run_mode"), "*"
        )

    return reduce(DataFrame.union, run_concurrently(spark, run_for_mode, modes))


def _run_master_crawl(
    store: TableStore,
    hotels: DataFrame,
    parsed: DataFrame,
    master: DataFrame,
    run_date: date,
) -> DataFrame:
    parsed = parsed.join(hotels, "hotel_id", "left_semi")
    join_keys = ["hotel_id", "checkin"]
    complete = parsed.filter(~col("state").isin(*pages.INCOMPLETE_STATES))
    captured = complete.groupBy(*join_keys).agg(lit(True).alias("is_captured"))
    planned = (
        build_one_night_probes(hotels, run_date, ("master",))
        .join(captured, join_keys, "left")
        .fillna(False, "is_captured")
    )
    requests = store.replace(MASTER_REQUESTS, planned.select(*MASTER_REQUESTS.columns))
    retries = store.replace(MASTER_RETRIES, build_min_stay_retries(parsed, parsed))
    rooms = store.replace(
        ROOM_MASTER,
        upsert_room_master(master, pages.explode_rooms(parsed), visited=parsed),
    )

    next_request = F.min(when(~col("is_captured"), struct("checkin", "url")))
    progress = requests.groupBy("hotel_id").agg(
        count_if("is_captured").alias("nights_captured"),
        next_request["checkin"].alias("next_checkin"),
        next_request["url"].alias("next_url"),
    )
    outcome_counts = rooms.groupBy("hotel_id").agg(
        *(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES)
    )
    return (
        progress.join(
            retries.groupBy("hotel_id").agg(count("*").alias("retries")),
            "hotel_id",
            "left",
        )
        .join(outcome_counts, "hotel_id", "left")
        .fillna(0, ["retries", *_OUTCOMES])
    )
