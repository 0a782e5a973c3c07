"""Plan probes (requests for a hotel's page for one stay) for the nights in each crawl's schedule."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, when

from roomtide import defaults
from roomtide.functions.dates import SCHEDULES, scheduled_nights
from roomtide.functions.urls import fill_template, probe_template
from roomtide.operators.selection import run_mode_condition
from roomtide.schemas import HOTELS, Table
from roomtide.sources.store import TableStore

DETAIL_REQUESTS = Table(
    "detail_requests",
    {
        "run_mode": "string",
        "hotel_id": "bigint",
        "checkin": "date",
        "checkout": "date",
        "url": "string",
    },
)
ROOM_REQUESTS = Table(
    "room_requests",
    {
        "hotel_id": "bigint",
        "crawl": "string",
        "checkin": "date",
        "checkout": "date",
        "seq": "int",
        "url": "string",
    },
    partition_by=("crawl",),
)

ROOM_CRAWLS = ("master", "week", "weekly", "far", "offers")


def plan_detail_probes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    modes: tuple[str, ...] = ("all", "priority", "id", "no_images"),
    hotel_id: int | None = None,
) -> DataFrame:
    """Write one request per run mode and matching hotel with a link, for a night one month ahead.

    The "id" mode selects `hotel_id`. If none is given, it selects the lowest hotel id with a link as a test run.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = store.read(HOTELS).filter(col("link").isNotNull())
    target_id = (
        hotels.agg(F.min("hotel_id")).scalar() if hotel_id is None else lit(hotel_id)
    )
    mode_cols = (
        when(
            col("hotel_id") == target_id if mode == "id" else run_mode_condition(mode),
            mode,
        )
        for mode in modes
    )
    hotel_modes = hotels.select("hotel_id", "link", array(*mode_cols).alias("modes"))
    requests = build_one_night_probes(hotel_modes, run_date, ("details",)).withColumn(
        "run_mode", explode("modes")
    )
    return store.replace(
        DETAIL_REQUESTS,
        requests.dropna(subset="run_mode").select(*DETAIL_REQUESTS.columns),
    )


def plan_room_probes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    mode: str = "all",
) -> DataFrame:
    """Write all requests of the five room crawls for a run date, partitioned by crawl. No night is skipped.

    `mode` is "all", "priority" or a single hotel id.
    """
    store = TableStore(spark, data_dir, store_dir)
    hotels = store.read(HOTELS).filter(
        col("link").isNotNull() & run_mode_condition(mode)
    )
    return store.replace(
        ROOM_REQUESTS,
        build_one_night_probes(hotels, run_date, ROOM_CRAWLS).select(
            *ROOM_REQUESTS.columns
        ),
    )


def probe_calendar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the nights of every schedule, numbered by `seq`, using each hotel creation date as a run date."""
    hotels = TableStore(spark, data_dir, store_dir).read(HOTELS)
    run_dates = hotels.select(
        col("created_at").cast("date").alias("run_date")
    ).distinct()
    nights = explode_scheduled_nights(run_dates, col("run_date"), tuple(SCHEDULES))
    return nights.select(
        "run_date", col("crawl").alias("schedule"), "checkin", "checkout", "seq"
    )


def build_one_night_probes(
    hotels: DataFrame, run_date: date, crawls: tuple[str, ...]
) -> DataFrame:
    """Return one row per hotel, crawl and night (see `explode_scheduled_nights`), with the `url` to fetch."""
    templates = hotels.withColumn("template", probe_template("link"))
    url = fill_template(col("template"), col("checkin"), col("checkout"))
    return (
        explode_scheduled_nights(templates, lit(run_date), crawls)
        .withColumn("url", url)
        .drop("template")
    )


def explode_scheduled_nights(
    df: DataFrame, run_date: Column, crawls: tuple[str, ...]
) -> DataFrame:
    """Explode each row into one row per `crawl` and scheduled one-night stay, with a 1-based `seq` in date order."""
    return (
        df.select(
            "*", explode(scheduled_nights(run_date, crawls)).alias("crawl", "nights")
        )
        .select("*", posexplode("nights").alias("seq", "checkin"))
        .withColumns({"seq": col("seq") + 1, "checkout": col("checkin") + 1})
        .drop("nights")
    )
