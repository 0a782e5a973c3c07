"""Plan retries: longer stays for minimum-stay pages, and refetches for scheduled nights without a page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    explode,
    get,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from roomtide.functions import layout
from roomtide.functions.dates import scheduled_nights
from roomtide.functions.urls import probe_url
from roomtide.operators import pages
from roomtide.operators.keyed import first_per_key, latest_per_key
from roomtide.schemas import (
    CHAIN_KEYS,
    FETCH_ORDER,
    HOTEL_PAGES,
    HOTELS,
    PROBE_KEYS,
    Table,
)
from roomtide.sources.store import TableStore

RETRY_REQUESTS = Table(
    "retry_requests", HOTEL_PAGES.pick(*PROBE_KEYS, "page_id") | {"url": "string"}
)
REFETCH_REQUESTS = Table(
    "refetch_requests",
    HOTEL_PAGES.pick(*PROBE_KEYS) | {"attempts": "bigint", "url": "string"},
)

CHAINED_CRAWLS = ("month", "master", "week", "weekly", "far")


def plan_min_stay_retries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a request for each stay required by a minimum-stay page, with the first `page_id` that required it.

    Stays already requested in the run are skipped regardless of their result, so retries cannot loop.
    """
    store = TableStore(spark, data_dir, store_dir)
    raw_pages = pages.filter_by_crawl(store.read(HOTEL_PAGES), *pages.RETRYING_CRAWLS)
    return store.replace(
        RETRY_REQUESTS,
        build_min_stay_retries(pages.with_state(raw_pages), asked=raw_pages),
    )


def build_min_stay_retries(parsed_pages: DataFrame, asked: DataFrame) -> DataFrame:
    """Return the required minimum-stay probes that have no page in `asked`, each with its first `page_id` and `url`."""
    required = (
        parsed_pages.filter(col("state") == "min_stay")
        .withColumn("checkout", col("checkin") + col("min_nights"))
        .select(*PROBE_KEYS, "page_id", "link")
    )
    pending = first_per_key(required, PROBE_KEYS, ["page_id"]).join(
        asked.select(*PROBE_KEYS).distinct(), PROBE_KEYS, "left_anti"
    )
    return pending.select(
        *PROBE_KEYS,
        "page_id",
        probe_url("link", col("checkin"), col("checkout")).alias("url"),
    )


def missing_probes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the scheduled nights without a complete page, for each hotel that a crawl visited.

    `attempts` counts the pages fetched for the night, and `last_status` is the status of the latest one.
    """
    raw_pages = pages.filter_by_crawl(
        TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES), *CHAINED_CRAWLS
    )
    fetch_summary = struct(
        bool_or(pages.is_complete()).alias("is_captured"),
        count_distinct("page_id").alias("attempts"),
        max_by("status", struct(*FETCH_ORDER)).alias("last_status"),
    )
    schedule = scheduled_nights(col("run_date"), CHAINED_CRAWLS)[col("crawl")]
    # Only scheduled nights are collected, so each chain's map has at most 30 entries.
    map_entry = when(
        array_contains(schedule, col("checkin")), struct("checkin", "result")
    )
    return (
        raw_pages.groupBy(*CHAIN_KEYS, "checkin")
        .agg(fetch_summary.alias("result"))
        .groupBy(*CHAIN_KEYS)
        .agg(map_from_entries(collect_list(map_entry)).alias("results"))
        .withColumn("checkin", explode(schedule))
        .withColumn("result", try_element_at("results", "checkin"))
        .filter("result.is_captured IS NOT TRUE")
        .select(
            *CHAIN_KEYS,
            "checkin",
            coalesce("result.attempts", lit(0)).alias("attempts"),
            "result.last_status",
        )
    )


def plan_refetches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_attempts: int = 3,
) -> DataFrame:
    """Write a one-night request for each of the `missing_probes` with fewer than `max_attempts` attempts.

    The URL is built from the hotel's current link, so hotels that have since been deleted are skipped.
    """
    store = TableStore(spark, data_dir, store_dir)
    links = store.read(HOTELS).select("hotel_id", "link").dropna()
    requests = (
        missing_probes(spark, data_dir, store_dir)
        .filter(col("attempts") < max_attempts)
        .join(links, "hotel_id")
        .withColumn("checkout", col("checkin") + 1)
        .select(
            *PROBE_KEYS,
            "attempts",
            probe_url("link", col("checkin"), col("checkout")).alias("url"),
        )
    )
    return store.replace(REFETCH_REQUESTS, requests)


def follow_retry_chains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Follow each one-night probe through its increasingly long minimum-stay retries to the final result.

    Only the latest page of each probe is used. `final_state` is "min_stay" if the chain ends unresolved.
    """
    raw_pages = pages.filter_by_crawl(
        TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES), *pages.RETRYING_CRAWLS
    )
    # No page can require a stay outside these bounds, which also limit the size of the per-night array below.
    stays = raw_pages.withColumn("nights", datediff("checkout", "checkin"))
    parsed_pages = pages.with_state(
        stays.filter(col("nights").between(1, layout.MAX_MINIMUM_STAY))
    )
    stay_keys = [*CHAIN_KEYS, "checkin", "nights"]
    probes = latest_per_key(
        parsed_pages.select(*stay_keys, *FETCH_ORDER, "state", "min_nights"),
        stay_keys,
        FETCH_ORDER,
    )
    sorted_stays = sort_array(
        collect_list(struct("nights", "page_id", "state", "min_nights"))
    )
    shortest_stay = get("stays", 0)

    def advance_chain(acc: Column, stay: Column) -> Column:
        is_next_hop = (stay["nights"] == acc["stay"]["min_nights"]) & (
            stay["nights"] > acc["stay"]["nights"]
        )
        return when(
            is_next_hop, struct((acc["hops"] + 1).alias("hops"), stay.alias("stay"))
        ).otherwise(acc)

    return (
        probes.groupBy(*CHAIN_KEYS, "checkin")
        .agg(sorted_stays.alias("stays"))
        .filter(shortest_stay["nights"] == 1)
        .withColumn(
            "end",
            aggregate(
                "stays",
                struct(lit(0).alias("hops"), shortest_stay.alias("stay")),
                advance_chain,
            ),
        )
        .select(
            *CHAIN_KEYS,
            "checkin",
            "end.hops",
            *(
                col(f"end.stay.{name}").alias(f"final_{name}")
                for name in ("page_id", "nights", "state")
            ),
        )
    )
