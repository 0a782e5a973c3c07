"""Streaming crawler monitoring: fetch volume and failure rates, retry matching, and per-hotel crawl sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    window,
)

from roomtide.functions.dates import seconds_between, add_seconds, time_bucket
from roomtide.operators import pages
from roomtide.schemas import CHAIN_KEYS, FETCH_ORDER, HOTEL_PAGES, PROBE_KEYS, Table
from roomtide.sources.store import TableStore
from roomtide.streaming.runner import arrivals, with_page_deduplication, run_stream

THROTTLED_STATUSES = ("http_429", "http_403")
RETRY_SECONDS = 3600
SESSION_GAP_SECONDS = 600

_WINDOW_KEY = ["window_start", "crawl"]
_SESSION_KEY = ["hotel_id", "crawl"]

FETCH_WINDOWS = Table(
    "fetch_windows",
    {
        "window_start": "timestamp_ntz",
        "crawl": "string",
        "page_count": "bigint",
        "failed": "bigint",
        "throttled": "bigint",
        "failure_rate": "double",
    },
    provenance={"day": "date"},
    generated={"day": "date(window_start)"},
    upsert_key=tuple(_WINDOW_KEY),
    partition_by=("day",),
)
FETCH_LOG = Table(
    "fetch_log",
    HOTEL_PAGES.pick(*PROBE_KEYS, *FETCH_ORDER) | {"min_nights": "int"},
    partition_by=("run_date",),
)
RETRY_MATCHES = Table(
    "retry_matches",
    {
        "page_id": "bigint",
        "hotel_id": "bigint",
        "min_nights": "int",
        "retry_page_id": "bigint",
        "wait_seconds": "bigint",
    },
    provenance={"run_date": "date"},
    upsert_key=("page_id",),
    partition_by=("run_date",),
)
CRAWL_SESSIONS = Table(
    "crawl_sessions",
    {
        "hotel_id": "bigint",
        "crawl": "string",
        "first_fetch": "timestamp_ntz",
        "last_fetch": "timestamp_ntz",
        "page_count": "bigint",
        "checkins": "array<date>",
        "failed": "bigint",
    },
    provenance={"last_day": "date"},
    generated={"last_day": "date(last_fetch)"},
    upsert_key=(*_SESSION_KEY, "first_fetch"),
    partition_by=("last_day",),
)


def stream_fetch_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return `fetch_windows`: page, failure and throttling counts per crawl and sliding window.

    Windows are one hour long and slide every 15 minutes. The stream is stateless: pages are deduplicated against a
    table of processed pages, partitioned by run date.
    """
    store = TableStore(spark, data_dir, store_dir)
    fetches = arrivals(store, HOTEL_PAGES, files_per_batch).select(
        *FETCH_ORDER, "run_date", "crawl", "status"
    )
    store = run_stream(
        store,
        "fetch_windows",
        fetches,
        with_page_deduplication(FETCH_WINDOWS, _update_window_totals),
        follow,
    )
    return store.read(FETCH_WINDOWS).select(*FETCH_WINDOWS.columns)


def stream_retry_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return `retry_matches`, which pairs each minimum-stay page with its retry.

    A retry is the first fetch of the required stay within an hour. Unmatched pages have null retry columns until it
    arrives. A stream-stream join could not retract those rows, so both sides are persisted in the `fetch_log` table.
    """
    store = TableStore(spark, data_dir, store_dir)
    captured = pages.filter_by_crawl(
        arrivals(store, HOTEL_PAGES, files_per_batch), *pages.RETRYING_CRAWLS
    )
    fetches = pages.with_state(captured).select(*FETCH_LOG.columns)
    store = run_stream(
        store, "retry_matches", fetches, _recompute_retry_matches, follow
    )
    return store.read(RETRY_MATCHES).select(*RETRY_MATCHES.columns)


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `crawl_sessions`: fetches sessionized by hotel and crawl, split at gaps of more than ten minutes.

    Open sessions are included, and a late page can merge two sessions. The stream is stateless and deduplicates pages
    as in `stream_fetch_windows`. Returns the sessions, with `nights` holding the number of distinct check-in dates.
    """
    store = TableStore(spark, data_dir, store_dir)
    fetches = arrivals(store, HOTEL_PAGES, files_per_batch).select(
        *CHAIN_KEYS, *FETCH_ORDER, "checkin", "status"
    )
    store = run_stream(
        store,
        "crawl_sessions",
        fetches,
        with_page_deduplication(CRAWL_SESSIONS, _merge_sessions),
        follow,
    )
    sessions = (
        store.read(CRAWL_SESSIONS)
        .drop("last_day")
        .withColumnRenamed("checkins", "nights")
    )
    return sessions.withColumn("nights", size("nights").cast("bigint"))


def match_retries(fetches: DataFrame) -> DataFrame:
    """Match each fetch that has `min_nights` to the earliest other fetch of the required stay within `RETRY_SECONDS`.

    This is a sort-based, forward as-of join. It avoids generating fetch pairs for a stay that is polled all day, and
    partitions that stay's rows by hour.
    """
    fetches = fetches.withColumn("hour", time_bucket(col("fetched_at"), RETRY_SECONDS))
    partition_keys = [*PROBE_KEYS, "hour"]
    candidates = fetches.select(*partition_keys, struct(*FETCH_ORDER).alias("answer"))
    next_hour_first = (
        candidates.groupBy(*partition_keys)
        .agg(F.min("answer").alias("answer"))
        .withColumn("hour", col("hour") - 1)
    )
    min_stay_fetches = fetches.dropna(subset="min_nights").withColumn(
        "checkout", col("checkin") + col("min_nights")
    )
    timeline = (
        candidates.union(next_hour_first)
        .select("*", "answer.*")
        .unionByName(min_stay_fetches, allowMissingColumns=True)
    )

    descending_window = Window.partitionBy(*partition_keys).orderBy(desc("fetched_at"))
    later_rows_window = descending_window.orderBy(*map(desc, FETCH_ORDER)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate = when(col("answer").isNotNull(), struct("answer", "runner_up"))
    # Exclude self-matches: a page that requires the same stay it was fetched for would otherwise be its own retry.
    is_self_match = col("first.answer.page_id") == col("page_id")
    retry = when(is_self_match, col("first.runner_up")).otherwise(col("first.answer"))
    is_within_tolerance = retry["fetched_at"] <= add_seconds(
        col("fetched_at"), RETRY_SECONDS
    )
    return (
        timeline.withColumn("runner_up", F.min("answer").over(later_rows_window))
        .withColumn("first", F.min(candidate).over(descending_window))
        .dropna(subset="min_nights")
        .withColumn("retry_page_id", when(is_within_tolerance, retry["page_id"]))
        .withColumn(
            "wait_seconds",
            when(
                is_within_tolerance,
                seconds_between(col("fetched_at"), retry["fetched_at"]),
            ),
        )
        .drop("hour", "answer", "runner_up", "first")
    )


def _update_window_totals(fetches: DataFrame, tables: TableStore) -> None:
    counts = {
        "page_count": F.count("*"),
        "failed": _count_failures(),
        "throttled": count_if(col("status").isin(*THROTTLED_STATUSES)),
    }
    window_start = window("fetched_at", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    batch_counts = fetches.groupBy(window_start, "crawl").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    recent_windows = tables.read(FETCH_WINDOWS).filter(
        col("day") >= _day_before_earliest_fetch(fetches)
    )
    stored_counts = recent_windows.join(batch_counts, _WINDOW_KEY, "left_semi").select(
        *batch_counts.columns
    )
    totals = (
        batch_counts.union(stored_counts)
        .groupBy(*_WINDOW_KEY)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    tables.upsert(
        FETCH_WINDOWS,
        totals.withColumn("failure_rate", col("failed") / col("page_count")),
    )


def _recompute_retry_matches(fetches: DataFrame, tables: TableStore) -> None:
    """Recompute matches for each hour in the batch and for the previous hour, whose retries the batch may contain.

    This needs the fetches of those hours and the following one. Partitions before the batch's earliest run date are
    not read.
    """
    appended = tables.append(FETCH_LOG, fetches.distinct())
    checkin_keys = [*CHAIN_KEYS, "checkin"]
    hour = time_bucket(col("fetched_at"), RETRY_SECONDS)
    affected_hours = (
        appended.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(*checkin_keys, (hour + col("step")).alias("hour"))
        .agg((F.min("step") < 1).alias("is_due"))
    )
    recent_fetches = tables.read(FETCH_LOG).filter(
        col("run_date") >= appended.agg(F.min("run_date")).scalar()
    )
    affected_fetches = (
        recent_fetches.distinct()
        .withColumn("hour", hour)
        .join(affected_hours, [*checkin_keys, "hour"])
    )
    tables.upsert(
        RETRY_MATCHES,
        match_retries(affected_fetches).filter("is_due").select(*RETRY_MATCHES.types),
    )


def _merge_sessions(fetches: DataFrame, tables: TableStore) -> None:
    """Merge the batch's pages into overlapping or adjacent stored sessions. Older partitions are not read.

    Pages in the same ten-minute bucket always share a session. Pre-aggregating by bucket limits the window function
    below to 144 rows per day, however often a hotel is polled.
    """
    partial_sessions = fetches.groupBy(
        *_SESSION_KEY, time_bucket(col("fetched_at"), SESSION_GAP_SECONDS)
    ).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count("*").alias("page_count"),
        collect_set("checkin").alias("checkins"),
        _count_failures().alias("failed"),
    )
    first_fetch = col("first_fetch")
    last_fetch = col("last_fetch")
    since = add_seconds(F.min("fetched_at"), -SESSION_GAP_SECONDS)
    until = add_seconds(F.max("fetched_at"), SESSION_GAP_SECONDS)
    affected_ranges = fetches.groupBy(*_SESSION_KEY).agg(
        since.alias("since"), until.alias("until")
    )
    recent_sessions = tables.read(CRAWL_SESSIONS).filter(
        col("last_day") >= _day_before_earliest_fetch(fetches)
    )
    affected_sessions = recent_sessions.join(affected_ranges, _SESSION_KEY).filter(
        (last_fetch >= col("since")) & (first_fetch <= col("until"))
    )

    ordered_window = Window.partitionBy(*_SESSION_KEY).orderBy(first_fetch)
    previous_end = F.max(last_fetch).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        partial_sessions.select(*CRAWL_SESSIONS.columns)
        .union(affected_sessions.select(*CRAWL_SESSIONS.columns))
        .withColumn(
            "follows_a_gap",
            first_fetch > add_seconds(previous_end, SESSION_GAP_SECONDS),
        )
        .withColumn("session", count_if("follows_a_gap").over(ordered_window))
        .groupBy(*_SESSION_KEY, "session")
        .agg(
            F.min(first_fetch).alias("first_fetch"),
            F.max(last_fetch).alias("last_fetch"),
            F.sum("page_count").alias("page_count"),
            sort_array(array_distinct(flatten(collect_set("checkins")))).alias(
                "checkins"
            ),
            F.sum("failed").alias("failed"),
        )
    )
    tables.upsert(CRAWL_SESSIONS, merged.drop("session"), cleared=affected_sessions)


def _day_before_earliest_fetch(fetches: DataFrame) -> Column:
    return fetches.agg(F.min("fetched_at").cast("date") - 1).scalar()


def _count_failures() -> Column:
    return count_if(col("status") != "ok")
