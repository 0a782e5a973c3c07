"""Crawl quality reports: page states, totals per run, suspect sell-outs, and data recoverable from truncated pages."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count_distinct,
    inline_outer,
    lit,
    max_by,
    size,
    struct,
    timestamp_diff,
    when,
)

from roomtide.functions import layout, markup
from roomtide.functions.binding import materialize_columns, materialize_fields
from roomtide.functions.numbers import review_count
from roomtide.operators import pages
from roomtide.operators.keyed import join_aggregate
from roomtide.operators.selection import since_date_condition
from roomtide.operators.sightings import latest_daily_pages
from roomtide.schemas import FETCH_ORDER, HOTEL_PAGES
from roomtide.session import materialize
from roomtide.sources.store import TableStore

CROSS_CHECK_HOURS = 24


def classify_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each page's `state`, and the required `min_nights` if the state is "min_stay".

    States in order of precedence: failed (fetch error), broken (truncated), rooms, not_bookable (hotel
    closed), min_stay, other_alert and empty.
    """
    parsed_pages = pages.with_state(
        TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES)
    )
    return parsed_pages.select(
        "page_id", "hotel_id", "crawl", "state", "min_nights"
    ).distinct()


def crawl_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count pages by state, and header rows missing an id, name or price, per run and crawl.

    More failures suggest blocking, and more missing values a layout change. Only `deliveries` includes duplicates.
    """
    parsed_pages = pages.with_state(
        TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES),
        "room_id",
        "room_type",
        "price",
    )
    state_by_metric = {
        "failed": "failed",
        "broken": "broken",
        "with_rooms": "rooms",
        "min_stay": "min_stay",
    }

    def count_missing(field: str) -> Column:
        return array_size(F.filter("rooms", lambda room: room[field].isNull()))

    metrics = {
        name: (col("state") == state).cast("int")
        for name, state in state_by_metric.items()
    } | {
        "header_rows": array_size("rooms"),
        "without_id": count_missing("room_id"),
        "without_name": count_missing("room_type"),
        "without_price": count_missing("price"),
    }
    return (
        parsed_pages.withColumns(
            {name: coalesce(count, lit(0)) for name, count in metrics.items()}
        )
        .groupBy("run_date", "crawl", "hotel_id", "page_id", *metrics)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("run_date", "crawl")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("page_count"),
            count_distinct("hotel_id").alias("hotel_count"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )


def audit_sellouts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Cross-check each daily page recorded as sold out, since a false sell-out inflates every occupancy metric.

    The `witness_*` columns describe the page from any crawl that shows availability for the same night and was fetched
    closest in time, within a day. `verdict` is "closed" if the hotel is not bookable, "blank" if the page has no title,
    "disputed" if such a conflicting page exists, and "plausible" otherwise. Nights before `since` are excluded.
    """
    raw_pages = (
        TableStore(spark, data_dir, store_dir)
        .read(HOTEL_PAGES)
        .filter(since_date_condition("checkin", since))
    )
    # Most other crawls request nights that no daily page covers, so filter those out before parsing.
    max_checkin = (
        pages.filter_by_crawl(raw_pages, "daily").agg(F.max("checkin")).scalar()
    )
    relevant_pages = raw_pages.filter(col("checkin") <= max_checkin)
    parsed_pages = materialize(
        pages.with_state(
            relevant_pages, "available", title=layout.HOTEL_FIELDS["title"]
        )
    )
    sellouts = latest_daily_pages(
        pages.filter_by_crawl(parsed_pages, "daily"), "title"
    ).filter(col("state") != "rooms")

    available = aggregate(
        "rooms.available", lit(0).cast("bigint"), lambda acc, count: acc + count
    ).alias("free")
    candidates = parsed_pages.filter(available > 0).select(
        "hotel_id", "checkin", struct(*FETCH_ORDER, available).alias("other")
    )
    gap_micros = F.abs(timestamp_diff("MICROSECOND", "fetched_at", "other.fetched_at"))
    # Each night has one audited page per length of stay, so the join fan-out is small.
    nearest_conflicts = (
        join_aggregate(candidates, sellouts, ["hotel_id", "checkin"])
        .filter(gap_micros <= CROSS_CHECK_HOURS * 3600 * 10**6)
        .groupBy("page_id")
        .agg(max_by("other", struct(-gap_micros, "other.page_id")).alias("witness"))
    )
    verdict = (
        when(col("state") == "not_bookable", "closed")
        .when(col("title").isNull(), "blank")
        .when(col("witness").isNotNull(), "disputed")
        .otherwise("plausible")
    )
    return sellouts.join(nearest_conflicts, "page_id", "left").select(
        "page_id",
        "hotel_id",
        "checkin",
        verdict.alias("verdict"),
        col("witness.page_id").alias("witness_page_id"),
        col("witness.free").alias("witness_available"),
    )


def salvage_broken_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recover hotel fields and rooms from the pages that other jobs skip as incomplete.

    Returns one row per page and room, or a single row with null room columns. A value is kept only if truncation
    cannot have changed it: a partial price, star rating or room selector is null. `images` lists the photos before the
    truncation point, and `all_rooms_read` indicates whether the room table ended before it.
    """
    raw_pages = TableStore(spark, data_dir, store_dir).read(HOTEL_PAGES)
    incomplete_pages = raw_pages.filter(col("html").isNotNull() & ~pages.is_complete())
    page, table = col("readable"), col("table")
    page_cols = ["page_id", "hotel_id", "crawl", "checkin", "checkout"]
    hotel_fields = layout.HOTEL_FIELDS | {
        "star": _read_if_tag_closed(layout.STARS, layout.HOTEL_FIELDS["star"]),
        "review_count": layout.TextField(
            _read_if_tag_closed(layout.SCORECARD, layout.review_line), review_count
        ),
    }
    room_fields = {
        name: layout.ROW_FIELDS[name] for name in ("room_id", "room_type", "price")
    }
    rooms = layout.rooms(
        table, room_fields | {"available": _room_count_if_complete}, headers_only=True
    )
    has_hotel_field = coalesce(
        *(col(name).cast("string") for name in hotel_fields if name != "images")
    ).isNotNull()
    return (
        pages.with_markup(incomplete_pages, usable=lit(True))
        .select(
            *page_cols,
            materialize_columns(readable=markup.strip_trailing_text("markup")),
        )
        .select(
            *page_cols,
            materialize_fields(
                layout.extract_fields(page, hotel_fields | {"table": layout.room_table})
            ),
        )
        .select(
            *page_cols,
            *hotel_fields,
            materialize_columns(all_rooms_read=table.contains("</tbody>"), rooms=rooms),
        )
        .filter(has_hotel_field | (size("images") + size("rooms") > 0))
        .distinct()
        .select("*", inline_outer("rooms"))
        .drop("rooms")
    )


def _read_if_tag_closed(
    container: str, extractor: layout.FieldExtractor
) -> layout.FieldExtractor:
    return lambda page: when(
        markup.is_closed(markup.element(page, container)), extractor(page)
    )


def _room_count_if_complete(row: Column) -> Column:
    is_complete = row.contains("</tr>") | markup.element(
        row, layout.ROOM_COUNT
    ).contains("</select>")
    return when(is_complete, layout.rooms_on_offer(row))
