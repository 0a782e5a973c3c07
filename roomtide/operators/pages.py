"""Parse crawled pages into typed columns.

Each parsing step is a narrow transformation that drops the HTML, so only extracted values are shuffled.
Duplicate page deliveries are kept: most callers use aggregations that duplicates do not affect, and the rest
call `deduplicate_pages` on the smaller parsed result.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    last,
    lit,
    posexplode,
    struct,
    when,
)

from roomtide.functions import layout, markup
from roomtide.functions.binding import materialize_columns, materialize_fields
from roomtide.functions.urls import link_key, strip_query

# Crawls that retry with a longer stay when a hotel has a minimum stay.
RETRYING_CRAWLS = ("daily", "master", "week", "weekly", "far")
INCOMPLETE_STATES = ("failed", "broken")


def is_complete() -> Column:
    """Check that the fetch succeeded and the HTML is not truncated."""
    return (col("status") == "ok") & coalesce(
        col("html").contains("</html>"), lit(False)
    )


def filter_by_crawl(
    pages_df: DataFrame, *crawls: str, since: date | None = None
) -> DataFrame:
    """Filter pages to the given crawls and, optionally, to runs that started on or after `since`."""
    filtered_df = pages_df.filter(col("crawl").isin(*crawls))
    return filtered_df.filter(col("run_date") >= since) if since else filtered_df


def deduplicate_pages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by `page_id`. The result is partitioned by page, so per-page windows need no further shuffle."""
    return parsed_df.dropDuplicates(["page_id"])


def with_markup(pages_df: DataFrame, usable: Column | None = None) -> DataFrame:
    """Replace `html` with cleaned `markup`, which is null unless `usable` is true (default: the page is complete)."""
    cleaned_html = when(is_complete() if usable is None else usable, _clean_html())
    return pages_df.select("*", materialize_columns(markup=cleaned_html)).drop("html")


def extract(
    pages_df: DataFrame, **fields: layout.TextField | layout.FieldExtractor
) -> DataFrame:
    """Return complete pages with one column per field extracted from the markup."""
    field_values = materialize_fields(_parse_page_fields(**fields))
    return (
        with_markup(pages_df.filter(is_complete()), lit(True))
        .select("*", field_values)
        .drop("markup")
    )


def parse_hotel_fields(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Extract the named `layout.HOTEL_FIELDS` (default: all) from complete pages."""
    return extract(
        pages_df,
        **{name: layout.HOTEL_FIELDS[name] for name in fields or layout.HOTEL_FIELDS}
    )


def extract_search_links(search_pages_df: DataFrame) -> DataFrame:
    """Return one row per result on complete search pages: position (`place`), query-stripped `link` and `link_key`."""
    results_df = extract(search_pages_df, hrefs=layout.result_links)
    return (
        results_df.select(
            "fetched_at", "page_id", posexplode("hrefs").alias("place", "href")
        )
        .select("fetched_at", "page_id", "place", strip_query("href").alias("link"))
        .filter(col("link") != "")
        .withColumn("link_key", link_key("link"))
    )


def with_rooms(
    pages_df: DataFrame, *fields: str, headers_only: bool = True
) -> DataFrame:
    """Return complete pages with a `rooms` array of structs holding `row_idx` and the named `layout.ROW_FIELDS`."""
    room_tables_df = extract(pages_df, room_table=layout.room_table)
    return room_tables_df.select(
        "*", materialize_columns(rooms=_parse_rooms(fields, headers_only))
    ).drop("room_table")


def extract_room_observations(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per named room on a complete page, with the page columns, `row_idx`, `room_type` and `fields`."""
    parsed_df = with_rooms(pages_df, "room_type", *fields)
    return explode_rooms(parsed_df).filter(col("room_type").isNotNull())


def explode_rooms(parsed_df: DataFrame) -> DataFrame:
    """Explode `rooms` into one row per element."""
    return parsed_df.select(
        *(name for name in parsed_df.columns if name != "rooms"), inline("rooms")
    )


def with_state(
    pages_df: DataFrame,
    *room_fields: str,
    **page_fields: layout.TextField | layout.FieldExtractor
) -> DataFrame:
    """Add `state` and `min_nights` to every page, plus `rooms` from its header rows if `room_fields` are given.

    The state is the first match among failed, broken, rooms, not_bookable, min_stay, other_alert and empty.
    Any `page_fields` are extracted in the same pass.
    """
    fields = _parse_page_fields(room_table=layout.room_table, **page_fields)
    room_tables_df = with_markup(pages_df).select("*", materialize_fields(fields))
    parsed_df = room_tables_df.select("*", materialize_fields(_classify_page_state()))
    if room_fields:
        parsed_df = parsed_df.select(
            "*", materialize_columns(rooms=_parse_rooms(room_fields, True))
        )
    return parsed_df.drop("markup", "room_table")


def with_offer_rows(pages_df: DataFrame) -> DataFrame:
    """Return complete pages with the row fields that `offers` requires."""
    fields = (
        "is_header",
        "rowspan",
        "room_id",
        "room_type",
        "max_people",
        "exact_price",
        "available",
    )
    return with_rooms(pages_df, *fields, headers_only=False)


def offers(parsed_df: DataFrame) -> DataFrame:
    """Return the rows within a header's rowspan, forward-filling its room id and name. Pages must be deduplicated."""
    page_window = (
        Window.partitionBy("page_id")
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct(
        "room_id",
        "room_type",
        (col("row_idx").cast("bigint") + col("rowspan")).alias("end"),
    )
    header = last(when(col("is_header"), span), ignorenulls=True).over(page_window)
    return (
        explode_rooms(parsed_df)
        .withColumn("header", header)
        .filter(col("row_idx") < col("header.end"))
        .withColumns(
            {"room_id": col("header.room_id"), "room_type": col("header.room_type")}
        )
        .withColumnRenamed("exact_price", "price")
        .drop("header", "is_header", "rowspan")
    )


# These expressions take thousands of JVM calls to build. They reference columns only by name, so are safe to cache.


@cache
def _clean_html() -> Column:
    return markup.clean("html")


@cache
def _parse_page_fields(**fields: layout.TextField | layout.FieldExtractor) -> Column:
    return layout.extract_fields(col("markup"), fields)


@cache
def _classify_page_state() -> Column:
    page_markup = col("markup")
    room_table = col("room_table")
    return (
        when(col("status") != "ok", layout.page_state("failed"))
        .when(page_markup.isNull(), layout.page_state("broken"))
        .when(layout.has_body_rows(room_table), layout.page_state("rooms"))
        .otherwise(layout.notice(page_markup, room_table))
    )


@cache
def _parse_rooms(fields: tuple[str, ...], headers_only: bool) -> Column:
    return layout.rooms(
        col("room_table"),
        {name: layout.ROW_FIELDS[name] for name in fields},
        headers_only,
    )
