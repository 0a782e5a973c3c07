"""Plan hotel discovery requests for search result pages and the listing API."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from roomtide import defaults
from roomtide.functions.urls import search_url
from roomtide.schemas import Table
from roomtide.sources.lists import (
    read_imported_region_ids,
    read_region_ids,
    read_search_filters,
)
from roomtide.sources.store import TableStore

SEARCH_REQUESTS = Table(
    "search_requests",
    {"search_filter": "string", "result_offset": "int", "url": "string"},
)
API_REQUESTS = Table(
    "api_requests",
    {"region_id": "bigint", "page_number": "int", "query_string": "string"},
)

# Pagination limits of the site and the API.
RESULTS_PER_PAGE = 25
RESULTS_PER_SEARCH = 1000
API_PAGES = 59

_REGIONS_PER_TASK = 2000

# Listing API query template, with placeholders for the checkout date, region id, page number and checkin date.
API_QUERY = (
    "checkout_date=%s&order_by=popularity&filter_by_currency=AED&include_adjacency=true&room_number=1"
    "&dest_id=%d&dest_type=region&adults_number=2&page_number=%d&checkin_date=%s&locale=en-gb&units=metric"
)


def plan_search_probes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    filters_file: str | None = None,
) -> DataFrame:
    """Write the URL of every result page for each search filter in `filters_file` (default: the stored list)."""
    store = TableStore(spark, data_dir, store_dir)
    offsets = sequence(lit(1), lit(RESULTS_PER_SEARCH), lit(RESULTS_PER_PAGE))
    requests = read_search_filters(store, filters_file).withColumn(
        "result_offset", explode(offsets)
    )
    url = search_url("search_filter", col("result_offset"))
    return store.replace(SEARCH_REQUESTS, requests.withColumn("url", url))


def plan_api_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    regions_file: str | None = None,
    imported_regions: bool = False,
    night: date = defaults.API_SEARCH_NIGHT,
) -> DataFrame:
    """Write the query string of every API page for each region id in `regions_file` (default: the stored list).

    If `imported_regions` is set, use the ids that `import_regions` last wrote to the store.
    """
    if imported_regions and regions_file:
        raise ValueError(
            "the regions come from a file or from the import, not from both"
        )
    store = TableStore(spark, data_dir, store_dir)
    regions = (
        read_imported_region_ids(store)
        if imported_regions
        else read_region_ids(store, regions_file)
    )
    page_numbers = sequence(lit(1), lit(API_PAGES))
    checkin = lit(str(night))
    checkout = lit(str(night + timedelta(days=1)))
    # Spark sizes tasks by input bytes, but the generated requests are over a thousand times larger than the ids.
    regions = regions.repartition(regions.count() // _REGIONS_PER_TASK + 1)
    requests = regions.withColumn("page_number", explode(page_numbers))
    query = format_string(API_QUERY, checkout, "region_id", "page_number", checkin)
    return store.replace(API_REQUESTS, requests.withColumn("query_string", query))
