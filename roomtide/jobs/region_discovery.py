"""Discover hotels by region through the listing API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from roomtide.jobs.catalogue import (
    add_listed_hotels,
    import_regions,
    parse_listing_payloads,
)
from roomtide.plans.discovery import API_REQUESTS, plan_api_requests
from roomtide.schemas import API_PAYLOADS, Table
from roomtide.session import materialize
from roomtide.sources.store import TableStore

OPEN_API_REQUESTS = Table(
    "open_api_requests",
    API_REQUESTS.columns | {"attempts": "bigint", "state": "string"},
)


def run_region_discovery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    country: str = "Spain"
) -> DataFrame:
    """Import region ids, plan their listing requests, add the hotels in the responses, and record open requests.

    Returns each planned request with its `attempts`, `hotels_added` and `state`. The state is "pending" if there is no
    response, "answered" if any response has a result array, and "failed" otherwise. Pending and failed requests are
    written to `open_api_requests`.
    """
    store = TableStore(spark, data_dir, store_dir)
    import_regions(spark, data_dir, store.root)
    planned = plan_api_requests(spark, data_dir, store.root, imported_regions=True)
    responses = materialize(parse_listing_payloads(store.read(API_PAYLOADS)))
    added_counts = (
        add_listed_hotels(store, responses, country).groupBy("payload_id").count()
    )

    request_keys = ["region_id", "page_number"]
    payloads = responses.select(
        *request_keys, "payload_id", col("hotels").isNotNull().alias("is_usable")
    ).distinct()
    # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the large request plan.
    outcomes = materialize(
        payloads.join(added_counts, "payload_id", "left")
        .groupBy(*request_keys)
        .agg(
            count("*").alias("attempts"),
            when(bool_or("is_usable"), "answered").otherwise("failed").alias("state"),
            F.sum("count").alias("hotels_added"),
        )
    )
    report = planned.join(outcomes, request_keys, "left").fillna(
        {"attempts": 0, "state": "pending", "hotels_added": 0}
    )
    store.replace(
        OPEN_API_REQUESTS,
        report.filter(col("state") != "answered").select(*OPEN_API_REQUESTS.columns),
    )
    return report
