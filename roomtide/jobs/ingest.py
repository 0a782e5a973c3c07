"""Ingest captured pages from the landing directory into the page archive."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length, sha2

from roomtide.schemas import HOTEL_PAGES, Table
from roomtide.session import temporary_copy
from roomtide.sources.landing import parse_landed_lines
from roomtide.sources.store import TableStore
from roomtide.streaming.runner import read_file_stream, run_stream

QUARANTINED_LINES = Table(
    "quarantined_lines",
    {"source_file": "string", "line": "string", "problem": "string"},
)


def ingest_page_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    landing_dir: str,
) -> DataFrame:
    """Append each page in `landing_dir` to the archive once and unmodified, partitioned by run date and crawl.

    The archive is the store-managed part of `hotel_pages`, so ingested pages are visible to all jobs and streams.
    Malformed lines go to `quarantined_lines`. Each file is read only by the first run that discovers it, so files must
    land atomically. Returns the archive with each page's HTML replaced by its size and SHA-256 hash.
    """
    lines = parse_landed_lines(
        read_file_stream(
            spark, landing_dir, "text", "value string", recursiveFileLookup=True
        )
    )
    stream_name = (
        f"ingest-{hashlib.sha256(landing_dir.rstrip('/').encode()).hexdigest()[:16]}"
    )
    store = run_stream(
        TableStore(spark, data_dir, store_dir), stream_name, lines, _archive_batch
    )
    html = col("html").cast("binary")
    return store.read_written(HOTEL_PAGES).select(
        *(name for name in HOTEL_PAGES.columns if name not in ("link", "html")),
        octet_length(html).cast("bigint").alias("html_bytes"),
        sha2(html, 256).alias("html_sha256"),
    )


def _archive_batch(batch: DataFrame, store: TableStore) -> None:
    """Append a micro-batch's new pages to the archive and quarantine its malformed lines.

    Duplicates are detected from ids alone, so full pages are shuffled only for the partitioned write.
    """
    with temporary_copy(
        store.spark, batch.withColumn("line_no", monotonically_increasing_id())
    ) as lines:
        pages = lines.filter(col("problem").isNull())
        archived = store.read_written(HOTEL_PAGES).filter(
            col("run_date") >= pages.agg(F.min("run_date")).scalar()
        )
        new_ids = (
            pages.groupBy("page_id")
            .agg(F.min("line_no").alias("line_no"))
            .join(archived, "page_id", "left_anti")
        )
        with temporary_copy(
            store.spark, pages.select("line_no").join(new_ids, "line_no", "left_anti")
        ) as duplicates:
            store.append(
                HOTEL_PAGES,
                pages.join(duplicates, "line_no", "left_anti").select(
                    *HOTEL_PAGES.columns
                ),
            )
        bad_lines = lines.filter(col("problem").isNotNull()).select(
            *QUARANTINED_LINES.columns
        )
        store.append(
            QUARANTINED_LINES, bad_lines.subtract(store.read(QUARANTINED_LINES))
        )
