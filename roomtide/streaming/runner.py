"""Helpers for running streaming queries from file sources into the table store.

Files can arrive days late and no row may be dropped, so the streams do not use watermarks. Writes are idempotent:
they are recorded under their batch ID, and a batch replayed after a restart skips those already committed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from roomtide.schemas import HOTEL_PAGES, Table
from roomtide.session import default_settings, temporary_copy
from roomtide.sources import files
from roomtide.sources.deliveries import DeliveryTracker
from roomtide.sources.small_folders import merge_small_folders
from roomtide.sources.store import TableStore

BatchHandler = Callable[[DataFrame, TableStore], None]

FILE_CHECK_SECONDS = 60
MERGE_AT_FOLDERS = 24

# Without watermarks state is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark silently skips files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def arrivals(
    store: TableStore, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table's new rows with its declared schema, from both delivered files and job appends."""
    spark = store.spark
    rate_limits = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    delivered = read_file_stream(
        spark, store.deliveries(table).source, "parquet", table.ddl, **rate_limits
    )
    # Spark puts partition columns last, even when the partition directories do not exist yet.
    data_columns = table.pick(
        *(name for name in table.types if name not in table.partition_by)
    )
    layout = Table(
        table.name,
        data_columns | {"write_id": "string"} | table.pick(*table.partition_by),
    )
    files.make_dirs(spark, base_path := store.path(table))
    appended = read_file_stream(
        spark,
        store.appended_pattern(table),
        "parquet",
        layout.ddl,
        basePath=base_path,
        **rate_limits,
    )
    return delivered.unionByName(appended.drop("write_id"))


def read_file_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, **options
) -> DataFrame:
    """Read the files at `path` as a stream, regardless of their age."""
    if files.is_file(spark, path):
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        path = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    return spark.readStream.load(
        path, file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
    )


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add `batch_time`. In a stream, `current_timestamp` is the micro-batch timestamp, which is stable on replay."""
    return df.withColumn("batch_time", current_timestamp())


def is_first_batch_for_group() -> Column:
    """Return an aggregate over `batch_time` that is true only in the first batch that contains the group.

    Unlike streaming `dropDuplicates`, an aggregate combines duplicates before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")


def processed_pages_table(target: Table) -> Table:
    """Return the table that tracks which pages have already been processed into `target`."""
    return Table(
        f"{target.name}_pages",
        HOTEL_PAGES.pick("page_id", "run_date"),
        partition_by=("run_date",),
    )


def with_page_deduplication(target: Table, handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` so it receives each page once, however late duplicates arrive, without using streaming state.

    A batch is anti-joined against the processed pages of its own run dates only. Its pages are marked as processed
    last, so a replayed batch selects the same new pages.
    """
    processed_table = processed_pages_table(target)

    def process_new_pages(batch: DataFrame, tables: TableStore) -> None:
        with temporary_copy(tables.spark, batch.distinct()) as batch_pages:
            new_pages = batch_pages.join(
                tables.read_partitions(processed_table, batch_pages),
                "page_id",
                "left_anti",
            )
            if not new_pages.isEmpty():
                handler(new_pages, tables)
                tables.append(
                    processed_table, new_pages.select(*processed_table.columns)
                )

    return process_new_pages


def run_stateful_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    follow: bool = False,
) -> TableStore:
    """Run a streaming aggregation with `run_stream`. Each batch contains the updated groups.

    Consuming the batch is what commits the state, so it is fully materialized exactly once, whatever `handler` does.
    The copy uses the caller's session because the stream's session disables adaptive query execution, and with it
    skew handling.
    """

    def process_materialized_batch(batch: DataFrame, tables: TableStore) -> None:
        with temporary_copy(store.spark, batch) as materialized:
            if not materialized.isEmpty():
                handler(materialized, tables)

    return run_stream(store, name, stream_df, process_materialized_batch, follow)


def run_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    follow: bool = False,
) -> TableStore:
    """Apply each micro-batch to the store with `handler`, and return the updated store.

    Stops after processing the files available at startup; with `follow`, runs continuously. Spark tracks files by
    name only, so the stream fails if a file has been modified. This is checked at startup and, with `follow`, also
    before each batch and every minute. Small folders appended by batches are compacted as they accumulate.
    """
    spark, root = store.spark, store.root
    trackers = [
        DeliveryTracker(listing, f"{root}/streams/{name}-{table}")
        for table, listing in store.listed.items()
    ]

    def check_files() -> None:
        for tracker in trackers if follow else ():
            tracker.check()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        check_files()
        tables = TableStore(spark, store.data_dir, root, run_id=f"{name}/{batch_id}")
        handler(batch, tables)
        for table in tables.appended_to.values():
            merge_small_folders(
                TableStore(spark, store.data_dir, root),
                table,
                MERGE_AT_FOLDERS,
                last_write_only=True,
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if not follow:
        writer = writer.trigger(availableNow=True)
    with default_settings(spark, _STATE_STORE_CONFIG):
        query = writer.start(checkpointLocation=f"{root}/streams/{name}")
    try:
        while not query.awaitTermination(FILE_CHECK_SECONDS):
            check_files()
    finally:
        query.stop()
    return TableStore(spark, store.data_dir, root)
