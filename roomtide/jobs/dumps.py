"""Back up the stored tables as CSV dumps, and restore them from those dumps."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, octet_length, when

from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    HOTEL_LINKS,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
    ROOMS,
    Table,
)
from roomtide.session import run_concurrently
from roomtide.sources.csv_dumps import read_dump, write_dump
from roomtide.sources.store import TableStore

DUMPED_TABLES = (
    HOTELS,
    HOTEL_LINKS,
    ROOMS,
    ROOM_MASTER,
    DAILY_SNAPSHOTS,
    MONTH_SNAPSHOTS,
)


def reload_tables_from_dump(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    dump_dir: str | None = None,
) -> DataFrame:
    """Drop and recreate the stored tables with their declared schemas, loading the CSV dumps in `dump_dir`.

    Without `dump_dir`, the tables are first dumped under the store root, which verifies that a backup can be restored.
    Each table is dropped, created and loaded in a single commit. Returns a profile of every reloaded column.
    """
    store = TableStore(spark, data_dir, store_dir)
    dump_path = dump_dir or f"{store.root}/dumps/{uuid.uuid4().hex}"

    def reload_table(table: Table) -> None:
        if dump_dir is None:
            columns = table.types if store.folders(table) else table.columns
            write_dump(store.read(table).select(*columns), f"{dump_path}/{table.name}")
        store.replace(table, read_dump(spark, table, f"{dump_path}/{table.name}"))

    run_concurrently(spark, reload_table, DUMPED_TABLES)
    return profile_columns(store, DUMPED_TABLES)


def profile_columns(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus total UTF-8 bytes for string columns."""
    columns = [
        (table.name, *column) for table in tables for column in table.columns.items()
    ]

    def unpivot_table(table: Table) -> DataFrame:
        rows = [
            f"{i}, {_typed_value_sql(*column)}"
            for i, (name, *column) in enumerate(columns)
            if name == table.name
        ]
        return store.read(table).selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (place, number, text, moment)"
        )

    values_sql = ", ".join(str((i, *column)) for i, column in enumerate(columns))
    column_metadata = store.spark.sql(
        f"VALUES {values_sql} AS names(place, table_name, column_name, data_type)"
    )
    value_counts = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("place", "number", "text", "moment")
        .count()
    )
    count = col("count")
    has_value = expr("number IS NOT NULL OR text IS NOT NULL OR moment IS NOT NULL")
    column_stats = value_counts.groupBy("place").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(~has_value, count)).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.sum(octet_length("text") * count).alias("text_bytes"),
    )
    text_bytes = when(col("data_type") == "string", col("text_bytes"))
    profile = column_metadata.join(column_stats, "place", "left").fillna(0)
    return profile.withColumn("text_bytes", text_bytes).drop("place", "data_type")


def _typed_value_sql(column_name: str, data_type: str) -> str:
    """Cast to a (bigint, string, timestamp) triple, so all columns share one aggregation without string formatting."""
    sql_types = ("bigint", "string", "timestamp_ntz")
    target_type = data_type if data_type in sql_types else "bigint"
    value = f"unix_date({column_name})" if data_type == "date" else column_name
    return ", ".join(
        f"CAST({value if sql_type == target_type else 'NULL'} AS {sql_type})"
        for sql_type in sql_types
    )
