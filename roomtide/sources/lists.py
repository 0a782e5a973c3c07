"""Readers for the manually maintained lists of search filters and region ids, and for the imported region list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomtide.functions.numbers import whole_number
from roomtide.functions.text import trim
from roomtide.schemas import LIST_LINES, Table
from roomtide.sources.store import TableStore

REGION_LIST = Table("region_list", {"value": "string"}, file_format="text")


def read_lines(store: TableStore, list_name: str, path: str | None = None) -> DataFrame:
    """Read trimmed, non-blank lines into a `line` column, from `path` if given or else from the stored list."""
    if path:
        lines_df = store.spark.read.text(path).toDF("line_text")
    else:
        lines_df = store.read(LIST_LINES).filter(col("list_name") == list_name)
    return lines_df.select(trim("line_text").alias("line")).filter(col("line") != "")


def read_search_filters(store: TableStore, path: str | None = None) -> DataFrame:
    return read_lines(store, "filters", path).toDF("search_filter").distinct()


def read_region_ids(store: TableStore, path: str | None = None) -> DataFrame:
    """Read the distinct region ids, dropping lines that are not a whole number."""
    return (
        read_lines(store, "regions", path)
        .select(whole_number("line").alias("region_id"))
        .dropna()
        .distinct()
    )


def read_imported_region_ids(store: TableStore) -> DataFrame:
    return (
        store.read(REGION_LIST)
        .select(col("value").cast("bigint").alias("region_id"))
        .distinct()
    )
