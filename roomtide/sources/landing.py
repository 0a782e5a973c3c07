"""Parsing of the hotel pages that the collector writes to the landing folder as JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, when

from roomtide.functions.binding import materialize_columns
from roomtide.functions.text import is_blank
from roomtide.schemas import HOTEL_PAGES

REQUIRED_FIELDS = tuple(name for name in HOTEL_PAGES.columns if name != "html")


def parse_landed_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into page columns and `source_file`. Invalid rows also get `problem` and the raw `line`."""
    page = from_json(
        "line",
        f"{HOTEL_PAGES.ddl}, unreadable string",
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    validation_error = coalesce(
        when(col("page.unreadable").isNotNull(), "does not fit the schema"),
        *(
            when(col("page")[name].isNull(), f"has no {name}")
            for name in REQUIRED_FIELDS
        ),
    )
    invalid_line = when(validation_error.isNotNull(), col("line"))
    return (
        raw_df.select(
            col("_metadata.file_path").alias("source_file"), col("value").alias("line")
        )
        .filter(~is_blank("line"))
        .select("*", materialize_columns(page=page))
        .select(
            "page.*",
            validation_error.alias("problem"),
            "source_file",
            invalid_line.alias("line"),
        )
        .drop("unreadable")
    )
