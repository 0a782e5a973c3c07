"""CSV dumps that round-trip rows losslessly."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from roomtide.schemas import Table

NULL_MARKER = r"\N"

# Multiline CSV files are not splittable, so cap the rows in each file.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_dump(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, backslash-escaping strings that resemble the null marker. See `read_dump`."""
    escaped_df = _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1")
    # Cast to string to preserve timestamp microseconds, which the CSV writer's default format drops.
    string_df = escaped_df.select(*(col(name).cast("string") for name in df.columns))
    string_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_dump(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a CSV dump with the table's schema and undo the null marker escaping. Provenance columns are optional.

    A header or value that does not match the schema fails the job instead of losing data.
    """
    if table.provenance and spark.read.options(**_CSV_OPTIONS).csv(
        path
    ).columns == list(table.columns):
        table = replace(table, provenance={})
    reader = spark.read.schema(table.ddl).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return _replace_in_string_columns(reader.csv(path), r"\A\\(\\+N)\z", "$1")


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    def replace_pattern(column: Column) -> Column:
        return when(
            column.endswith(NULL_MARKER), regexp_replace(column, pattern, replacement)
        ).otherwise(column)

    return df.withColumns(
        {
            name: replace_pattern(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
