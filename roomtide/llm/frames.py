"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.types import StructType

from roomtide.llm.arrays import counts_to_offsets
from roomtide.session import default_settings, materialize

_WRITE_SETTINGS = {
    # Shuffle files are never read again once a table is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Arrow batches are held off-heap, with several copies in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def with_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits the disk and memory use of writes. Explicit session settings are kept."""
    return default_settings(spark, _WRITE_SETTINGS)


def save(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so that losing an executor only recomputes the current step."""
    with with_write_settings(df.sparkSession):
        return materialize(df)


def column(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")


def valid_utf8_text(name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [column(name) for name in df.drop(*names).columns]


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], fields: str
) -> DataFrame:
    """Add the `fields` that `compute` returns for each batch of `source`, replacing any columns of the same name."""
    schema = StructType.fromDDL(fields)

    @arrow_udf(schema)
    def computed(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(values), schema.names)

    # Wrapping the UDF in a generator ensures it is evaluated only once, even if its output is used in a filter.
    return df.select(*columns_except(df, schema.names), inline(array(computed(source))))


def part_offsets(df: DataFrame, size: Column) -> np.ndarray:
    """Return the total `size` before each range partition, followed by the grand total.

    `df` must be materialized, with each row's partition id in the `part` column.
    """
    sizes = dict(df.groupBy("part").agg(F.sum(size)).collect())
    return counts_to_offsets(
        np.array([sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)])
    )
