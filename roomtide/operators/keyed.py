"""Deduplication by key, skew-safe joins and surrogate id assignment.

Deduplication uses an aggregation rather than a window. Partial aggregation runs before the shuffle, so even
a hot key that holds a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from roomtide.session import shuffle_partitions


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with any `extra_aggs` computed over all of the key's rows."""
    return _select_row_per_key(max_by, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, with any `extra_aggs` computed over all of the key's rows."""
    return _select_row_per_key(min_by, df, keys, order_by, extra_aggs)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate on the join
    keys does not. Rebalancing the aggregate (the smaller side) adds that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def assign_surrogate_ids(
    df: DataFrame,
    id_column: str,
    last_id: Column,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Assign unique ids above `last_id` (0 if null). The few rows with equal `keys` are numbered by `order_by`.

    Keys are hashed into n buckets and each bucket takes every n-th id. This avoids a single-partition window,
    leaves few gaps, and is deterministic across task retries.
    """
    num_buckets = 4 * shuffle_partitions(df.sparkSession)
    row_index = (
        row_number()
        .over(Window.partitionBy("lane").orderBy(*keys, *order_by))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("lane", pmod(xxhash64(*keys), lit(num_buckets)))
        .withColumn(id_column, row_index * num_buckets + col("lane"))
        .withColumn(id_column, coalesce(last_id, lit(0)) + 1 + col(id_column))
        .drop("lane")
    )


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    selected_row = agg_fn(values, struct(*order_by)).alias("picked")
    agg_df = df.groupBy(*keys).agg(
        selected_row, *(column.alias(name) for name, column in extra_aggs.items())
    )
    return agg_df.select(*keys, "picked.*", *extra_aggs)
