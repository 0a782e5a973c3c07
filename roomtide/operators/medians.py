"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, when

from roomtide.session import materialize


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], value_column: str, bucket_width: float
) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of a non-null column per group.

    Spark's built-in median collects all of a group's distinct values in one task. This instead uses a histogram
    to find the buckets containing the median ranks, and sorts only the distinct values in those buckets.
    """
    value_counts_df = materialize(
        df.groupBy(*keys, value_column).agg(count("*").alias("weight"))
    )
    value_counts_df = value_counts_df.withColumn(
        "bucket", floor(col(value_column) / bucket_width)
    )
    weight = col("weight")
    group_window = Window.partitionBy(*keys)
    median_ranks = (expr("(count + 1) DIV 2"), expr("count DIV 2 + 1"))

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("before") + 1, col("before") + weight)

    median_buckets_df = (
        value_counts_df.groupBy(*keys, "bucket")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * col(value_column)).alias("total"),
        )
        .select(
            *keys,
            "bucket",
            "weight",
            F.sum(weight).over(group_window).alias("count"),
            (
                F.sum("total").over(group_window) / F.sum(weight).over(group_window)
            ).alias("mean"),
            (F.sum(weight).over(group_window.orderBy("bucket")) - weight).alias(
                "before"
            ),
        )
        .filter(contains_rank(median_ranks[0]) | contains_rank(median_ranks[1]))
        .drop("weight")
    )
    offset_in_bucket = (
        F.sum(weight).over(Window.partitionBy(*keys, "bucket").orderBy(value_column))
        - weight
    )
    ranked_df = value_counts_df.join(median_buckets_df, [*keys, "bucket"]).withColumn(
        "before", col("before") + offset_in_bucket
    )
    lower, upper = (
        F.max(when(contains_rank(rank), col(value_column))) for rank in median_ranks
    )
    return ranked_df.groupBy(*keys, "count", "mean").agg(
        ((lower + upper) / 2).alias("median")
    )
