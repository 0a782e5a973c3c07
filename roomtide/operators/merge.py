"""Insert, update, upsert and soft delete as joins that apply changes to a target table and return the result.

The source must be unique by key; use `keyed` to deduplicate it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from roomtide.functions.urls import link_key, listing
from roomtide.operators.keyed import first_per_key, join_aggregate


def find_new_links(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return candidates whose `link_key` matches no existing `link`, i.e. the rows an INSERT IGNORE would add."""
    return candidates_df.join(
        existing_df.select(link_key("link").alias("link_key")).distinct(),
        "link_key",
        "left_anti",
    )


def find_new_listings(links_df: DataFrame, hotels_df: DataFrame) -> DataFrame:
    """Return each collected `listing` with no matching hotel, with its earliest link and its `link_count`."""
    keyed_links_df = links_df.withColumn("listing", listing("link"))
    listings_df = first_per_key(
        keyed_links_df, ["listing"], ["id"], link_count=count("*")
    )
    return listings_df.join(
        hotels_df.select(listing("link").alias("listing")).distinct(),
        "listing",
        "left_anti",
    )


def update_by_key(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    flag: str = "updated",
) -> DataFrame:
    """Update matched rows with the source values, including nulls, and mark them in `flag`. Never inserts.

    Source-only columns are added to the result and are null for unmatched rows.
    """
    return (
        _merge_by_key(target_df, source_df, keys, "left")
        .withColumn(flag, col("change").isNotNull())
        .drop("change")
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `update_by_key`, but also insert new keys. `outcome` is "updated", "inserted" or "untouched"."""
    outcome = (
        when(col("change").isNull(), "untouched")
        .when(col("is_stored"), "updated")
        .otherwise("inserted")
    )
    merged_df = _merge_by_key(
        target_df.withColumn("is_stored", lit(True)), source_df, keys, "full"
    )
    return merged_df.withColumn("outcome", outcome).drop("change", "is_stored")


def deactivate_missing(upserted_df: DataFrame, crawled_df: DataFrame) -> DataFrame:
    """Deactivate rooms that an upsert left untouched even though their hotel is in `crawled_df`."""
    hotels_df = crawled_df.groupBy("hotel_id").agg(lit(True).alias("was_visited"))
    is_missing = col("was_visited") & (col("outcome") == "untouched")
    updates = {
        "active": when(is_missing, False).otherwise(col("active")),
        "outcome": when(is_missing, "deactivated").otherwise(col("outcome")),
    }
    return (
        join_aggregate(upserted_df, hotels_df, ["hotel_id"], "left")
        .withColumns(updates)
        .drop("was_visited")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the `key_text` and `row_count` of each duplicate key. As in SQL, keys containing a null never conflict."""
    key_columns = [f"part_{i}" for i in range(len(keys))]
    counts_df = (
        df.select(*keys)
        .toDF(*key_columns)
        .dropna()
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.filter(col("row_count") > 1).select(
        concat_ws("|", *key_columns).alias("key_text"), "row_count"
    )


def _merge_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    value_columns = [name for name in source_df.columns if name not in keys]
    target_columns = target_df.columns
    change = col("change")
    updates = {
        name: when(change.isNotNull(), change[name]).otherwise(
            col(name) if name in target_columns else None
        )
        for name in value_columns
    }
    return target_df.join(
        source_df.select(*keys, struct(*value_columns).alias("change")), list(keys), how
    ).withColumns(updates)
