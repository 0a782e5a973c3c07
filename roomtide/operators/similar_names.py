"""Fuzzy join of names by edit distance, without a cross join.

Follows Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011). A name is split into
k + 1 segments; k edits must leave one of them unchanged and near its original position. An equi-join on segments
therefore finds every match, and the edit distance is only computed for a few candidate pairs.

A segment shared by many names is a hot key that would pair them all. Those names are instead joined on their deletion
variants, with up to k characters deleted on each side (Bocek et al., "Fast Similarity Search in Large Dictionaries",
2007). This costs much more per name, but that cost does not grow with the number of names sharing the key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from roomtide.session import materialize, shuffle_partitions

# A name probes several hot segments, and computing an edit distance costs several times as much as a deletion.
_DELETIONS_PER_MEMBER = 4


def fuzzy_join_names(
    query_df: DataFrame,
    known_df: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    rank: str = "known_name",
    min_crowd: int = 64,
) -> DataFrame:
    """Join each query `name` to the `known_name`s with the same keys within `max_edits`, adding their `distance`.

    For hot keys, known names reached by the same edits are reduced to the one with the lowest `rank`, so the closest
    name with the lowest rank is always returned. `rank` must be unique within the keys. Pairs may be duplicated.
    """
    num_segments = max_edits + 1
    segment = col("segment")
    length = F.length("known_name")
    join_keys = [*keys, "signature"]
    index_df = known_df.withColumn(
        "segment", explode(lit(list(range(num_segments))))
    ).select(
        *known_df.columns,
        _segment_signature(
            col("known_name"), length, segment, lit(0), num_segments
        ).alias("signature"),
    )
    num_variants = F.pow(F.max(length), max_edits) / math.factorial(max_edits)
    is_hot_key = count("*") > greatest(
        lit(min_crowd), num_variants / _DELETIONS_PER_MEMBER
    )
    hot_keys = materialize(
        index_df.groupBy(*join_keys)
        .agg(is_hot_key.alias("is_crowd"))
        .filter("is_crowd")
    )

    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    alignments = ", ".join(
        f"({index}, {before}, {before + after})"
        for index in range(num_segments)
        for before in range(-index, index + 1)
        for after in range(index - max_edits, max_edits - index + 1)
    )
    signature = _segment_signature(
        col("name"),
        F.length("name") - col("growth"),
        segment,
        col("shift"),
        num_segments,
    )
    aligned_df = _repartition_for_explode(query_df).selectExpr(
        "*", f"inline(array({alignments})) AS (segment, shift, growth)"
    )
    probe_df = aligned_df.select(*query_df.columns, signature.alias("signature"))
    candidates = probe_df.join(
        index_df.join(hot_keys, join_keys, "left_anti"), join_keys
    ).drop("signature")
    if not hot_keys.isEmpty():
        skewed_dfs = (
            df.join(hot_keys, join_keys, "left_semi") for df in (probe_df, index_df)
        )
        deletion_matches = _match_by_deletions(*skewed_dfs, keys, max_edits, rank)
        candidates = candidates.unionByName(
            deletion_matches.join(query_df, [*keys, "name"]).join(
                known_df, [*keys, rank]
            )
        )
    return candidates.withColumn(
        "distance", levenshtein("name", "known_name", max_edits)
    ).filter(col("distance") >= 0)


def _match_by_deletions(
    query_df: DataFrame,
    known_df: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    rank: str,
) -> DataFrame:
    """Match each `name` to known names sharing a deletion variant, keeping the lowest `rank` per set of deleted positions."""
    known_df = known_df.select(*dict.fromkeys([*keys, "known_name", rank]))
    index_df = (
        _deletion_variants(known_df, "known_name", max_edits)
        .groupBy(*keys, "rest", "places")
        .agg(F.min(rank).alias(rank))
    )
    probe_df = _deletion_variants(
        query_df.select(*keys, "name"), "name", max_edits
    ).drop("places")
    # Force a sort-merge join: both sides are thousands of times larger than Spark estimates and must not be broadcast.
    return (
        probe_df.join(index_df.hint("merge"), [*keys, "rest"])
        .select(*keys, "name", rank)
        .distinct()
    )


def _deletion_variants(df: DataFrame, name_col: str, max_edits: int) -> DataFrame:
    """Generate all variants with up to `max_edits` deletions, hashing the text (`rest`) and deleted positions (`places`)."""
    df = (
        _repartition_for_explode(df)
        .distinct()
        .withColumns({"rest": col(name_col), "place": lit(1), "places": lit(0)})
    )
    for _ in range(max_edits):
        # The position past the end of the string is a sentinel for no further deletion.
        df = df.withColumn(
            "place", explode(sequence("place", F.length("rest") + 1))
        ).withColumns(
            {
                "rest": overlay("rest", lit(""), "place", 1),
                "places": xxhash64("places", "place"),
            }
        )
    return df.withColumns(
        {"rest": xxhash64("rest"), "places": xxhash64("places", F.length(name_col))}
    ).drop("place")


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark sizes tasks by their input and cannot anticipate the fan-out."""
    return df.repartition(shuffle_partitions(df.sparkSession), *df.columns)


def _segment_signature(
    text: Column,
    known_length: Column,
    segment: Column,
    shift: Column,
    num_segments: int,
) -> Column:
    """Hash a segment's position in a name of `known_length` with the substring at that position, offset by `shift`."""
    start, end = (
        (known_length * index / num_segments).cast("int")
        for index in (segment, segment + 1)
    )
    return xxhash64(known_length, segment, substr(text, start + shift + 1, end - start))
