"""Mix sources to target weights by balanced sampling of whole documents.

With a sampling rate of 1.4, each document of a source is taken once, and a second time with probability 0.4. The cube
method samples these extra copies so that both the document count and the word count match their expected values. Each
source is hash-partitioned into groups (lanes) of about `lane_rows` rows, and the flight phase runs on each lane. That
leaves at most two undecided documents per lane, which are regrouped for another round until a single lane remains and
the landing phase can run.
"""

import math
import random
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roomtide.llm.cube import run_flight_phase, run_landing_phase
from roomtide.llm.frames import column, columns_except, part_offsets, save
from roomtide.llm.words import WORD_PATTERN


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lane_rows: int = 4096,
) -> DataFrame:
    """Return a per-document sampling plan: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are word counts. A budget of `share` times the total word count is split across sources by `weights`: either
    a mapping, in which missing sources have weight 0, or a sequence that is cycled over the sources in code point
    order. Each target is capped at `max_repeats` times the source size, and the excess is redistributed by weight. The
    plan is deterministic for the same rows and seed.

    All documents in a source have the same expected number of copies. A source's sampled document count is within one
    of its expected value, and its word count is within the size of one of its documents. That document is a small one,
    unless the source has one too large for all the others to offset. Ties in size are broken by a hash of id and seed.

    A null text has size 0, and long texts are not truncated. A null source is treated as a separate source and sorts
    last. Rows with the same id (including null) and source are merged into one document and their sizes summed. Empty
    input returns an empty plan, and other columns are ignored.
    """
    if (
        lane_rows < 4
        or min(
            weights.values() if isinstance(weights, Mapping) else weights, default=-1
        )
        < 0
    ):
        raise ValueError(
            "a mix needs weights that are not negative, and lanes of at least four rows"
        )
    word_count = coalesce(regexp_count(column(text), lit(WORD_PATTERN)), lit(0))
    group_keys = column(doc_id).alias("doc_id"), column(source).cast("string").alias(
        "source"
    )
    units = save(docs.groupBy(*group_keys).agg(F.sum(word_count).alias("size")))
    source_sizes = units.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), ceil(count("*") / lane_rows).alias("lanes")
    )
    sources = _with_weights(source_sizes, weights)
    total_words, max_lanes = sources.agg(F.sum("source_size"), F.max("lanes")).first()
    sources = _with_targets(sources, share * (total_words or 0), max_repeats)

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    undecided = units.join(sources, col("source").eqNullSafe(col("name"))).select(
        *units.columns,
        "source_size",
        "target",
        "lanes",
        floor(sampling_rate).alias("certain"),
        (sampling_rate - floor(sampling_rate)).alias("chance"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    )
    copies = (col("certain") + col("chance")).cast("long").alias("copies")
    return _run_cube_sampling(undecided, max_lanes or 1, lane_rows).select(
        *units.columns, "source_size", "target", copies
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Emit each row `copies` times per `plan`, with a zero-based `copy` column that replaces any existing one."""
    rows = docs.select(
        column(doc_id).alias("id"),
        column(source).cast("string").alias("name"),
        struct(*columns_except(docs, ["copy"])).alias("row"),
    )
    sampled = rows.join(
        plan.filter("copies > 0"), expr("id <=> doc_id AND name <=> source")
    )
    return sampled.select(
        "row", explode(expr("sequence(0, copies - 1)")).alias("copy")
    ).select("row.*", "copy")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "weighed string, weight double"
        )
        return save(
            sources.join(weights_df, expr("name <=> weighed"), "left").fillna(
                {"weight": 0.0}
            )
        )
    by_name = col("name").asc_nulls_last()
    ordered = sources.repartitionByRange(by_name).sortWithinPartitions(by_name)
    # The low 33 bits of this id are the row index within the partition.
    row_index = monotonically_increasing_id() % 2**33
    ordered = save(
        ordered.withColumns({"part": spark_partition_id(), "place": row_index})
    )
    rank = lit(part_offsets(ordered, lit(1)))[col("part")] + col("place")
    return ordered.withColumn(
        "weight", lit([float(weight) for weight in weights])[rank % len(weights)]
    )


def _with_targets(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = cap < col("weight") * level
        capped_words, free_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not free_weight
            or (next_level := (word_budget - (capped_words or 0)) / free_weight)
            <= level
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * level)
            )
        level = next_level


def _run_cube_sampling(
    undecided: DataFrame, max_lanes: int, lane_rows: int
) -> DataFrame:
    decided = []
    while True:
        with_lane = undecided.withColumn(
            "lane", pmod(xxhash64("draw", "lanes"), "lanes")
        )
        after_flight = save(
            with_lane.groupBy("source", "lane").applyInArrow(
                _run_flight_on_group, with_lane.schema
            )
        )
        decided.append(after_flight.filter("chance IN (0, 1)"))
        if max_lanes == 1:
            return reduce(DataFrame.unionByName, decided)
        undecided = after_flight.filter("chance NOT IN (0, 1)").withColumn(
            "lanes", ceil(2 * col("lanes") / lane_rows)
        )
        max_lanes = math.ceil(2 * max_lanes / lane_rows)


def _run_flight_on_group(units: pa.Table) -> pa.Table:
    units = units.sort_by([("draw", "ascending"), ("size", "ascending")])
    (first_row,) = units.slice(0, 1).to_pylist()
    probs = units["chance"].to_pylist()
    sizes = units["size"].to_pylist()
    rng = random.Random(first_row["draw"] + first_row["lanes"])
    probs = run_flight_phase(probs, sizes, rng)
    if first_row["lanes"] == 1:
        probs = run_landing_phase(probs, rng)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
    )
