"""LSH buckets of near-duplicate candidates, with prefix filtering to split oversized buckets without losing matches.

Texts that share a template collide in some bands without being near duplicates. Among the texts in oversized buckets,
a shingle is common if more than `max_bucket_size` of them contain it, and rare otherwise. For two matching texts and a
threshold t:

- If they share a rare shingle, the rarest one they share is in both prefixes. A prefix is the rarest fraction 1 - t of
  a text's shingles, plus one (Chaudhuri et al., "A Primitive Operator for Similarity Joins", ICDE 2006). Both texts are
  added to a small bucket for that shingle.
- Otherwise, all their rare shingles lie outside the intersection. Neither can have a rare fraction above 1 - t, so any
  text that does is removed from the oversized buckets. At least one of the two has a rare fraction of at most
  (1 - t) / (1 + t), and is marked `is_central` in those buckets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from roomtide.llm.arrays import counts_to_offsets, portions
from roomtide.llm.frames import save, with_computed_columns
from roomtide.llm.minhash import MinHash
from roomtide.operators.keyed import join_aggregate

# Salt the join key to avoid skew on common shingles.
_NUM_SALTS = 64


def band_buckets(sketches: DataFrame) -> DataFrame:
    """Return a row per `id` and non-singleton LSH `bucket`, with the bucket's `size` and minimum id (`leader`)."""
    return _filter_shared_buckets(
        sketches.select(
            "id", explode("bands").alias("bucket"), lit(True).alias("is_central")
        )
    )


def split_oversized_buckets(
    members: DataFrame, texts: DataFrame, minhash: MinHash, max_bucket_size: int
) -> DataFrame:
    """Move texts with enough rare shingles out of buckets that have more than `max_bucket_size` members.

    Two matching texts that shared a bucket still share one, in which at least one of them is marked `is_central`.
    """
    is_oversized = col("size") > max_bucket_size
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    shingles = _explode_shingles(
        texts.join(oversized.select("id").distinct(), "id", "left_semi"), minhash
    )
    prefixes = save(_rare_prefixes(shingles, minhash, max_bucket_size))

    numer, denom = minhash.threshold_ratio
    num_rare = coalesce("rare", lit(0))
    rare_limit = coalesce("n_shingles", lit(0)) * (denom - numer)
    retained = oversized.join(prefixes.filter("rank = 1"), "id", "left").filter(
        num_rare * denom <= rare_limit
    )
    retained = retained.select(
        "id", "bucket", (num_rare * (denom + numer) <= rare_limit).alias("is_central")
    )
    unchanged = members.filter(~is_oversized).select(*retained.columns)
    return _filter_shared_buckets(
        save(retained.unionByName(unchanged).unionByName(_prefix_buckets(prefixes)))
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    return save(join_aggregate(members, bucket_stats.filter("size > 1"), ["bucket"]))


def _explode_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> list:
        shingles, sizes = map(
            np.concatenate, zip(*map(minhash.shingle_sets, portions(batch)))
        )
        return [
            sizes,
            pa.ListArray.from_arrays(
                counts_to_offsets(sizes).astype(np.int32), shingles.view(np.int64)
            ),
        ]

    shingled = with_computed_columns(
        texts, col("text"), compute_shingles, "n_shingles long, shingles array<long>"
    )
    return shingled.select("id", "n_shingles", explode("shingles").alias("shingle"))


def _rare_prefixes(
    shingles: DataFrame, minhash: MinHash, max_doc_freq: int
) -> DataFrame:
    """Return the rare shingles in each text's prefix that have `rank` 1 or also occur in another text.

    The `rare` column counts all of the text's rare shingles, including those that are not returned.
    """
    common = save(
        shingles.groupBy("shingle").count().filter(col("count") > max_doc_freq)
    )
    common = common.withColumn("salt", explode(lit(list(range(_NUM_SALTS)))))
    rare = shingles.withColumn("salt", pmod(F.hash("id"), _NUM_SALTS)).join(
        common, ["shingle", "salt"], "left_anti"
    )
    # With common shingles removed, each window partition holds at most `max_doc_freq` rows or one text's shingles.
    with_doc_freq = rare.drop("salt").withColumn(
        "holders", count("*").over(Window.partitionBy("shingle"))
    )
    by_text = Window.partitionBy("id")
    rank = row_number().over(by_text.orderBy("holders", "shingle")).cast("long")
    ranked = with_doc_freq.withColumns({"rank": rank, "rare": count("*").over(by_text)})
    numer, denom = minhash.threshold_ratio
    in_prefix = (col("rank") - 1) * denom <= col("n_shingles") * (denom - numer)
    return ranked.filter(in_prefix).filter("rank = 1 OR holders > 1")


def _prefix_buckets(prefixes: DataFrame) -> DataFrame:
    """Bucket texts by prefix shingle. The bucket key hashes the member ids, which deduplicates identical buckets."""
    by_shingle = Window.partitionBy("shingle")
    members = prefixes.filter("holders > 1").select(
        "id", bit_xor(xxhash64("id")).over(by_shingle).alias("bucket")
    )
    return members.distinct().withColumn("is_central", lit(True))
