import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, spark_partition_id

from roomtide.llm.token_stream import range_partition_by_size
from tests.llm.support import documents
from tests.support import in_order


def bytes_per_partition(df) -> list[int]:
    return [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(F.sum(length("text")))
        .collect()
    ]


def test_partitions_are_balanced_by_bytes_and_count_scales_with_input(spark):
    # The last 5% of the rows hold most of the bytes.
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('a', IF(id < 19000, 100, 8000)) AS text"
    )
    sizes = bytes_per_partition(
        range_partition_by_size(docs, ["doc_id"], range_bytes=500_000)
    )
    assert len(sizes) > 20 and sum(sizes) == 9_900_000 and max(sizes) < 800_000
    assert len(bytes_per_partition(range_partition_by_size(docs, ["doc_id"]))) == 8


def test_duplicate_texts_are_spread_across_partitions(spark):
    docs = spark.range(8000).selectExpr("0 AS place", "id AS doc_id", "'same' AS text")
    assert (
        max(bytes_per_partition(range_partition_by_size(docs, ["place", "doc_id"])))
        < 2 * 4000
    )


def test_order_matches_global_sort_regardless_of_partition_boundaries(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, *range(-20, 20))
        for text in (None, "", "b", "b", "a" * 300)
    ]
    for range_bytes in (500, 1 << 30):
        sorted_df = range_partition_by_size(
            documents(spark, rows), ["doc_id", "text"], range_bytes
        )
        assert list(map(tuple, sorted_df.collect())) == in_order(rows)
    assert range_partition_by_size(documents(spark, []), ["doc_id"]).collect() == []


def test_only_sampled_keys_are_computed_twice(spark):
    evaluation_count = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def counting_key_udf(texts: pa.Array) -> pa.Array:
        evaluation_count.add(len(texts))
        return texts

    docs = (
        spark.range(10_000)
        .selectExpr("id AS doc_id", "string(id) AS text")
        .withColumn("key", counting_key_udf("text"))
    )
    assert len(range_partition_by_size(docs, ["key"]).collect()) == 10_000
    assert 10_000 < evaluation_count.value < 10_500
