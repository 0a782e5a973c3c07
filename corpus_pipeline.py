"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of how any extra columns are named. All stages accept an empty DataFrame,
and text is never truncated on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from roomtide.llm.frames import columns_except, save
from roomtide.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from roomtide.llm.minhash import MinHash
from roomtide.llm.minhash_dedup import drop_near_duplicates
from roomtide.llm.mixing import apply_mix, plan_mix
from roomtide.llm.packing import pack_by_hilbert_order
from roomtide.llm.queries import EOS_TOKEN_ID, SOURCE_WEIGHTS, read_table
from roomtide.llm.substring_dedup import remove_repeated_passages
from roomtide.llm.tokenizer import load_encoder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language, and fill in missing labels.

    The model is trained on the existing language labels. Duplicate rows get the same prediction, and a tie between
    two languages counts as ambiguous.
    """
    identified_df = identify_languages(
        _pack_other_columns(docs, "text", "lang"), fit_language_model(docs)
    ).filter("NOT rejected")
    label = coalesce("lang", nullif("lang_pred", lit(UNDETERMINED)))
    return _unpack_other_columns(identified_df.withColumn("lang", label), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% shingle similarity, keeping a single row with the smallest id per cluster.

    Rows with a null id are dropped. Documents whose text is null or has no words never match and are kept.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, update `n_chars` and drop documents whose words were all removed.

    Null and empty texts are kept, null ids sort last, and duplicate rows are not matched against each other.
    """
    deduped_df = remove_repeated_passages(
        _pack_other_columns(docs, "doc_id", "text", "n_chars"), window=20
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return _unpack_other_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words").withColumn(
            "n_chars", n_chars
        ),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, so that word counts per source follow the weights 1, 2, 3, 1, ...

    The null source is ordered last, and null text counts as zero words. Duplicate rows are sampled together, and ties
    in size are broken by a hash of the id.
    """
    plan = plan_mix(docs, SOURCE_WEIGHTS, max_repeats=3)
    return _unpack_other_columns(
        apply_mix(_pack_other_columns(docs, "doc_id", "source"), plan), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2048 token ids, treating null text as empty.

    Duplicates get a `copy` index and are spread apart. Ties on the Hilbert curve are broken by id (nulls first), then
    by a hash of the text.
    """
    duplicate_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(lit(0))
    numbered_df = docs.select(
        "doc_id", "text", (row_number().over(duplicate_window) - 1).alias("copy")
    )
    return pack_by_hilbert_order(
        numbered_df, load_encoder(spark), end_id=EOS_TOKEN_ID, copy="copy"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Nest all columns except `used_cols` in a struct, so an operator's output columns cannot overwrite them."""
    return docs.select(
        *used_cols, struct(*columns_except(docs, used_cols)).alias("box")
    )


def _unpack_other_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    used_cols = docs.drop(*packed_df.schema["box"].dataType.names).columns
    return packed_df.select(*used_cols, "box.*").select(*columns_except(docs, []))
