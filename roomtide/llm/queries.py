"""Queries that run each operator with production settings over a full Parquet table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from roomtide.llm.clustering import cluster_vectors
from roomtide.llm.embedding_dedup import near_duplicate_vectors
from roomtide.llm.frames import save
from roomtide.llm.language_id import fit_language_model, identify_languages
from roomtide.llm.main_text import extract_main_text, fit_block_classifier
from roomtide.llm.minhash import MinHash
from roomtide.llm.minhash_dedup import near_duplicate_documents
from roomtide.llm.mixing import plan_mix
from roomtide.llm.packing import pack_by_hilbert_order
from roomtide.llm.quality import apply_quality_rules, plan_cascade
from roomtide.llm.substring_dedup import remove_repeated_passages
from roomtide.llm.token_alignment import TokenizerPair, align_tokens
from roomtide.llm.token_pairs import count_pairs, score_links
from roomtide.llm.tokenizer import load_encoder
from roomtide.llm.training_shards import read_training_shards, write_training_shards
from roomtide.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from roomtide.llm.vocabularies import (
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from roomtide.session import scratch_dir

URL_FILTER_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
EOS_TOKEN_ID = 1
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL filter rules to every page. URLs that match no rule are allowed."""
    evaluated = apply_url_rules(read_table(spark, data_dir, "pages"), URL_FILTER_RULES)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, with its length in code points."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"), fit_block_classifier()
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the 25% marked `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 4 == 2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word span, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*|\x20\s+", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with at most three copies of each."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_repeats=3
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards in the shared scratch directory; return each slot with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_dir(spark, "shards")
    index = write_training_shards(
        docs, load_encoder(spark), output_dir, key="epoch-0", end_id=EOS_TOKEN_ID
    )
    return index.join(
        read_training_shards(spark, output_dir).select(
            "slot", crc32("ids").alias("stored_crc32")
        ),
        "slot",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, linking pairs with a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on 5-word shingles."""
    return near_duplicate_documents(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_by_hilbert_order(
        read_table(spark, data_dir, "documents"),
        load_encoder(spark),
        end_id=EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = TokenizerPair(
        load_byte_level_vocabulary(spark), load_sentencepiece_vocabulary(spark)
    )
    aligned = align_tokens(docs, tokenizers, ["groups", "pairs"])
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with_digest = save(aligned.withColumn("groups_sha256", digest).drop("groups"))
    scored = score_links(with_digest, count_pairs(with_digest, tokenizers), tokenizers)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=16, 3 iterations); return each vector's cluster, cluster and total inertia, and centroid hash."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), dimensions=64, clusters=16, rounds=3
    )
    total_inertia = when(count("inertia") == count("*"), F.sum("inertia"))
    cluster_stats = clustering.clusters.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        clustering.clusters.agg(total_inertia.try_cast("long"))
        .scalar()
        .alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    members = clustering.assignments.join(broadcast(cluster_stats), "cluster")
    return members.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules to each document; `base_failed` flags those too short or too repetitive."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(docs, plan_cascade(docs, reported=REPORTED_METRICS))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )
