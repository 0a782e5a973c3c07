import itertools
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from roomtide.llm.minhash import MinHash
from roomtide.llm.minhash_buckets import band_buckets, split_oversized_buckets
from roomtide.llm.minhash_dedup import near_duplicate_documents
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
)

MINHASH, CROWD = MinHash(threshold=0.85), 8
# The template has 170 shingles, so two texts that append 30 words in total are exactly at the Jaccard threshold.
TEMPLATE = generate_text(1, 174)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Template texts by id: ids below 100 append that many words, 100-159 append 60, and 200+ are edited copies of 100-119."""
    texts = {
        n_words: f"{TEMPLATE} {generate_text(n_words, n_words)}"
        for n_words in [0, *range(2, 40)]
    }
    texts |= {
        doc_id: f"{TEMPLATE} {generate_text(doc_id, 60)}" for doc_id in range(100, 160)
    }
    return texts | {
        doc_id + 100: apply_random_edits(texts[doc_id], doc_id, 1 + doc_id % 4)
        for doc_id in range(100, 120)
    }


def brute_force_similar_pairs(texts: dict[int, str]) -> list[tuple[int, int]]:
    shingles = {
        doc_id: set(zip(*(text.split()[offset:] for offset in range(5))))
        for doc_id, text in texts.items()
    }
    pairs = itertools.combinations(shingles, 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]


def test_split_preserves_similar_pairs_and_keeps_only_near_template_texts_in_bucket(
    spark, texts
):
    docs = documents(spark, texts.items()).withColumnRenamed("doc_id", "id")
    buckets = defaultdict(dict)
    for member in split_oversized_buckets(
        band_buckets(docs.withColumn("bands", lit([7]))), docs, MINHASH, CROWD
    ).collect():
        buckets[member.bucket][member.id] = member.is_central

    for a, b in brute_force_similar_pairs(texts):
        assert any(
            a in members and b in members and (members[a] or members[b])
            for members in buckets.values()
        )
    assert buckets.pop(7) == {
        n_words: n_words <= 15 for n_words in texts if n_words <= 30
    }
    assert all(len(members) == 2 for members in buckets.values()) and len(buckets) <= 20


@pytest.mark.parametrize(
    "left_out",
    [range(2, 17), range(16)],
    ids=["linked by the bare template", "just apart"],
)
def test_components_of_templated_texts_match_brute_force(spark, texts, left_out):
    texts = {doc_id: text for doc_id, text in texts.items() if doc_id not in left_out}
    result = near_duplicate_documents(
        documents(spark, texts.items()), MINHASH, block_rows=CROWD
    )
    assert dict(
        result.select("doc_id", "component_id").collect()
    ) == find_connected_components(texts, brute_force_similar_pairs(texts))
