import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm.minhash import MinHash
from roomtide.llm.minhash_dedup import near_duplicate_documents
from roomtide.llm.queries import document_duplicates
from tests.llm.support import (
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
    with_clashing_columns,
    extract_words,
)
from tests.support import collect_sorted_rows


def shingles(text: str) -> set[tuple]:
    words = extract_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_estimates_are_corrected_for_chance_collisions(bits):
    texts = [
        text
        for seed in range(200)
        for text in (
            generate_text(seed, 100),
            apply_random_edits(generate_text(seed, 100), seed, seed % 40),
        )
    ]
    minhash = MinHash(bits=bits)
    left_indices = np.arange(0, len(texts), 2)
    signatures = minhash.sketch(pa.array(texts))[2]
    errors = minhash.estimate(signatures, left_indices, left_indices + 1).diagonal() - [
        jaccard(shingles(texts[i]), shingles(texts[i + 1])) for i in left_indices
    ]
    assert len(signatures[0].as_py()) == 24 * bits
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.075


@pytest.mark.parametrize("size", [5, 20, 500])
def test_pairs_at_threshold_share_a_band_and_pass_prefilter(size):
    word_lists = [generate_text(seed, size + 4).split() for seed in range(500)]
    texts = [
        " ".join(variant)
        for words in word_lists
        for variant in (words, words[: -size // 5])
    ]
    minhash = MinHash(threshold=0.8)
    left_indices = np.arange(0, len(texts), 2)
    _, _, signatures, bands = minhash.sketch(pa.array(texts))
    assert all(
        set(left_bands) & set(right_bands)
        for left_bands, right_bands in itertools.batched(bands.to_pylist(), 2)
    )
    assert (
        minhash.estimate(signatures, left_indices, left_indices + 1).diagonal().min()
        >= minhash.min_estimate
    )


@pytest.mark.parametrize("block_rows", [12, 768])
def test_dense_clusters_and_chains_match_brute_force(spark, block_rows):
    rng = random.Random(0)
    template = generate_text(0, 120)
    cluster = [
        apply_random_edits(template, seed, rng.randint(1, 4)) for seed in range(120)
    ]
    chain = list(
        itertools.accumulate(
            range(40),
            lambda text, seed: apply_random_edits(text, seed, 1),
            initial=generate_text(1, 70),
        )
    )
    texts = [
        *cluster,
        *[cluster[0]] * 100,
        *chain,
        *(f"{generate_text(2, 40)} {generate_text(seed, 20)}" for seed in range(3, 40)),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.85
    ]
    components = find_connected_components(sorted(shingle_sets), edges)

    result = near_duplicate_documents(
        documents(spark, rows), MinHash(threshold=0.85), block_rows=block_rows
    )
    assert collect_sorted_rows(result) == [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def test_handles_threshold_ties_edge_case_texts_and_extra_columns(spark):
    words = generate_text(1, 24).split()
    long_text = generate_text(2, 100_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:-3])), (3, " ".join(words[4:]))]
    rows += [
        (4, "Ab c"),
        (4, "Ab c"),
        (5, " aB\nc"),
        (6, "ab c d"),
        (7, "É"),
        (8, "é"),
        (None, "ab c"),
    ]
    rows += [
        (9, None),
        (10, None),
        (11, ""),
        (12, " "),
        (13, long_text),
        (14, f"{long_text} {generate_text(3, 30_000)}"),
        (15, long_text[9:]),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = collect_sorted_rows(
        near_duplicate_documents(docs, MinHash(threshold=0.85))
    )
    assert {doc_id: root for doc_id, _, root, is_kept in result if not is_kept} == {
        2: 1,
        5: 4,
        15: 13,
    }
    assert [n_shingles for _, n_shingles, _, _ in result[:14]] == [
        20,
        17,
        16,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        99_996,
        129_996,
    ]
    assert len(result) == 15


def test_handles_empty_input(spark):
    assert near_duplicate_documents(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        document_duplicates(spark, str(corpus)), "document_duplicates", corpus
    )
