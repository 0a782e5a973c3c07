import itertools
import random

import numpy as np
from pyspark.sql.functions import col

from roomtide.llm.fingerprints import (
    _MULTIPLIERS,
    MAX_DIFFERENCE,
    difference,
    fingerprint,
    likeness,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def compute_fingerprints(spark, texts) -> list[str]:
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    return [
        digest
        for _, digest in collect_sorted_rows(
            docs.select("doc_id", fingerprint(col("text")))
        )
    ]


def compare_pairs(spark, metric, pairs) -> list:
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "at int, a string, b string"
    )
    return [
        value
        for _, value in collect_sorted_rows(
            pairs_df.select("at", metric(col("a"), col("b")))
        )
    ]


def decode_digest_levels(digest: str) -> np.ndarray:
    high, low = (
        np.unpackbits(np.frombuffer(bytes.fromhex(digest[8:]), np.uint8))
        .reshape(2, -1)
        .astype(int)
    )
    return 2 * high + low


def test_bucket_levels_match_bytewise_reference(spark):
    text = generate_text(0, 3000, "abcdeéü漢")
    data, counts = bytes(4) + text.encode(), [0] * 128
    for start in range(len(data) - 4):
        for (a, b), multiplier in zip(
            itertools.combinations(range(4), 2), _MULTIPLIERS.ravel().tolist()
        ):
            triplet = int.from_bytes(
                [data[start + a], data[start + b], data[start + 4], 1], "little"
            )
            counts[triplet * multiplier % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    (digest,) = compute_fingerprints(spark, [text])
    assert decode_digest_levels(digest).tolist() == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_bucket_distance_matches_numpy_reference(spark):
    rng = random.Random(0)
    pairs = [
        tuple("00000000" + rng.randbytes(32).hex() for _ in range(2)) for _ in range(50)
    ]
    level_diffs = [
        abs(decode_digest_levels(a) - decode_digest_levels(b)) for a, b in pairs
    ]
    assert compare_pairs(spark, difference, pairs) == [
        np.where(diff == 3, 6, diff).sum() for diff in level_diffs
    ]


def test_distance_includes_header_and_is_capped(spark):
    base = "00100808" + "00" * 32
    distance_by_header = {
        "00100808": 0,
        "07100808": 1,
        "00110808": 1,
        "00130808": 24,
        "00500808": 48,
        "00100a00": 12 + 24,
    }
    pairs = [(base, header + base[8:]) for header in distance_by_header] + [
        (base, "ff" * 36),
        (base, None),
    ]
    assert compare_pairs(spark, difference, pairs) == [
        *distance_by_header.values(),
        MAX_DIFFERENCE,
        None,
    ]


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 600)
    original, *others = compute_fingerprints(
        spark,
        [
            text,
            text,
            *(apply_random_edits(text, 0, n_edits) for n_edits in (2, 20, 150)),
            generate_text(2, 600),
        ],
    )
    scores = compare_pairs(spark, likeness, [(original, other) for other in others])
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.9 and 0 <= scores[-1] < 0.5


def test_handles_null_empty_short_and_long_texts(spark):
    long_text = generate_text(3, 100_000)
    digests = compute_fingerprints(
        spark, [None, "", "a", "b", long_text + "x", long_text + "y"]
    )
    assert (
        digests[0] == digests[1]
        and len(set(digests)) == 5
        and {len(digest) for digest in digests} == {72}
    )
    assert compute_fingerprints(spark, []) == []
