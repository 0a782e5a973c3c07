import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from roomtide.llm.packing import curve_key, hilbert_index, pack_by_hilbert_order
from roomtide.llm.queries import packed_pieces, read_table
from roomtide.llm.words import split_words
from tests.llm.support import (
    documents,
    generate_text,
    splitmix64,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def sort_and_assert_contiguous(pieces_df, sequence_length: int) -> list:
    """Return the pieces sorted by sequence and offset, asserting that they fill the sequences without gaps."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    global_offset = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        global_offset += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, encoder, ids_of):
    rows = [(seed, generate_text(seed, seed)) for seed in range(40)]
    rows += [
        (None, "no id"),
        (50, None),
        (51, "twice"),
        (51, "twice"),
        (52, "twice"),
        (53, generate_text(53, 30_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    pieces = sort_and_assert_contiguous(
        pack_by_hilbert_order(docs, encoder, end_id=70_000, sequence_length=64), 64
    )
    reconstructed = []
    for piece in pieces:
        reconstructed += (
            [(piece.doc_id, piece.doc_tokens, [])] if piece.start == 0 else []
        )
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = Counter(
        (doc_id, len(ids_of(text)) + 1, *ids_of(text), 70_000) for doc_id, text in rows
    )
    assert (
        Counter((doc_id, n_tokens, *ids) for doc_id, n_tokens, ids in reconstructed)
        == expected
    )
    assert [doc_id for doc_id, _, _ in reconstructed if doc_id in (51, 52)] == [
        51,
        51,
        52,
    ]
    repacked_df = pack_by_hilbert_order(
        docs.repartition(3), encoder, end_id=70_000, sequence_length=64
    )
    assert sort_and_assert_contiguous(repacked_df, 64) == pieces


def test_documents_on_same_topic_are_packed_together(spark, encoder):
    rng = random.Random(0)
    topic_words = [generate_text(seed, 40).split() for seed in range(10)]
    rows = [
        (doc_id, " ".join(rng.choices(topic_words[doc_id % 10], k=300)))
        for doc_id in range(300)
    ]
    pieces = sort_and_assert_contiguous(
        pack_by_hilbert_order(documents(spark, rows), encoder, end_id=1), 2048
    )
    topic_order = [piece.doc_id % 10 for piece in pieces if piece.start == 0]
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    assert np.mean([a == b for a, b in itertools.pairwise(topic_order)]) > 0.75


def test_handles_empty_input(spark, encoder):
    assert pack_by_hilbert_order(documents(spark, []), encoder, end_id=1).count() == 0


def test_query_packs_every_token_in_corpus(spark, corpus, ids_of):
    texts = collect_sorted_rows(
        read_table(spark, str(corpus), "documents"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts}
    packed_counts = Counter()
    for piece in sort_and_assert_contiguous(packed_pieces(spark, str(corpus)), 2048):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_curve_key_matches_reference_projection_of_word_counts(spark):
    def compute_coordinate(text: str | None, axis: int) -> int:
        counts = Counter(
            int(word_hash) >> 54
            for word_hash in split_words(pa.array([text], pa.string())).hashes
        )
        projection = sum(
            count if splitmix64(3 * bucket + axis + 1) % 2 else -count
            for bucket, count in counts.items()
        )
        return round(
            (2**20 - 1)
            / (1 + math.exp(-1.7 * projection / (math.hypot(*counts.values()) or 1)))
        )

    texts = [
        None,
        "a a b",
        *(generate_text(seed, 10 * seed, "abc") for seed in range(20)),
    ]
    expected = hilbert_index(
        np.array(
            [[compute_coordinate(text, axis) for axis in range(3)] for text in texts]
        ),
        20,
    )
    keys_df = documents(spark, enumerate(texts)).select(
        "doc_id", curve_key(col("text"), 3)
    )
    assert collect_sorted_rows(keys_df) == list(enumerate(expected))
