import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomtide.llm import queries, token_pairs
from roomtide.llm.lockstep import merge_in_lockstep
from roomtide.llm.token_alignment import OUTPUT_TYPES, TokenizerPair, align_tokens
from roomtide.llm.token_pairs import count_pairs, score_links
from roomtide.llm.tokenizer import DEFAULT_VOCABULARY
from roomtide.llm.vocabularies import (
    DEFAULT_SENTENCEPIECE_MODEL,
    Vocabulary,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizers(spark) -> TokenizerPair:
    return TokenizerPair(
        load_byte_level_vocabulary(spark), load_sentencepiece_vocabulary(spark)
    )


@pytest.fixture(scope="module")
def plain_alignment():
    """Return a reference aligner that calls both tokenizer libraries directly and maps each byte to its tokens."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    byte_level_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))
    byte_level_tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=str(tokenizer_dir / DEFAULT_SENTENCEPIECE_MODEL)
    )

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> dict:
        b_ids = sp_model.encode(text or "")
        b_tokens = [
            piece_to_bytes(sp_model.id_to_piece(token_id)) for token_id in b_ids
        ]
        if not text or b"".join(b_tokens) != f" {text}".encode():
            return {"a_ids": [], "b_ids": [], "links": [], "cuts": [], "groups": ""}
        a_encoding = byte_level_tokenizer.encode(f" {text}", add_special_tokens=False)
        token_indices = (
            [i for i, token in enumerate(tokens) for _ in token]
            for tokens in (a_encoding.tokens, b_tokens)
        )
        links_by_byte = list(zip(*token_indices, strict=True))
        ids = (a_encoding.ids, b_ids)
        transitions = enumerate(itertools.pairwise([*links_by_byte, (-1, -1)]), start=1)
        shared_boundaries = [
            offset
            for offset, (before, after) in transitions
            if before[0] != after[0] and before[1] != after[1]
        ]
        groups = ";".join(
            "|".join(
                ",".join(
                    map(
                        str,
                        ids[side][
                            links_by_byte[start][side] : links_by_byte[end - 1][side]
                            + 1
                        ],
                    )
                )
                for side in (0, 1)
            )
            for start, end in itertools.pairwise([0, *shared_boundaries])
        )
        return {
            "a_ids": ids[0],
            "b_ids": b_ids,
            "links": sorted(set(links_by_byte)),
            "cuts": shared_boundaries,
            "groups": groups,
        }

    return align


def edge_case_texts() -> list[str | None]:
    parts = [
        *"  \n\t\xa0\0aA1é漢😀'.ﬁ",
        "'s",
        " the",
        "ing",
        "believable",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "2024",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(300)]
    return [
        None,
        "",
        " ",
        "a▁b",
        generate_text(1, 30_000),
        "x" * 70_000,
        *texts,
        *texts[:20],
        None,
    ]


def reference_scores(alignments: list[dict]) -> tuple[Counter, list[tuple[int, int]]]:
    pairs_by_doc = [
        [(alignment["a_ids"][a], alignment["b_ids"][b]) for a, b in alignment["links"]]
        for alignment in alignments
    ]
    counts = Counter(itertools.chain(*pairs_by_doc))
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return counts, [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs),
            sum(map(counts.get, doc_pairs)),
        )
        for doc_pairs in pairs_by_doc
    ]


def test_all_outputs_match_bytewise_reference(spark, tokenizers, plain_alignment):
    texts = edge_case_texts()
    rows = align_tokens(
        documents(spark, enumerate(texts)), tokenizers, OUTPUT_TYPES
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_alignment(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row[2:6] == tuple(
            len(expected[name]) for name in ("a_ids", "b_ids", "cuts", "links")
        )
        assert np.frombuffer(row.pairs, "<u4").tolist() == [
            row.a_ids[a] * 32000 + row.b_ids[b] for a, b in row.links
        ]


def test_per_word_sentencepiece_encoding_matches_full_text_encoding(tokenizers, corpus):
    model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL))
    )
    whitespace_cases = (
        "".join(parts)
        for n in range(7)
        for parts in itertools.product([" ", "\n", "in", "é"], repeat=n)
    )
    corpus_texts = pq.read_table(corpus / "documents.parquet")["text"].to_pylist()
    texts = [
        text or ""
        for text in (
            *whitespace_cases,
            f"a{' ' * 77}b{' ' * 33}",
            *edge_case_texts(),
            *corpus_texts,
        )
    ]
    ids, counts = tokenizers.b.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == model.encode(texts)


def test_shared_token_boundaries_are_flagged_and_not_crossed_by_links():
    links = merge_in_lockstep(
        np.array([2, 4, 6, 7]), np.array([3, 4, 5, 6, 7]), np.array([0, 6, 6, 7])
    )
    assert list(zip(links.a, links.b)) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 4),
    ]
    assert np.flatnonzero(links.is_cut).tolist() == [2, 4, 5]


def test_long_text_without_shared_boundaries_forms_one_group():
    a_ends = np.arange(2, 4001, 2)
    b_ends = np.append(np.arange(1, 4000, 2), 4000)
    links = merge_in_lockstep(a_ends, b_ends, np.array([4000]))
    assert len(links.a) == 4000 and np.flatnonzero(links.is_cut).tolist() == [3999]


@pytest.mark.parametrize("max_shared_pairs", [0, 50, 1 << 21])
def test_scores_are_independent_of_max_shared_pairs(
    spark, tokenizers, plain_alignment, monkeypatch, max_shared_pairs
):
    monkeypatch.setattr(token_pairs, "_TALLIES_PER_TASK", max_shared_pairs)
    texts = edge_case_texts()
    expected_counts, expected_scores = reference_scores(
        [plain_alignment(text) for text in texts]
    )
    aligned = align_tokens(documents(spark, enumerate(texts)), tokenizers, ["pairs"])
    counts = count_pairs(aligned, tokenizers)
    assert {(a, b): count for a, b, count, _ in counts.collect()} == expected_counts
    scored = score_links(aligned, counts, tokenizers, max_shared_pairs=max_shared_pairs)
    assert [
        row[1:] for row in collect_sorted_rows(scored, "doc_id", "n_best", "count_sum")
    ] == expected_scores


@pytest.mark.parametrize(("size", "code_type"), [(10, "<u4"), (100_000, "<u8")])
def test_tied_pairs_are_all_best_and_unknown_pairs_score_zero(spark, size, code_type):
    def create_pairs_df(*pairs_by_doc: list[tuple[int, int]]):
        packed_rows = [
            (np.array([a * size + b for a, b in pairs], code_type).tobytes(),)
            for pairs in pairs_by_doc
        ]
        return spark.createDataFrame([*packed_rows, (None,)], "pairs binary")

    vocabulary = Vocabulary(None, pa.nulls(size))
    max_id = size - 1
    tokenizer_pair = TokenizerPair(vocabulary, vocabulary)
    counts = count_pairs(
        create_pairs_df([(1, 5), (max_id, 5), (3, 5)], [(1, 5), (max_id, 5)]),
        tokenizer_pair,
    )
    assert collect_sorted_rows(counts) == [
        (1, 5, 2, True),
        (3, 5, 1, False),
        (max_id, 5, 2, True),
    ]
    assert collect_sorted_rows(
        score_links(
            create_pairs_df([(max_id, 5), (3, 5), (0, 0), (max_id, 6)]),
            counts,
            tokenizer_pair,
        )
    ) == [(0, 0), (1, 3)]


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark, tokenizers):
    docs = with_clashing_columns(documents(spark, [(None, "the"), (None, "the")]))
    for input_df, expected in [
        (docs, [(None, "the", *CLASHING_NAMES, 1, 1, 1, 1, 1, 2)] * 2),
        (docs.limit(0), []),
    ]:
        aligned = align_tokens(
            input_df.selectExpr("*", "'old' AS n_a", "'old' AS n_best"),
            tokenizers,
            ["pairs"],
        )
        for max_shared_pairs in (0, 9):
            scored = score_links(
                aligned,
                count_pairs(aligned, tokenizers),
                tokenizers,
                max_shared_pairs=max_shared_pairs,
            )
            assert collect_sorted_rows(scored) == expected


def test_rejects_unknown_output(spark, tokenizers):
    with pytest.raises(ValueError, match="offsets"):
        align_tokens(documents(spark, []), tokenizers, ["offsets"])


def test_query_matches_reference_implementation(spark, sample_data, plain_alignment):
    docs = (
        pq.read_table(sample_data / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    alignments = [plain_alignment(doc["text"]) for doc in docs]
    expected = [
        (
            doc["doc_id"],
            *(len(alignment[name]) for name in ("a_ids", "b_ids", "cuts", "links")),
            *scores,
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc, alignment, scores in zip(
            docs, alignments, reference_scores(alignments)[1]
        )
    ]
    assert (
        collect_sorted_rows(
            queries.token_alignments(spark, str(sample_data / "sf0.001"))
        )
        == expected
    )


def test_scoring_batch_size_is_bounded_regardless_of_downstream_use(spark, monkeypatch):
    def split_with_size_check(pairs, *limits, original_fn=token_pairs.portions):
        if pairs.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {pairs.nbytes} bytes")
        return original_fn(pairs, *limits)

    monkeypatch.setattr(token_pairs, "portions", split_with_size_check)
    vocabulary = Vocabulary(None, pa.nulls(10))
    aligned = spark.range(0, 1000, 1, 1).selectExpr(
        "unhex(repeat('0F000000', 3000 + int(id % 2))) AS pairs"
    )
    counts = spark.sql("SELECT 1 AS a_id, 5 AS b_id, 2L AS count, true AS is_best")
    scored = score_links(aligned, counts, TokenizerPair(vocabulary, vocabulary))
    assert collect_sorted_rows(scored) == [(3000, 6000)] * 500 + [(3001, 6002)] * 500
