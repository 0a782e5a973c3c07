import random

import pyarrow as pa
import pytest

from roomtide.llm.queries import repeated_passages
from roomtide.llm.substring_dedup import remove_repeated_passages
from roomtide.llm.words import split_words
from tests.llm.support import (
    CLASHING_NAMES,
    assert_matches_sql,
    documents,
    generate_text,
    with_clashing_columns,
    extract_words,
)
from tests.support import in_order, collect_sorted_rows

PASSAGE = generate_text(0, 20)


def brute_force_deduplicate(rows: list[tuple], window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = extract_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return deduplicated


def test_word_hashes_match_only_for_equal_words():
    texts = [
        "a\tb\x0ba\xa0b  a\0 abcdefgh",
        None,
        "",
        "abcdefghi abcdefghj",
        "12345678abcdefgh abcdefgh12345678 ",
        "a",
    ]
    words = [word for text in texts for word in extract_words(text)]
    tokenized = split_words(pa.array(texts))
    assert tokenized.counts.tolist() == [5, 0, 0, 2, 2, 1]
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (7, 4), (12, 2)])
def test_random_texts_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    texts = (
        " ".join(str(rng.randrange(vocabulary)) for _ in range(rng.randrange(60)))
        for _ in range(150)
    )
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), 150), texts))
    result = remove_repeated_passages(
        documents(spark, rows), window=window, lane_bytes=1000
    ).collect()
    assert {
        row.doc_id: extract_words(row.text) for row in result
    } == brute_force_deduplicate(rows, window)
    assert 0 < sum(row.n_removed for row in result) < sum(row.n_words for row in result)
    words_by_doc = {doc_id: extract_words(text) for doc_id, text in rows}
    for row in result:
        for start, length, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                words_by_doc[row.doc_id][start:][:length]
                == words_by_doc[source_id][source_start:][:length]
            )
            if source_id == row.doc_id:
                assert (
                    words_by_doc[source_id][start + length :][:1]
                    != words_by_doc[source_id][source_start + length :][:1]
                )


def test_detects_full_window_at_every_offset_and_ignores_shorter_repeats(spark):
    rows = []
    for offset in range(11):
        for length in (19, 20):
            seed = 10 * (100 * offset + length)
            passage = generate_text(seed, length)
            rows += [
                (seed, f"{generate_text(seed + 1, offset)} {passage} x"),
                (seed + 1, f"{generate_text(seed + 2, 3)} {passage} y"),
            ]
    removed_counts = dict(
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
        )
    )
    assert removed_counts == {
        doc_id: 20 if doc_id % 1000 == 201 else 0 for doc_id, _ in rows
    }


def test_repeats_are_maximal_and_remaining_whitespace_is_preserved(spark):
    passage = generate_text(1, 57)
    rows = [
        (1, f"a b c {passage}"),
        (2, f" d\n\ne\t{passage.replace(' ', '  ')}\nf  g "),
        (3, "w " * 50),
    ]
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, rows))) == [
        (1, f"a b c {passage}", 60, 0, []),
        (2, " d\n\ne\tf  g ", 61, 57, [(2, 57, 1, 3)]),
        (3, "w ", 50, 49, [(1, 49, 3, 0)]),
    ]


def test_deduplicates_passage_shared_by_all_documents_including_a_long_one(spark):
    rows = [(doc_id, f"{doc_id} {PASSAGE}") for doc_id in range(3000)] + [
        (3000, f"{generate_text(1, 200_000)} {PASSAGE}")
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), lane_bytes=50_000
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (doc_id, 20 if doc_id else 0) for doc_id, _ in rows
    ]


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [(None, PASSAGE), (1, None), (2, ""), (3, " \n"), (4, PASSAGE), (4, PASSAGE)]
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(
            documents(spark, rows).selectExpr("*", "'old' AS n_words")
        )
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "n_words",
        "n_removed",
        "repeats",
    ]
    assert in_order((*row[:2], *row[-4:-1]) for row in deduplicated_df.collect()) == [
        (None, "", "c`d", 20, 20),
        (1, None, "c`d", 0, 0),
        (2, "", "c`d", 0, 0),
        (3, " \n", "c`d", 0, 0),
        (4, PASSAGE, "c`d", 20, 0),
        (4, PASSAGE, "c`d", 20, 0),
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        repeated_passages(spark, str(corpus)), "repeated_passages", corpus
    )
