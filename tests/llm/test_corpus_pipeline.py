from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from roomtide.llm.frames import save
from tests.llm.support import (
    CLASHING_NAMES,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABET_BY_LANG = {"aa": "abcdefg", "zz": "tuvwxyz"}


@pytest.fixture(scope="module")
def docs(spark):
    texts = {
        doc_id: generate_text(doc_id, 200, ALPHABET_BY_LANG["aa"])
        for doc_id in range(20)
    }
    passage = " ".join(texts[2].split()[50:110])
    texts |= {
        20: texts[0],
        21: apply_random_edits(texts[1], 0, 2),
        22: f"{generate_text(22, 100, ALPHABET_BY_LANG['aa'])}\n{passage}",
        23: passage,
    }
    texts |= {
        24: None,
        25: "",
        26: "1234 ...",
        27: generate_text(27, 20_000, ALPHABET_BY_LANG["aa"]),
        None: texts[3],
    }
    rows = [(doc_id, text, "aa", "large") for doc_id, text in texts.items()]
    rows += [
        (doc_id, generate_text(doc_id, 50, ALPHABET_BY_LANG["zz"]), "zz", "small")
        for doc_id in (30, 31, 32, 32)
    ]
    rows += [(33, generate_text(33, 50, ALPHABET_BY_LANG["zz"]), None, None)]
    return with_clashing_columns(
        spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA)
    )


@pytest.fixture(scope="module")
def after(spark, docs) -> dict[str, list]:
    results = {}
    for name, stage in STAGES:
        docs = save(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(docs, after):
    for name, _ in STAGES[:-1]:
        assert all(
            list(row.asDict()) == docs.columns and list(row[5:]) == CLASHING_NAMES
            for row in after[name]
        )


def test_language_id_drops_unidentified_texts_and_fills_missing_labels(docs, after):
    assert ids(docs.collect()) - ids(after["language_id"]) == {24: 1, 25: 1, 26: 1}
    assert [row.lang for row in after["language_id"] if row.doc_id == 33] == ["zz"]


def test_near_dedup_keeps_one_row_per_duplicate_group(after):
    assert ids(after["language_id"]) - ids(after["near_dedup"]) == {
        20: 1,
        21: 1,
        32: 1,
        None: 1,
    }


def test_substring_dedup_removes_only_later_occurrences(after):
    assert ids(after["near_dedup"]) - ids(after["substring_dedup"]) == {23: 1}
    (changed,) = set(after["substring_dedup"]) - set(after["near_dedup"])
    assert (changed.text, changed.n_chars) == (
        generate_text(22, 100, ALPHABET_BY_LANG["aa"]) + "\n",
        len(changed.text),
    )


def test_mixing_upsamples_small_sources_and_downsamples_large_source(after):
    copy_counts = ids(after["mixing"])
    assert set(after["mixing"]) < set(after["substring_dedup"])
    assert (
        all(
            count == (3 if doc_id >= 30 else 1) for doc_id, count in copy_counts.items()
        )
        and copy_counts[33] == 3
    )


def test_packing_includes_every_copy_and_orders_repeats_last(after, ids_of):
    segments = sorted(
        after["packing"], key=lambda segment: (segment.sequence_id, segment.offset)
    )
    assert ids(segment for segment in segments if segment.start == 0) == ids(
        after["mixing"]
    )
    assert sum(segment.length for segment in segments) == sum(
        len(ids_of(row.text)) + 1 for row in after["mixing"]
    )
    assert [segment.copy for segment in segments] == sorted(
        segment.copy for segment in segments
    ) and segments[-1].copy == 2


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_dedup", [1, 2, 3]),
        ("substring_dedup", [1, 2, 3, 3]),
        ("mixing", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_empty_texts_duplicates_and_ties(spark, name, kept):
    rows = [(1, None, None, None, None), (2, "", "aa", None, 0)]
    rows += [
        (doc_id, generate_text(0, 30), "aa", None, None) for doc_id in (None, 3, 3, 4)
    ]
    edge_case_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert ids(dict(STAGES)[name](spark, edge_case_df, "unused").collect()) == Counter(
        kept
    )
