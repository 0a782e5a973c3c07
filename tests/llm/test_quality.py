import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import aggregate, avg, col, raise_error, sequence, when

from roomtide.llm import queries
from roomtide.llm.quality import (
    DEFAULT_RULES,
    Cascade,
    QualityRule,
    CascadeStep,
    apply_quality_rules,
    plan_cascade,
)
from tests.llm.support import (
    CLASHING_NAMES,
    assert_matches_sql,
    documents,
    generate_text,
    with_clashing_columns,
    extract_words,
)
from tests.support import collect_sorted_rows

# Synthetic low-quality texts, each keyed by the only default rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(0, 9),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 8 for word in generate_text(1, 20).split()),
    "repeated_passages": f"{generate_text(2, 6)} {generate_text(3, 30)} {generate_text(2, 6)}",
    "repeated_lines": "\n".join(
        line for seed in range(4) for line in (generate_text(seed, 8), "read more")
    ),
    "symbols": generate_text(4, 20).replace(" ", "### "),
    "capitals": generate_text(5, 20).upper(),
    "garbled_characters": generate_text(6, 20).replace(
        " ", "\N{REPLACEMENT CHARACTER} "
    ),
    "words_without_letters": f"{generate_text(7, 10)} 100 200 3.5 (4) ---",
    "bullet_lines": "\n".join(f" • {generate_text(seed, 6)}" for seed in range(5)),
    "teaser_lines": "\n".join(f"{generate_text(seed, 6)}... " for seed in range(5)),
}


def build_fixed_order_cascade(rules, reported=()) -> Cascade:
    return Cascade(tuple(CascadeStep(rule, 0, 1) for rule in rules), reported)


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    parts, rng = [
        "a",
        "a",
        "b",
        "😀#",
        "\xa0",
        " ",
        "\x85",
        "\0",
        *"     \n\n\t\r\x0b\x0c",
    ], random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    texts += [
        "".join(
            rng.choice("ab") + rng.choice([" ", "\n", " \t"]) for _ in range(n % 25)
        )
        for n in range(400)
    ]
    texts += [
        None,
        "",
        " \n ",
        "a " * 200_000,
        "x" * 1_000_000,
        " " * 1_000_000,
        generate_text(1, 100_000) * 2,
    ]
    cascade = build_fixed_order_cascade(DEFAULT_RULES[::-1], queries.REPORTED_METRICS)
    result = apply_quality_rules(documents(spark, enumerate(texts)), cascade)
    assert [
        row[1:] for row in collect_sorted_rows(result, "doc_id", *cascade.reported)
    ] == list(map(plain_measures, texts))


@pytest.mark.parametrize("rules", [DEFAULT_RULES, DEFAULT_RULES[::-1]])
def test_each_rule_rejects_its_example_regardless_of_order(spark, rules):
    assert LOW_QUALITY_TEXTS.keys() == {rule.name for rule in rules}
    docs = documents(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(9, 200)])
    )
    outcomes = [
        row[1:]
        for row in collect_sorted_rows(
            apply_quality_rules(docs, build_fixed_order_cascade(rules)),
            "doc_id",
            "rejected_by",
            "kept",
        )
    ]
    assert outcomes == [*((name, False) for name in LOW_QUALITY_TEXTS), (None, True)]


def test_text_exactly_at_threshold_passes(spark):
    texts = [
        generate_text(0, 10),
        *(
            f"{generate_text(1, 5)} {generate_text(2, n_filler_words)} {generate_text(1, 5)}"
            for n_filler_words in (40, 39)
        ),
    ]
    result = apply_quality_rules(
        documents(spark, enumerate(texts)), build_fixed_order_cascade(DEFAULT_RULES)
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "alarm",
        ("n_words",),
        lambda n_words: when(n_words < 10, raise_error("ran")).otherwise(False),
    )
    docs = documents(spark, [(1, "short"), (2, generate_text(0, 20))])
    assert collect_sorted_rows(
        apply_quality_rules(
            docs, build_fixed_order_cascade([DEFAULT_RULES[0], raising_rule])
        ),
        "kept",
    ) == [(False,), (True,)]
    with pytest.raises(Exception, match="ran"):
        apply_quality_rules(
            docs, build_fixed_order_cascade([raising_rule, DEFAULT_RULES[0]])
        ).collect()


def test_rules_are_ordered_by_measured_rejection_rate_per_cost(spark):
    def slow_identity(n_words):
        return aggregate(
            sequence(n_words, n_words + 50_000), n_words, lambda acc, _: acc
        )

    rules = [
        QualityRule("never", ("n_words",), lambda n_words: n_words < 0),
        QualityRule(
            "slow_but_often", ("n_words",), lambda n_words: slow_identity(n_words) > 1
        ),
        QualityRule("fast_but_seldom", ("n_words",), lambda n_words: n_words > 2),
    ]
    docs = documents(
        spark,
        ((doc_id, generate_text(doc_id, doc_id % 4 + 1)) for doc_id in range(2000)),
    ).coalesce(1)
    steps = plan_cascade(docs, rules, sample_rows=1000).steps
    assert [step.rule.name for step in steps] == [
        "fast_but_seldom",
        "slow_but_often",
        "never",
    ]
    assert [step.rejection for step in steps] == pytest.approx([0.5, 0.75, 0], abs=0.06)


def test_rule_ties_are_broken_by_cost_then_input_order():
    steps = [
        CascadeStep(rule, *stats)
        for rule, stats in zip(DEFAULT_RULES, [(0.5, 4), (0.25, 2), (0.25, 2)])
    ]
    assert Cascade.ordered(steps).steps == (steps[1], steps[2], steps[0])


def test_handles_nulls_duplicate_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, None), (None, None)])
    ).selectExpr("*", "7 AS n_words")
    result = apply_quality_rules(
        docs.selectExpr("*", "'old' AS kept"), plan_cascade(docs, reported=["n_words"])
    )
    assert (
        collect_sorted_rows(result)
        == [(None, None, *CLASHING_NAMES, 0, "too_few_words", False)] * 2
    )
    assert (
        collect_sorted_rows(
            apply_quality_rules(docs, plan_cascade(docs, [])), "n_words", "kept"
        )
        == [(7, True)] * 2
    )

    cascade = plan_cascade(docs.limit(0))
    assert tuple(step.rule for step in cascade.steps) == DEFAULT_RULES
    assert apply_quality_rules(docs.limit(0), cascade).isEmpty()


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(spark, corpus):
    result = queries.document_quality(spark, str(corpus))
    assert_matches_sql(result, "document_quality", corpus)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )


def test_filter_results_agree_with_quality_labels(spark, corpus):
    labeled_df = queries.document_quality(spark, str(corpus)).join(
        queries.read_table(spark, corpus, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
