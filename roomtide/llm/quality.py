"""Evaluate texts against a cascade of quality rules that short-circuits on the first rejection.

For independent rules, expected cost is minimized by running them in descending order of rejection rate per unit cost
(Hellerstein and Stonebraker, "Predicate Migration", SIGMOD 1993). Both are measured on a sample. The order affects only
the cost and which rule is reported, never whether a text is kept. Uses only built-in expressions, with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, reflect, struct, when

from roomtide.functions.binding import materialize_columns, let
from roomtide.llm.frames import column, columns_except
from roomtide.llm.text_measures import TEXT_METRICS


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. `rejects` receives the metrics listed in `measures`, in that order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    @classmethod
    def at_most(
        cls, name: str, percent: int, numerator: str, denominator: str
    ) -> "QualityRule":
        return cls(
            name,
            (numerator, denominator),
            lambda count, total: 100 * count > percent * total,
        )


# Based on Rae et al., "Scaling Language Models" (2021), excluding the English-specific rules.
DEFAULT_RULES = (
    QualityRule("too_few_words", ("n_words",), lambda n_words: n_words < 10),
    QualityRule(
        "short_words",
        ("word_chars", "n_words"),
        lambda word_chars, n_words: word_chars < 2 * n_words,
    ),
    QualityRule(
        "long_words",
        ("word_chars", "n_words"),
        lambda word_chars, n_words: word_chars > 15 * n_words,
    ),
    QualityRule.at_most("repeated_passages", 20, "n_repeat_words", "n_words"),
    QualityRule.at_most("repeated_lines", 30, "n_dup_lines", "n_lines"),
    QualityRule.at_most("symbols", 25, "n_symbols", "n_words"),
    QualityRule.at_most("capitals", 50, "n_capitals", "word_chars"),
    QualityRule.at_most("garbled_characters", 5, "n_garbled", "word_chars"),
    QualityRule.at_most("words_without_letters", 30, "n_letterless_words", "n_words"),
    QualityRule.at_most("bullet_lines", 90, "n_bullet_lines", "n_lines"),
    QualityRule(
        "teaser_lines",
        ("n_ellipsis_lines", "n_lines"),
        lambda count, total: (count > 2) & (10 * count > 3 * total),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its rejection rate and mean cost in nanoseconds per text, measured on a sample."""

    rule: QualityRule
    rejection: float
    cost: float


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The `reported` metrics are computed for every text before any rule runs."""

    steps: tuple[CascadeStep, ...]
    reported: tuple[str, ...] = ()

    @classmethod
    def ordered(
        cls, steps: Sequence[CascadeStep], reported: Sequence[str] = ()
    ) -> "Cascade":
        """Sort steps by descending rejection rate per unit cost, breaking ties by lower cost, then input order."""
        return cls(
            tuple(
                sorted(steps, key=lambda step: (-step.rejection / step.cost, step.cost))
            ),
            tuple(reported),
        )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    reported: Sequence[str] = (),
    sample_rows: int = 2000,
    text: str = "text",
) -> Cascade:
    """Profile every rule on about `sample_rows` full texts, timed on the executors, and return the ordered cascade.

    Metrics in `reported` are computed anyway, so they add nothing to a rule's cost. Empty input keeps the rule order.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    sample = docs.select(column(text)).sample(fraction, seed=0)
    profiled = _with_metrics(sample, text, reported)
    # Spark does not collapse nondeterministic projections, so each rule runs between its own two clock reads.
    for i, rule in enumerate(rules):
        stats = {
            f"rejected_{i}": _rejection_condition(rule, reported).cast("int"),
            f"cost_{i}": nano_time - col("began"),
        }
        profiled = (
            profiled.withColumn("began", nano_time).withColumns(stats).drop("began")
        )
    means = profiled.groupBy().avg().first()
    steps = [
        CascadeStep(
            rule, means[f"avg(rejected_{i})"] or 0.0, means[f"avg(cost_{i})"] or 1.0
        )
        for i, rule in enumerate(rules)
    ]
    return Cascade.ordered(steps, reported)


def apply_quality_rules(
    docs: DataFrame, cascade: Cascade, *, text: str = "text"
) -> DataFrame:
    """Add the reported metrics, `rejected_by` (the first rule in the cascade to reject the full text) and `kept`.

    Once a text is rejected, later rules and the metrics only they need are skipped. A null text is treated as empty,
    so all its metrics are 0. A text passes a rule if it is exactly at the limit or the rule evaluates to null.

    Duplicate rows are preserved, and empty input returns no rows. Other columns pass through, unless an output column
    of the same name replaces them.
    """
    rejections = (
        when(_rejection_condition(step.rule, cascade.reported), step.rule.name)
        for step in cascade.steps
    )
    first_rejection = materialize_columns(
        rejected_by=coalesce(*rejections, lit(None).cast("string"))
    )
    evaluated = _with_metrics(docs, text, cascade.reported).select("*", first_rejection)
    return evaluated.select(
        "row.*",
        *cascade.reported,
        "rejected_by",
        col("rejected_by").isNull().alias("kept"),
    )


def _with_metrics(docs: DataFrame, text: str, reported: Sequence[str]) -> DataFrame:
    row = struct(*columns_except(docs, [*reported, "rejected_by", "kept"]))
    rows = docs.select(
        row.alias("row"), coalesce(column(text).cast("string"), lit("")).alias("text")
    )
    return (
        rows.select(
            "*",
            materialize_columns(**{name: _compute_metric(name) for name in reported}),
        )
        if reported
        else rows
    )


def _rejection_condition(rule: QualityRule, reported: Sequence[str]) -> Column:
    metrics = array(
        *(
            col(name) if name in reported else _compute_metric(name)
            for name in rule.measures
        )
    )
    is_rejected = let(
        metrics,
        lambda values: rule.rejects(*(values[i] for i in range(len(rule.measures)))),
    )
    return coalesce(is_rejected, lit(False))


def _compute_metric(name: str) -> Column:
    return TEXT_METRICS[name](col("text")).cast("long")
