"""Counts that quality rules judge a text by, each a built-in expression over one text that is not null."""

from collections.abc import Callable
from functools import reduce
from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from roomtide.functions.binding import let
from roomtide.llm.words import WORD_PATTERN

REPEAT_WINDOW = 5

# In these patterns, `\s` is the ASCII white space that parts words.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"
_BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]\s"
_ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+\z"


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _matching_line_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: size(
        F.filter(split(text, "\n"), lambda line: line.rlike(pattern))
    )


def _count_word_chars(text: Column) -> Column:
    return length(
        reduce(lambda rest, space: replace(rest, lit(space)), whitespace, text)
    )


def _count_non_alpha_words(text: Column) -> Column:
    return regexp_count(concat(lit(" "), text), lit(_NON_ALPHA_WORD_PATTERN))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(text: Column) -> Column:
    """The words in windows that occur twice or more. Most texts have none, which a hash set shows without sorting."""

    def covered(windows: Column) -> Column:
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats, let(_duplicate_window_positions(windows), _count_covered_words)
        ).otherwise(0)

    window = rf"(?=(\S++(?: \S++){{{REPEAT_WINDOW - 1}}}))"
    spaced = regexp_replace(concat(lit(" "), text), r"\s{2,}|[\x09-\x0D]", " ")
    return let(regexp_extract_all(spaced, lit(f" {window}"), 1), covered)


def _duplicate_window_positions(windows: Column) -> Column:
    """The places, in order and some twice, of the windows that equal a neighbour once all are sorted."""

    def tied(ordered: Column) -> Column:
        later = F.filter(
            sequence(lit(1), size(ordered) - 1),
            lambda at: ordered[at].text == ordered[at - 1].text,
        )
        return flatten(
            transform(later, lambda at: array(ordered[at - 1].place, ordered[at].place))
        )

    numbered = transform(
        windows,
        lambda window, place: struct(window.alias("text"), place.alias("place")),
    )
    return sort_array(let(sort_array(numbered), tied))


def _count_covered_words(places: Column) -> Column:
    """Each window covers the words up to the next one, or else all its own."""
    steps = transform(
        places, lambda place, at: least(get(places, at + 1) - place, lit(REPEAT_WINDOW))
    )
    return aggregate(steps, lit(0), lambda total, step: total + step)


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": _match_counter(WORD_PATTERN),
    "word_chars": _count_word_chars,
    "n_symbols": _match_counter(_SYMBOL_PATTERN),
    "n_capitals": _match_counter(r"\p{Lu}"),
    "n_garbled": _match_counter(r"[\x00-\x08\x0E-\x1F�]"),
    "n_letterless_words": _count_non_alpha_words,
    "n_lines": _matching_line_counter(WORD_PATTERN),
    "n_bullet_lines": _matching_line_counter(_BULLET_LINE_PATTERN),
    "n_ellipsis_lines": _matching_line_counter(_ELLIPSIS_LINE_PATTERN),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}
