"""Numeric parsers for page text. They return null if the text has no number or the value overflows its type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    lit,
    md5,
    regexp_replace,
    rint,
    substring,
    substring_index,
    transform,
    when,
)

from roomtide.functions.binding import let
from roomtide.functions.text import (
    all_matches,
    first_match,
    replace_each,
    second_last_word,
)

# `all_digits` drops the decimal point, which inflates prices with cents by this factor.
MISREAD_PRICE_FACTOR = 100


def whole_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a string that contains only digits."""
    return first_match(text, r"\A[0-9]+\z").try_cast(data_type)


def first_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse the first sequence of digits: "US$1,234.50" returns 1."""
    return first_match(text, "[0-9]+").try_cast(data_type)


def all_digits(text: Column | str) -> Column:
    """Parse all digits as one number, which is how stored prices are parsed: "US$1,234.50" returns 123450."""
    return whole_number(regexp_replace(text, "[^0-9]+", ""))


def decimal_price(text: Column | str) -> Column:
    """Parse the exact price: "US$1,234.50" returns 1234.50. Text with more than one dot returns null."""
    digits_and_dots = regexp_replace(text, "[^0-9.]+", "")
    return first_match(
        digits_and_dots, r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
    ).try_cast("decimal(12,2)")


def max_persons(text: Column | str) -> Column:
    """Parse the largest number after the last colon: "Rate 7: guests: 1 - 3" returns 3."""
    digit_groups = all_matches(substring_index(text, ":", -1), "[0-9]+")
    return let(
        transform(digit_groups, lambda digits: digits.try_cast("int")),
        lambda numbers: when(
            forall(numbers, lambda number: number.isNotNull()), array_max(numbers)
        ),
    )


def review_count(text: Column | str) -> Column:
    """Parse the review count from text ending in a phrase such as "1,234 reviews"."""
    return whole_number(replace_each(second_last_word(text), {",": ""}), "int")


def deterministic_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a uniform value in [0, 1) that is stable across task retries and repartitioning."""
    digest = md5(concat_ws("|", *keys, lit(seed)))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def clamp_room_count(estimate: Column, capacity: Column | str) -> Column:
    """Round an estimate half to even and clamp it to [0, capacity], treating a null capacity as 0."""
    return least(greatest(rint(estimate), lit(0)), coalesce(capacity, lit(0))).cast(
        "int"
    )
