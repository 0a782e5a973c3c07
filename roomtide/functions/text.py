"""String cleaning helpers. Whitespace always means Unicode whitespace, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    try_element_at,
)

# Characters with the Unicode White_Space property, as a character set and as a regex.
_WHITESPACE_CODE_POINTS = (
    0x20,
    *range(0x09, 0x0E),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
SPACE = r"\p{IsWhite_Space}"

# Placeholder shown in reports for a missing location.
UNKNOWN = "unknown"


def trim(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    return first_match(text, f"(?s)[^{SPACE}](?:.*[^{SPACE}])?")


def is_blank(text: Column | str) -> Column:
    """Check for null, empty or whitespace-only text. Cheaper than a full trim, as it only scans leading whitespace."""
    return coalesce(ltrim(text, lit(WHITE_SPACE)) == "", lit(True))


def label(text: Column | str) -> Column:
    """Normalize a location or amenity into a grouping key: trimmed, lowercased and null if blank."""
    return lower(trim_to_null(text))


def plain_name(text: Column | str) -> Column:
    """Normalize a room name by trimming, lowercasing and collapsing whitespace."""
    return regexp_replace(lower(trim(text)), f"{SPACE}+", " ")


def second_last_word(text: Column | str) -> Column:
    """Return the second-to-last word, such as the number in "... of 3 nights" or "1,234 reviews"."""
    return try_element_at(split(trim(text), f"{SPACE}+"), lit(-2))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first regex match, or null. Avoids `regexp_substr`, which would evaluate `text` twice."""
    return get(all_matches(text, pattern), 0)


def all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def replace_each(text: Column | str, replacements: dict[str, Column | str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
