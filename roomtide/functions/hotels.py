"""Parsers for hotel attributes: address, property type, coordinates, guest score and photo lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from roomtide.functions.binding import let
from roomtide.functions.text import SPACE, all_matches, first_match, replace_each, trim

# Title keywords that determine the property type. Later entries take precedence.
PROPERTY_TYPES = ("Villa", "Villas", "Guesthouse", "Homestay", "Bungalows", "Resort")
DEFAULT_PROPERTY_TYPE = "Hotel"

STORED_PHOTO_SIZE = "max500"

_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?"


def split_address(address: Column | str, always_postcode: bool = False) -> Column:
    """Parse an address into a struct of street, postcode, city and country, all empty if it has under three parts.

    If the part before the country has several words, the first is the postcode as long as it contains a digit.
    `always_postcode` skips the digit check, matching how the hotel table has always been populated.
    """

    def build_address(parts: Column) -> Column:
        locality = try_element_at(parts, lit(-2))
        first_word = substring_index(locality, " ", 1)
        has_postcode = locality.contains(" ") & (
            lit(always_postcode) | first_word.rlike("[0-9]")
        )
        fields = {
            "street": array_join(
                F.filter(parts, lambda _, index: index < size(parts) - 2), ", "
            ),
            "postcode": when(has_postcode, first_word).otherwise(""),
            "city": when(
                has_postcode, substr(locality, length(first_word) + 2)
            ).otherwise(locality),
            "country": try_element_at(parts, lit(-1)),
        }
        return struct(
            *(
                when(size(parts) >= 3, value).otherwise("").alias(name)
                for name, value in fields.items()
            )
        )

    return let(split(address, ", "), build_address)


def property_type(title: Column, breadcrumb: Column) -> Column:
    """Infer a (`property_type`, `basis`) struct from a title keyword, or else a breadcrumb such as "All lodges"."""
    title_keyword = coalesce(
        *(when(title.contains(word), word) for word in reversed(PROPERTY_TYPES))
    )
    category = regexp_extract(breadcrumb, rf"All{SPACE}++([^\n]+)", 1)
    capitalized = concat(upper(left(category, lit(1))), lower(substr(category, lit(2))))

    def build_result(value: Column | str, basis: str) -> Column:
        return struct(lit(value).alias("property_type"), lit(basis).alias("basis"))

    return (
        when(title_keyword.isNotNull(), build_result(title_keyword, "title"))
        .when(category != "", build_result(capitalized, "breadcrumb"))
        .otherwise(build_result(DEFAULT_PROPERTY_TYPE, "default"))
    )


def position(coordinates: Column) -> Column:
    """Parse "lat,lng" into a (latitude, longitude) struct; null if malformed, out of range or the placeholder 0,0."""

    def validate_coordinates(pair: Column) -> Column:
        latitude = get(pair, 0)
        longitude = get(pair, 1)
        is_valid = (
            (F.abs(latitude) <= 90)
            & (F.abs(longitude) <= 180)
            & ((latitude != 0) | (longitude != 0))
        )
        return when(
            is_valid, struct(latitude.alias("latitude"), longitude.alias("longitude"))
        )

    padded_number = f"{SPACE}*+{_NUMBER}{SPACE}*+"
    numbers = when(
        coordinates.rlike(rf"\A{padded_number},{padded_number}\z"),
        all_matches(coordinates, _NUMBER),
    )
    return let(numbers.try_cast("array<double>"), validate_coordinates)


def guest_score(text: Column | str) -> Column:
    """Parse a score from 0 to 10, accepting a dot or comma as the decimal separator."""
    number = first_match(
        replace_each(trim(text), {",": "."}), rf"\A{_NUMBER}\z"
    ).try_cast("double")
    return let(number, lambda score: when(score.between(0, 10), score))


def image_list(images: Column) -> Column:
    """Parse a photo list stored as either "a,b" or "['a', 'b']" into an array. Never returns null."""
    entries = when(
        images.startswith("["), all_matches(images, "'([^']*)'", 1)
    ).otherwise(split(coalesce(images, lit("")), ","))
    return F.filter(
        transform(entries, lambda entry: trim(entry)), lambda entry: entry != ""
    )


def format_list_string(items: Column | str) -> Column:
    """Serialize an array to the stored format "['a', 'b']"."""
    quoted = transform(items, lambda item: concat(lit("'"), item, lit("'")))
    return concat(lit("["), array_join(quoted, ", "), lit("]"))


def resize_image_urls(urls: Column, *sizes: str) -> Column:
    """Replace the given sizes in photo URLs with `STORED_PHOTO_SIZE`."""
    return transform(
        urls, lambda url: replace_each(url, dict.fromkeys(sizes, STORED_PHOTO_SIZE))
    )
