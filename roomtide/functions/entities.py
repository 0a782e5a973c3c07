"""Decoding of HTML entities such as `&amp;` and `&#x27;`."""

import zlib
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    conv,
    crc32,
    format_string,
    lit,
    regexp_extract,
    split,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from roomtide.functions.binding import let
from roomtide.functions.text import all_matches, first_match

# Named entities are bucketed by CRC32 into short delimited strings. With a map literal, Spark would do a linear
# scan per lookup and serialize thousands of small objects to every task.
_NUM_BUCKETS = 128
_NAME_END = "\x01"
_ENTRY_END = "\x02"
_BUCKET_END = "\x03"


def _build_entity_lookup() -> str:
    buckets = [_ENTRY_END] * _NUM_BUCKETS
    for name, character in html5.items():
        buckets[
            zlib.crc32(f"&{name}".encode()) % _NUM_BUCKETS
        ] += f"&{name}{_NAME_END}{character}{_ENTRY_END}"
    return _BUCKET_END.join(buckets)


_ENTITY_LOOKUP = _build_entity_lookup()

# Numeric entities 128 to 159 map to the corresponding Windows-1252 characters.
_WINDOWS_1252 = bytes(range(128, 160)).decode("cp1252", "ignore")
_CONTROL_CHARACTERS = _WINDOWS_1252.encode("cp1252").decode("latin-1")

_ENTITY = "&(?:#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++;)"
_ENTITY_WITHOUT_SEMICOLON = "&(?:{})".format(
    "|".join(name for name in html5 if not name.endswith(";"))
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode HTML entities. With `in_attribute`, query parameters such as `&copy=1` are left unchanged."""
    unterminated_pattern = _ENTITY_WITHOUT_SEMICOLON + (
        "(?![=A-Za-z0-9])" if in_attribute else ""
    )

    def decode(value: Column) -> Column:
        tokens = all_matches(value, f"[^&]+|{_ENTITY}|{unterminated_pattern}|&")
        return when(
            value.contains("&"), array_join(transform(tokens, _decode_token), "")
        ).otherwise(value)

    return let(text, decode)


def _decode_token(piece: Column) -> Column:
    bucket = split(lit(_ENTITY_LOOKUP), _BUCKET_END)[crc32(piece) % _NUM_BUCKETS]
    bucket_suffix = call_function(
        "substring_index", bucket, concat(piece, lit(_NAME_END)), lit(-1)
    )
    replacement = substring_index(bucket_suffix, _ENTRY_END, 1)
    return (
        when(~piece.startswith("&"), piece)
        .when(
            piece.startswith("&#"), let(_parse_code_point(piece), _code_point_to_char)
        )
        .otherwise(
            let(
                replacement,
                lambda character: when(character == "", piece).otherwise(character),
            )
        )
    )


def _parse_code_point(entity: Column) -> Column:
    hex_code_point = conv(
        regexp_extract(entity, r"[xX]0*([0-9A-Fa-f]{1,6})\b", 1), 16, 10
    )
    return coalesce(first_match(entity, "(?<=#)[0-9]+"), hex_code_point).try_cast("int")


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    printable = translate(character, _CONTROL_CHARACTERS, _WINDOWS_1252)
    return when(is_valid, printable).otherwise("\N{REPLACEMENT CHARACTER}")
