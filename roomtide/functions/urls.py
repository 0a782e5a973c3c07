"""Column functions for normalising hotel links and building the URLs that the collector fetches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    instr,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
)

from roomtide.functions.binding import let
from roomtide.functions.text import replace_each

LINK_KEY_LENGTH = 255
SEARCH_URL_PREFIX = "https://www.stays.example/searchresults.en-gb.html?nflt="

# A query string cannot contain "#", so these placeholders cannot collide with a link's own parameters.
_CHECKIN_SLOT, _CHECKOUT_SLOT = "#checkin", "#checkout"

# Query parameters set on every hotel page request.
PROBE_PARAMETERS = {
    "group_adults": "1",
    "no_rooms": "1",
    "group_children": "0",
    "checkin": _CHECKIN_SLOT,
    "checkout": _CHECKOUT_SLOT,
    "selected_currency": "USD",
}


def strip_query(link: Column | str) -> Column:
    return substring_index(link, "?", 1)


def link_key(link: Column | str) -> Column:
    """Return the link prefix used as the unique key in stored tables. The link itself is never truncated."""
    return substring(link, 1, LINK_KEY_LENGTH)


def localise_link(link: Column | str) -> Column:
    """Return the link to the English version of the page."""
    return replace_each(link, {".html": ".en-gb.html"})


def listing(link: Column | str) -> Column:
    """Return the canonical listing URL, without the query string, fragment or language suffix."""
    return regexp_replace(
        strip_query(substring_index(link, "#", 1)), r"\.en-gb\.html\z", ".html"
    )


def photo_name(url: Column | str) -> Column:
    """Return a photo's file name, which is the same for every image size."""
    return substring_index(strip_query(url), "/", -1)


def query_pairs(link: Column | str) -> Column:
    """Return the undecoded "name=value" pairs of a link's query string, skipping those without a value."""
    query = regexp_extract(link, r"\A[^?#]*\?([^#]*)", 1)
    return F.filter(split(query, "&"), lambda pair: pair.rlike(r"(?s)\A[^=]*=."))


def pair_name(pair: Column | str) -> Column:
    return substring_index(pair, "=", 1)


def pair_value(pair: Column | str) -> Column:
    return substr(pair, instr(pair, "=") + 1)


def query_param(link: Column | str, name: str) -> Column:
    """Return the first value of a query parameter, percent-decoded."""
    matching_pairs = F.filter(
        query_pairs(link), lambda pair: percent_decode(pair_name(pair)) == name
    )
    return let(get(matching_pairs, 0), lambda pair: percent_decode(pair_value(pair)))


def percent_decode(text: Column | str) -> Column:
    """Decode a query parameter name or value. An unescaped "%" is preserved, and invalid UTF-8 becomes U+FFFD."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java treats an encoded surrogate as one invalid sequence, whereas browsers treat it as three invalid bytes.
    return url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def percent_encode(text: Column | str) -> Column:
    """Percent-encode everything except ASCII letters, digits and "_.-~/"."""
    return replace_each(
        url_encode(text), {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}
    )


def search_url(search_filter: Column | str, offset: Column) -> Column:
    return concat(
        lit(SEARCH_URL_PREFIX),
        percent_encode(search_filter),
        lit("&offset="),
        offset.cast("string"),
    )


def probe_template(link: Column | str) -> Column:
    """Build the date-independent parts of `probe_url`, so they can be computed once per hotel instead of per night."""

    def merge_query_pairs(link_pairs: Column) -> Column:
        probe_pairs = array(
            *(lit(f"{name}={value}") for name, value in PROBE_PARAMETERS.items())
        )
        overrides = map_from_arrays(lit(list(PROBE_PARAMETERS)), probe_pairs)
        overridden = transform(
            link_pairs,
            lambda pair: coalesce(try_element_at(overrides, pair_name(pair)), pair),
        )
        return let(
            concat(overridden, probe_pairs),
            lambda pairs: F.filter(
                pairs,
                lambda pair, i: ~array_contains(probe_pairs, pair)
                | (array_position(pairs, pair) == i + 1),
            ),
        )

    return struct(
        regexp_extract(link, r"\A[^?#]*", 0).alias("page"),
        array_join(let(query_pairs(link), merge_query_pairs), "&").alias("query"),
        regexp_extract(link, r"(?s)\A[^#]*(#.+)", 1).alias("fragment"),
    )


def fill_template(template: Column, checkin: Column, checkout: Column) -> Column:
    dates = {
        _CHECKIN_SLOT: checkin.cast("string"),
        _CHECKOUT_SLOT: checkout.cast("string"),
    }
    return concat(
        template["page"],
        lit("?"),
        replace_each(template["query"], dates),
        template["fragment"],
    )


def probe_url(link: Column | str, checkin: Column, checkout: Column) -> Column:
    """Build the hotel page URL for one stay.

    Existing query parameters keep their order. Any that are in `PROBE_PARAMETERS` are overridden at their first
    occurrence, and the remaining probe parameters are appended.
    """
    return let(
        probe_template(link),
        lambda template: fill_template(template, checkin, checkout),
    )
