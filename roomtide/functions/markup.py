"""HTML parsing with built-in Spark expressions, so that page content stays in the JVM.

Spark's XPath functions require well-formed XML, which the pages are not. `clean` first removes anything that
could be mistaken for a tag; the other functions take its output, or a substring of it, and match tags by regex.
An *element* here is markup that begins with a start tag. It may extend past the matching end tag.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat,
    get,
    left,
    lit,
    locate,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from roomtide.functions.binding import let
from roomtide.functions.entities import decode_entities
from roomtide.functions.text import all_matches, replace_each, trim_to_null

# From the HTML standard: raw text elements, void elements, and elements that implicitly close an open paragraph.
_RAW_TEXT_TAGS = "script|style|textarea|title"
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|details|div|dl|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|"
    "ol|p|pre|section|table|ul"
)
_CONTAINER_TAGS = f"{_BLOCK_TAGS.replace('|p|', '|')}|body|caption|dd|dt|html|tbody|td|tfoot|th|thead|tr"

# Repeated groups below are possessive to avoid stack overflows: Java matches those iteratively, others recursively.
_ANY_NAME = r"[a-z][^\s/>]*+"
_NAME_END = r"(?=[\s/>])"
# A complete attribute, and the value after an attribute name (double-quoted, single-quoted, unquoted or missing).
_ATTRIBUTE = r"""[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?"""
_VALUE = r"""(?:\s*=\s*["']?+)?+((?<=")[^"]*|(?<=')[^']*|(?<=[=\s])[^\s>]*|)"""
# A tag that needs no cleaning: lowercase name and quoted values without angle brackets. Covers nearly all tags.
_WELL_FORMED_TAG = (
    rf"<(?:/[a-z][a-z0-9]*|(?!{_RAW_TEXT_TAGS})[a-z][a-z0-9]*"
    r"""(?:[\s/][^<>=]*(?:=(?:"[^"<>]*"|'[^'<>]*')[^<>=]*)*+)?+)>"""
)
# Any other tag, a comment or declaration, and a raw text element. Each may be truncated at the end of the page.
_ANY_TAG = r"""</?[A-Za-z](?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+>?"""
_COMMENT = r"<!--(?:-?>|[^-]*(?:-(?!-!?>)[^-]*)*+[^>]*>?)|<[!?][^>]*>?"
# A self-closing raw text element, as found in SVG icons, has no content.
_SELF_CLOSING = rf"(?:[\s/]*+{_ATTRIBUTE})*+[\s/]*+(?<=/)>"
_RAW_ELEMENT = rf"<((?i:{_RAW_TEXT_TAGS})){_NAME_END}(?!{_SELF_CLOSING})[^<]*(?:<(?!/(?i:\1){_NAME_END})[^<]*)*+[^>]*>?"

# Replaces removed markup so that adjacent text nodes are not merged.
_PLACEHOLDER_TAG = "<!>"
_TOKEN = "<[^>]*+>|[^<]++"
_TOKENS_PER_CHUNK = 256


def start_tag(name: str | None, *classes: str, having: str = "", **values: str) -> str:
    """Build a regex matching a start tag by name (None for any), classes, a required attribute and attribute values.

    Underscores in the keyword names of `values` are converted to hyphens.
    """
    conditions = [_attribute_prefix_pattern(having)] if having else []
    for escaped in map(re.escape, classes):
        class_pattern = rf"""(?:"(?:[^"]*\s)?{escaped}[\s"]|'(?:[^']*\s)?{escaped}[\s']|{escaped}[\s>])"""
        conditions.append(
            rf"{_attribute_prefix_pattern('class')}\s*=\s*{class_pattern}"
        )
    for attribute_name, value in values.items():
        escaped = re.escape(value)
        value_pattern = rf"""(?:"{escaped}"|'{escaped}'|{escaped}[\s>])"""
        conditions.append(
            rf"{_attribute_prefix_pattern(attribute_name.replace('_', '-'))}\s*=\s*{value_pattern}"
        )
    lookaheads = (
        "".join(f"(?={condition})" for condition in (r"[\s/]", *conditions))
        if conditions
        else _NAME_END
    )
    return f"<{name or _ANY_NAME}{lookaheads}[^>]*>"


def start_tag_with_value(name: str, attribute_name: str) -> str:
    """Build a regex matching a start tag that has a non-empty value for the given attribute."""
    return rf"""<{name}(?=[\s/])(?={_attribute_prefix_pattern(attribute_name)}\s*=\s*+(?!""|''|>))[^>]*>"""


def clean(html: Column | str) -> Column:
    """Normalize HTML: strip comments and raw text elements, lowercase tag names and escape any non-tag `<`."""

    def clean_segment(segment: Column) -> Column:
        tag_prefix = lower(regexp_extract(segment, r"\A</?[^\s/>]+", 0))
        escaped_attrs = replace_each(
            regexp_extract(segment, r"(?s)\A<[^\s/>]++(.*)>\z", 1),
            {"<": "&lt;", ">": "&gt;"},
        )
        return (
            when(segment.rlike(rf"\A(?:[^<]|{_WELL_FORMED_TAG})"), segment)
            .when(segment == "<", "&lt;")
            .when(
                segment.rlike(rf"\A<(?:[!?]|(?i:{_RAW_TEXT_TAGS}){_NAME_END})")
                | ~segment.endswith(">"),
                _PLACEHOLDER_TAG,
            )
            .otherwise(concat(tag_prefix, escaped_attrs, lit(">")))
        )

    # Consecutive well-formed tags and text match as one segment, so each page produces only a few.
    segments = all_matches(
        html,
        f"(?:{_WELL_FORMED_TAG}[^<]*)++|[^<]+|{_COMMENT}|{_RAW_ELEMENT}|{_ANY_TAG}|<",
    )
    return array_join(transform(segments, clean_segment), "")


def first_tag(markup: Column | str, tag_pattern: str) -> Column:
    """Return the first matching start tag, or an empty string if there is none."""
    return regexp_extract(markup, tag_pattern, 0)


def element(markup: Column | str, tag_pattern: str) -> Column:
    """Return the first element whose start tag matches, or an empty string if there is none."""
    return regexp_extract(markup, f"{tag_pattern}(?s:.*)", 0)


def elements(markup: Column | str, name: str) -> Column:
    """Return all elements with the given tag name, each extending to the start of the next."""
    segments = F.filter(
        split(markup, f"<{name}{_NAME_END}"), lambda _, index: index > 0
    )
    return transform(segments, lambda segment: concat(lit(f"<{name}"), segment))


def last_element(markup: Column | str, name: str) -> Column:
    """Return the last element with the given tag name, ignoring the leading tag; empty if there is none."""
    return regexp_extract(markup, rf"(?s)\A.+(<{name}{_NAME_END}.*)", 1)


def substring_before(markup: Column | str, delimiter: str) -> Column:
    return split(markup, re.escape(delimiter), 2)[0]


def strip_trailing_text(markup: Column | str) -> Column:
    """Remove the text after the last tag, since in truncated markup it may be an incomplete value."""
    return regexp_extract(markup, r"(?s)\A.*<[^>]*>", 0)


def attribute(tag: Column, name: str) -> Column:
    """Return the decoded value of an attribute on the leading start tag of `tag`, or null if it is absent."""
    value = get(
        all_matches(
            tag, rf"\A<{_ANY_NAME}{_attribute_prefix_pattern(name)}{_VALUE}", 1
        ),
        0,
    )
    return decode_entities(value, in_attribute=True)


def attributes(tags: Column, name: str) -> Column:
    """Extract an attribute from each start tag in an array, skipping tags that lack it."""
    return F.filter(
        transform(tags, lambda tag: attribute(tag, name)),
        lambda value: value.isNotNull(),
    )


def text_element(markup: Column | str, tag_pattern: str) -> Column:
    """Return only the prefix of the first matching `element` that `own_text` needs, which is usually very short."""
    return regexp_extract(markup, f"{tag_pattern}(?:[^<]+|(?s:.*))", 0)


def own_text(of: Column) -> Column:
    """Return an element's first direct text node, decoded and trimmed, or null if it is missing or blank."""

    def extract_first_text(markup: Column) -> Column:
        leading_text = regexp_extract(markup, r"\A(?:<[^>]*>)?+([^<]*)", 1)
        parsed_text = _walk(
            _tokenize(markup), _initial_parser_state(), gather="[^<]", only_first=True
        )["own"]
        return when(markup.rlike(r"\A<[^>]*><"), parsed_text).otherwise(leading_text)

    return trim_to_null(decode_entities(let(of, extract_first_text)))


def child_tags(parent: Column, name: str) -> Column:
    """Return the start tags of an element's direct children that have the given tag name."""

    def parse_chunk(state: Column, chunk: Column) -> Column:
        chunk_state = _walk(
            all_matches(chunk, _TOKEN),
            _parser_state(state["open"], lit(""), state["length"]),
            start_tag(name),
        )
        return let(
            chunk_state,
            lambda result: _parser_state(
                result["open"], concat(state["own"], result["own"]), result["length"]
            ),
        )

    # Collect tags in chunks, because the whole accumulator is copied at every step.
    chunks = all_matches(
        _truncate_at_end_tag(parent), f"(?:{_TOKEN}){{1,{_TOKENS_PER_CHUNK}}}+"
    )
    return all_matches(
        aggregate(chunks, _initial_parser_state(), parse_chunk)["own"], "<[^>]*>"
    )


def trim_to_element(of: Column) -> Column:
    """Remove any markup that follows the end of the element."""
    return let(
        of,
        lambda markup: left(
            markup, _walk(_tokenize(markup), _initial_parser_state())["length"]
        ),
    )


def is_closed(of: Column) -> Column:
    """Check whether the element exists and is closed within the markup."""
    return let(_walk(_tokenize(of), _initial_parser_state()), _is_element_closed)


def extract_flat_table(markup: Column | str, tag_pattern: str) -> Column:
    """Return the first matching table. Nested tables keep their content, but their row and cell tags are removed."""

    def append_segment(state: Column, segment: Column) -> Column:
        # A segment runs from the end of one table tag's name through the next table tag's "<" or "</".
        # The depth is 0 before the target table and null after it.
        depth = state["depth"] + when(state["markup"].endswith("/"), -1).otherwise(1)
        is_outside = depth.isNull() | (
            (state["depth"] == 0)
            & ~segment.rlike(rf"\A{tag_pattern.removeprefix('<table')}")
        )
        flattened = regexp_replace(
            segment, rf"</?t(?:head|body|foot|r|d|h){_NAME_END}[^>]*>", _PLACEHOLDER_TAG
        )
        content = when(depth == 0, ">").when(depth == 1, segment).otherwise(flattened)
        updated_markup = concat(state["markup"], lit("table"), content).alias("markup")
        return when(is_outside, state).otherwise(
            struct(when(depth > 0, depth).alias("depth"), updated_markup)
        )

    # Java's regex search is only fast when the pattern starts with a literal, hence the lookbehind.
    segments = split(markup, f"table(?<=</?table){_NAME_END}")
    return aggregate(
        segments,
        struct(lit(0).alias("depth"), lit("<").alias("markup")),
        append_segment,
    )["markup"]


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching through the attribute name. Other attributes are skipped whole, so values never match."""
    name_pattern = rf"(?i:{re.escape(name)})(?=[\s/>=])"
    return rf"(?:[\s/]*+(?!{name_pattern}){_ATTRIBUTE})*+[\s/]*{name_pattern}"


def _walk(
    tokens: Column,
    initial_state: Column,
    gather: str | None = None,
    only_first: bool = False,
) -> Column:
    """Parse tokens to the end of an element, tracking the stack of `open` tags innermost first, as in "<b><span>".

    `own` accumulates the direct text nodes and child start tags that match `gather`, and `length` counts the characters
    consumed. The state uses strings because Spark rebuilds it at every step, which would be very slow with arrays.
    """

    def consume_token(state: Column, token: Column) -> Column:
        bare_tag = concat(
            lit("<"), regexp_extract(token, r"\A</?([^\s/>]+)", 1), lit(">")
        )

        def update_state(stack: Column) -> Column:
            # An unmatched container end tag belongs to an ancestor, so it closes this element as well.
            # Any other unmatched end tag is ignored.
            closes_tag = stack.contains(bare_tag) | token.rlike(
                rf"\A</(?:{_CONTAINER_TAGS}){_NAME_END}"
            )
            pop_length = F.length(
                call_function("substring_index", stack, bare_tag, lit(1))
            ) + F.length(bare_tag)
            next_stack = (
                when((state["length"] > 0) & (stack == ""), stack)
                .when(
                    token.rlike(
                        rf"\A(?:[^<]|<!|</?(?:{_VOID_TAGS}){_NAME_END}|[^>]*/>)"
                    ),
                    stack,
                )
                .when(~token.startswith("</"), concat(bare_tag, stack))
                .when(closes_tag, substr(stack, pop_length + 1))
                .otherwise(stack)
            )
            collected = state["own"]
            if gather:
                should_collect = (
                    (stack != "")
                    & (locate("<", stack, 2) == 0)
                    & token.rlike(rf"\A{gather}")
                )
                collected = when(should_collect, concat(collected, token)).otherwise(
                    collected
                )
            return _parser_state(
                next_stack, collected, state["length"] + F.length(token)
            )

        ends_paragraph = state["open"].startswith("<p>") & token.rlike(
            rf"\A<(?:{_BLOCK_TAGS}){_NAME_END}"
        )
        stack = when(
            ends_paragraph, substr(state["open"], lit(len("<p>") + 1))
        ).otherwise(state["open"])
        is_done = (
            _is_element_closed(state) | (state["own"] != "")
            if only_first
            else _is_element_closed(state)
        )
        return when(is_done, state).otherwise(let(stack, update_state))

    return aggregate(tokens, initial_state, consume_token)


def _parser_state(open_tags: Column, collected: Column, length: Column) -> Column:
    return struct(
        open_tags.alias("open"), collected.alias("own"), length.alias("length")
    )


def _initial_parser_state() -> Column:
    return _parser_state(lit(""), lit(""), lit(0))


def _tokenize(of: Column) -> Column:
    return all_matches(_truncate_at_end_tag(of), _TOKEN)


def _truncate_at_end_tag(of: Column, max_depth: int = 6) -> Column:
    """Truncate after the end tag so `_walk` skips the rest of the page. No-op if the regex cannot find that tag."""
    content = other_tags = rf"[^<]*+(?:<(?!/?\1{_NAME_END})[^<]*)*+"
    for _ in range(max_depth):
        content = rf"{other_tags}(?:<\1{content}</\1>{other_tags})*+"
    return regexp_extract(of, rf"(?s)\A(?:<({_ANY_NAME}){content}</\1>|.*)", 0)


def _is_element_closed(walk: Column) -> Column:
    return (walk["length"] > 0) & (walk["open"] == "")
