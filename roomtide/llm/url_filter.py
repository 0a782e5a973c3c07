"""Allow or block URLs using glob rules, evaluated together by a bit-parallel automaton."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomtide.llm.frames import valid_utf8_text, with_computed_columns
from roomtide.llm.glob_automaton import GlobAutomaton

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_MAX_SUFFIX_LABELS = 3


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`.

    In both `host` and `path`, `*` matches any sequence of characters and `?` matches a single character.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or "#" in self.name:
            raise ValueError(f"not a rule: {self.verdict} {self.name}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob over canonical URLs (`.host#path`). Neither part can contain `#`, so no wildcard crosses it."""
        return f"*.{self.host.encode().lower().decode()}#{self.path}*"

    @property
    def ending(self) -> str:
        """The domain suffix shared by all matching hosts, as complete dot-prefixed labels. May be empty."""
        labels = re.split(r"[*?]", self.glob.partition("#")[0])[-1].split(".")[1:]
        return "".join(f".{label}" for label in labels[-_MAX_SUFFIX_LABELS:])


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's `host` and `path`, the winning `rule` (formatted as its host and path), and the `verdict`.

    The host extends from the first `://` to the next `/`, `?`, `#` or the end, and is ASCII-lowercased; the path
    extends from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`. The matching rule with
    the most characters other than `*` wins; ties go to a block rule, then to the rule listed first. If no rule matches,
    `rule` is null and the verdict is `default`.

    The number of rules is unlimited. Every task receives all the bitmasks, about 200 bytes per rule, but a URL is only
    checked against the mask banks holding rules for its host's suffixes or for hosts that end in a wildcard.

    Rows of any length are evaluated independently without a shuffle, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, unless an output column of the same name replaces them.
    """
    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name.replace("*", "")), rule.verdict != BLOCK),
    )
    automaton = GlobAutomaton(
        [rule.glob for rule in ranked_rules], [rule.ending for rule in ranked_rules]
    )
    suffix_label_counts = {
        suffix.count(".") for suffix in automaton.keys.to_pylist() if suffix
    }
    rule_names = pa.array([None, *(rule.name for rule in ranked_rules)], pa.string())
    verdicts = pa.array([default, *(rule.verdict for rule in ranked_rules)])

    def match_urls(urls: pa.Array) -> list[pa.Array]:
        host, path = (
            part.fill_null("")
            for part in pc.extract_regex(
                urls.cast(pa.string()), _URL_PARTS_PATTERN
            ).flatten()
        )
        host = pc.ascii_lower(host)
        dotted_host = pc.binary_join_element_wise(".", host, "")
        suffixes = (
            pc.extract_regex(dotted_host, rf"(?P<end>(?:\.[^.]*){{{n}}})$").flatten()[0]
            for n in suffix_label_counts
        )
        rule_idx = automaton.first_matches(
            pc.binary_join_element_wise(dotted_host, path, "#"), *suffixes
        )
        return [host, path, rule_names.take(rule_idx + 1), verdicts.take(rule_idx + 1)]

    return with_computed_columns(
        pages,
        valid_utf8_text(url_col),
        match_urls,
        "host string, path string, rule string, verdict string",
    )
