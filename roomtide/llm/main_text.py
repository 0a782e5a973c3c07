"""Extract the main article text from web pages.

Based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (WSDM 2010). A page is flattened
into text blocks, and a decision tree classifies each as content or boilerplate using the word count and link density
of the block and its neighbours, plus simple tag features. Both the tree and the class names and ids that indicate
boilerplate are learned from labelled data.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from roomtide.llm.block_features import FEATURES, block_features
from roomtide.llm.decision_tree import Split, predict, fit_tree
from roomtide.llm.frames import valid_utf8_text, with_computed_columns
from roomtide.llm.html_blocks import Name, text_blocks
from roomtide.llm.labelled_pages import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"

# A name indicates boilerplate if, among the elements that have it:
# count without main text > threshold * (count with main text + 1).
_BOILERPLATE_ODDS_THRESHOLD = 2


@dataclass(frozen=True)
class BoilerplateNames:
    """Element names that indicate boilerplate in the training pages, and the vocabulary of words in those names."""

    names: frozenset[Name]
    words: frozenset[str]

    def __call__(self, name: Name) -> bool:
        """Return whether `name` is a known name, or combines one with only known words, as in "ad-container"."""
        return (
            name in self.names
            or self.words.issuperset(name)
            and any((word,) in self.names for word in name)
        )


@dataclass(frozen=True)
class BlockClassifier:
    is_telling: BoilerplateNames
    tree: Split | bool

    def main_text(self, html: str) -> str:
        blocks = text_blocks(html, self.is_telling)
        feature_rows = block_features(blocks).tolist()
        return BLOCK_SEPARATOR.join(
            block.text
            for block, row in zip(blocks, feature_rows)
            if predict(self.tree, row)
        )


def fit_block_classifier(
    labelled_df: DataFrame | None = None,
    *,
    max_pages: int = 1500,
    depth: int = 40,
    features: Sequence[str] = FEATURES
) -> BlockClassifier:
    """Fit a block classifier on a DataFrame of `html` and main `text`, or on the built-in training set by default.

    At most `max_pages` rows are sampled by hash, and the tree only uses `features`. Rows with a null are skipped.
    Label ties resolve to keeping the block, and an empty training set produces a classifier that keeps every block.
    """
    if labelled_df is None:
        return _fit_default_classifier(max_pages, depth, tuple(features))
    pages = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .take(max_pages)
    )
    return _fit_classifier(pages, depth, features)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, *, html: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's content blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block, including line breaks, is collapsed to one space.
    Null pages and pages with no content blocks produce an empty string. Pages are parsed in full, however long or
    malformed.

    No shuffle is performed. Duplicate rows are preserved, empty input produces empty output, and existing columns pass
    through, except `text`, which is overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                (classifier.main_text(page.as_py() or "") for page in batch),
                pa.string(),
            )
        ]

    return with_computed_columns(
        pages, valid_utf8_text(html), extract_batch, "text string"
    )


@cache
def _fit_default_classifier(
    pages: int, depth: int, features: tuple[str, ...]
) -> BlockClassifier:
    return _fit_classifier(generate_labelled_pages(pages), depth, features)


def _fit_classifier(
    pages: Sequence[tuple[str, str]], depth: int, features: Sequence[str]
) -> BlockClassifier:
    is_boilerplate_name = _learn_boilerplate_names(pages)
    feature_matrices = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, text in pages:
        blocks, content_texts = text_blocks(html, is_boilerplate_name), set(
            text.split(BLOCK_SEPARATOR)
        )
        feature_matrices.append(block_features(blocks))
        labels.extend(block.text in content_texts for block in blocks)
    masked_features = np.concatenate(feature_matrices) * np.isin(FEATURES, features)
    return BlockClassifier(
        is_boilerplate_name, fit_tree(masked_features, np.array(labels, bool), depth)
    )


def _learn_boilerplate_names(pages: Sequence[tuple[str, str]]) -> BoilerplateNames:
    scores = Counter()
    for html, text in pages:
        contains_main_text = {}
        for block in sorted(
            text_blocks(html, lambda name: True),
            key=lambda block: block.text not in text,
        ):
            element = block.element
            while element and element not in contains_main_text:
                contains_main_text[element], element = (
                    block.text in text,
                    element.parent,
                )
        for element, is_content in contains_main_text.items():
            scores.update(
                dict.fromkeys(
                    element.names, -_BOILERPLATE_ODDS_THRESHOLD if is_content else 1
                )
            )
    names = frozenset(
        name for name in scores if scores[name] > _BOILERPLATE_ODDS_THRESHOLD
    )
    return BoilerplateNames(names, frozenset().union(*names))
