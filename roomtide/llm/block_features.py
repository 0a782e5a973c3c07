"""Extract numeric features for each text block of a page: word and link statistics, and HTML tag structure."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, compress

import numpy as np

from roomtide.llm.html_blocks import Block, Element

# A block's box is its container element, and the outer box is the nearest ancestor container with more blocks.
# A box's share is the number of unlinked words directly in it, relative to the maximum over all boxes on the page.
# Side content (`in_side`) is excluded from the box-level and page-level statistics.
TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "box_share",
    "box_link_density",
    "box_first_words",
    "outer_box_share",
)
# A box's heading is that of its first block. The top heading is the page's highest-ranked one. `levels_up` counts the
# boxes from it up to its lowest common ancestor with the block, and `levels_down` those from there down to the block.
TAG_FEATURES = (
    "heading",
    "is_paragraph",
    "is_list_item",
    "is_loose_text",
    "box_blocks",
    "box_heading",
    "box_is_section",
    "outer_box_heading",
    "landmark_is_header",
    "landmark_is_form",
    "in_side",
    "in_main",
    "in_article",
    "in_top_article",
    "beside_top_article",
    "in_later_article",
    "page_has_article",
    "top_heading",
    "before_top_heading",
    "levels_up",
    "levels_down",
)
FEATURES = TEXT_FEATURES + TAG_FEATURES


def block_features(blocks: list[Block]) -> np.ndarray:
    """Return one row of `FEATURES` per block. Runs in time linear in the page size, regardless of nesting depth."""
    if not blocks:
        return np.empty((0, len(FEATURES)))
    padded_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    in_side = [block.in_side for block in blocks]
    word_counts = [
        0 if is_aside else block.words for block, is_aside in zip(blocks, in_side)
    ]
    unlinked_counts = [
        words * (1 - block.link_density) for block, words in zip(blocks, word_counts)
    ]
    unlinked_cumsum = [0, *accumulate(unlinked_counts)]
    words_cumsum = [0, *accumulate(word_counts)]
    unlinked_by_box: dict[Element, float] = defaultdict(float)
    for block, words in zip(blocks, unlinked_counts):
        unlinked_by_box[block.element.box] += words
    block_counts = Counter(block.element.box for block in blocks)
    max_unlinked = max(*unlinked_by_box.values(), 1)
    outer_box = cache(_outer_container)
    first_article = next(
        filter(
            None, (block.element.article for block in compress(blocks, word_counts))
        ),
        None,
    )
    top_index = max(
        range(len(blocks)), key=lambda i: (not in_side[i], *_heading_rank(blocks[i]))
    )
    ancestor_depths = _common_ancestor_depths(blocks, top_index)

    def link_density(box: Element) -> float:
        words = words_cumsum[box.end] - words_cumsum[box.first]
        return round(
            1 - (unlinked_cumsum[box.end] - unlinked_cumsum[box.first]) / max(words, 1),
            6,
        )

    def extract_features(i: int, block: Block) -> tuple:
        element = block.element
        box = block.element.box
        landmark = block.element.landmark
        return (
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            unlinked_by_box[box] / max_unlinked,
            link_density(box),
            blocks[box.first].words,
            unlinked_by_box[outer_box(box)] / max_unlinked,
            block.heading,
            element.tag == "p",
            element.tag == "li",
            element is box,
            block_counts[box],
            blocks[box.first].heading,
            box.tag == "section",
            blocks[outer_box(box).first].heading,
            landmark.tag == "header",
            landmark.tag == "form",
            in_side[i],
            element.main is not None,
            element.article is not None,
            element.article is blocks[top_index].element.article is not None,
            blocks[top_index].element.article not in (None, element.article),
            element.article not in (None, first_article),
            first_article is not None,
            blocks[top_index].heading,
            i < top_index,
            ancestor_depths[top_index] - ancestor_depths[i],
            element.depth - ancestor_depths[i],
        )

    return np.array(
        [extract_features(i, block) for i, block in enumerate(blocks)], float
    )


def _heading_rank(block: Block) -> tuple[float, bool]:
    """Return the sort key for the top heading. A linked heading ranks below an unlinked one a level lower."""
    return (
        block.heading * (1 - block.link_density / 4),
        block.element.article is not None,
    )


def _outer_container(box: Element) -> Element:
    outer = box
    while outer.parent and outer.end - outer.first == box.end - box.first:
        outer = outer.parent.box
    return outer


def _common_ancestor_depths(blocks: list[Block], target_index: int) -> list[int]:
    """For each block, return the depth of the innermost box that contains both it and the target block."""
    depths = [0] * len(blocks)
    first = target_index
    end = target_index
    box = blocks[target_index].element.box
    while box.parent:
        for i in (*range(box.first, first), *range(end, box.end)):
            depths[i] = box.depth
        first = box.first
        end = box.end
        box = box.parent.box
    return depths
