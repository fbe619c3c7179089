"""Use a page's markup to find each element's container and detect boilerplate.

Tags such as ``nav`` and ``footer`` are treated as boilerplate, and so are reader comments. Any
other class or id is only a hint, which the text ratios of the element's subtree can outweigh.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from plumbline.llm.html_blocks import ADVERT_WORDS, HEADING_TAGS, Block, Element, Name

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_CONTAINER_TAGS = {"article", "div", "form", "main", "section", "td"}
# Final words of a class, id or role that indicate comments, a page header or other boilerplate.
_COMMENT_WORDS = {"comment", "commentlist", "comments", "replies"}
_HEADER_WORDS = {"header", "masthead"}
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | _COMMENT_WORDS
    | set(
        "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
        "copyright dialog discussion foot footer masthead menu menubar modal nav navbar navigation "
        "newsletter notice pagination popup promo recommended related reply share side sidebar signup "
        "social sponsor subscribe teaser toolbar topbar".split()
    )
)
# Generic words that can follow those without changing the meaning, as in "sidebar-left".
_GENERIC_WORDS = set(
    "area articles bar block body bottom box buttons container content form icons inner item items "
    "left links list main outer panel posts right section slot stories text thread top unit widget "
    "wrap wrapper".split()
)
# Words that mark a name as a modifier rather than a role, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = {"category", "has", "no", "tag", "topic", "with", "without"}
# Words that indicate main content, provided the element's names contain no other words.
_CONTENT_WORDS = {"article", "body", "content", "entry", "main", "post", "story"}
# Headings that start a comment section or an advert.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+((reader |user )?comments?|responses|replies|leave a (comment|reply)|kommentare"
    r"|commentaires|comentarios)[\d\W]*+",
    re.IGNORECASE,
)
_ADVERT_HEADING = re.compile(r"\W*+(advertisement|sponsored)\W*+", re.IGNORECASE)
_AMBIGUOUS_WEIGHT = 0.25


@dataclass(frozen=True)
class Setting:
    """An element's layout context and the ``weight`` of its text, which is 0 for boilerplate."""

    container: Element
    in_article: bool = False
    is_declared: bool = False
    weight: float = 1.0


@dataclass
class _BlockStats:
    """The ``first`` block in an element's subtree, and aggregates over all blocks in it."""

    first: Block
    prose_chars: int = 0
    link_chars: int = 0
    has_heading: bool = False
    has_headline: bool = False
    has_dense_prose: bool = False

    def add(self, other: _BlockStats) -> None:
        self.prose_chars += other.prose_chars
        self.link_chars += other.link_chars
        self.has_heading |= other.has_heading
        self.has_headline |= other.has_headline
        self.has_dense_prose |= other.has_dense_prose


def get_element_settings(
    blocks: Sequence[Block], is_dense: Sequence[bool]
) -> dict[Element, Setting]:
    """Return a `Setting` for each block's element and ancestors, in page order, parents first."""
    stats_by_element = _aggregate_block_stats(blocks, is_dense)
    comment_starts = _find_comment_sections(blocks)
    settings: dict[Element, Setting] = {}
    page_chars = sum(block.prose_chars for block in blocks)
    for element, stats in stats_by_element.items():
        parent_setting = settings.get(element.parent)
        if parent_setting is None or element.tag == "main":
            settings[element] = Setting(element, is_declared=bool(parent_setting))
            continue
        is_comment = element.number >= comment_starts.get(
            element.parent, element.number + 1
        )
        weight = (
            0
            if is_comment
            else _content_weight(element, stats, parent_setting.in_article, page_chars)
        )
        is_container = (
            weight < 1 or element.tag in _CONTAINER_TAGS
        ) and not parent_setting.in_article
        settings[element] = Setting(
            element if is_container else parent_setting.container,
            parent_setting.in_article or element.tag == "article",
            parent_setting.is_declared or _has_content_name(element),
            min(parent_setting.weight, weight),
        )
    return settings


def _aggregate_block_stats(
    blocks: Sequence[Block], is_dense: Sequence[bool]
) -> dict[Element, _BlockStats]:
    stats_by_element: dict[Element, _BlockStats] = {}
    for block, dense in zip(blocks, is_dense, strict=True):
        element, tag, unvisited = block.element, block.element.tag, []
        while element is not None and element not in stats_by_element:
            unvisited.append(element)
            element = element.parent
        stats_by_element.update(
            (node, _BlockStats(block)) for node in reversed(unvisited)
        )
        char_counts = (block.prose_chars, block.link_chars)
        stats_by_element[block.element].add(
            _BlockStats(block, *char_counts, tag in HEADING_TAGS, tag == "h1", dense)
        )
    for element, stats in reversed(stats_by_element.items()):
        if element.parent is not None:
            stats_by_element[element.parent].add(stats)
    return stats_by_element


def _find_comment_sections(blocks: Sequence[Block]) -> dict[Element, int]:
    """Map each element that ends in a comment section to the ``number`` of that section's heading.

    A heading without a comment count may belong to the article, so it is skipped if the next block
    continues a tag path already seen under the heading's parent.
    """
    comment_starts, seen_paths = {}, set()
    for block, next_block in zip(blocks, [*blocks[1:], None], strict=True):
        element = block.element
        if element.tag in HEADING_TAGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            block.text
        ):
            article_continues = (
                next_block and (next_block.element.path, element.parent) in seen_paths
            )
            if not article_continues or any(map(str.isdigit, block.text)):
                comment_starts.setdefault(element.parent, element.number)
        seen_paths.add((element.path, element.parent))
    return comment_starts


def _content_weight(
    element: Element, stats: _BlockStats, in_article: bool, page_chars: int
) -> float:
    """Return 1 for content, 0 for boilerplate, or a low weight if the text and name disagree."""
    heading = stats.first if stats.first.element.tag in HEADING_TAGS else None
    # An id that matches the element's heading is a link anchor and does not indicate its role.
    is_anchor = heading and element.anchor == tuple(heading.text.lower().split())
    head_words = set(
        map(
            _head_word, element.names if is_anchor else (*element.names, element.anchor)
        )
    )
    if element.tag in _BOILERPLATE_TAGS:
        return 0
    if not in_article and _HEADER_WORDS & {element.tag, *head_words}:
        return 0
    if not stats.has_headline and (
        head_words & _COMMENT_WORDS or _is_ad_or_link_box(element, stats)
    ):
        return 0
    if element.tag != "form" and not head_words & BOILERPLATE_WORDS:
        return 1
    is_page_wrapper = stats.has_heading and 2 * stats.prose_chars > page_chars
    return _AMBIGUOUS_WEIGHT if stats.has_dense_prose or is_page_wrapper else 0


def _head_word(name: Name) -> str | None:
    """The word that says what a name names: "effects" in "side-effects", "side" in "side-bar"."""
    specific_words = [word for word in name if word not in _GENERIC_WORDS]
    return (
        specific_words[-1]
        if specific_words and _MODIFIER_WORDS.isdisjoint(name)
        else None
    )


def _has_content_name(element: Element) -> bool:
    words = set(element.anchor).union(*element.names)
    return element.tag == "article" or (bool(words) and words <= _CONTENT_WORDS)


def _is_ad_or_link_box(element: Element, stats: _BlockStats) -> bool:
    """Check if an element starts with an advert heading, or a heading followed only by links."""
    first_block = stats.first
    if (
        first_block.element.parent is not element
        or first_block.element.tag not in HEADING_TAGS
    ):
        return False
    has_only_links = (
        stats.link_chars > first_block.link_chars
        and stats.prose_chars == first_block.prose_chars
    )
    return has_only_links or bool(_ADVERT_HEADING.fullmatch(first_block.text))
