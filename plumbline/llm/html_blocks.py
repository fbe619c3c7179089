"""Parse HTML into text blocks, each with its path of block-level tags from the root."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{32,};?")

# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"body", "head", "html"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
# Tags that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Class or id tokens that identify an advert, even in the middle of a paragraph.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_LINK_DENSITY_THRESHOLD = 0.8
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"

Name = tuple[str, ...]


@dataclass(eq=False, slots=True)
class Element:
    """The ``number``-th element of a page, with its tokenized classes, role and id.

    Elements share a ``path`` if their tags and first classes match at every level from the root.
    """

    parent: Element | None = None
    number: int = 0
    path: int = 0
    tag: str = ""
    names: tuple[Name, ...] = ()
    anchor: Name = ()
    shown: bool = True


@dataclass(frozen=True, eq=False, slots=True)
class Block:
    """The text between two block-level tags, with its enclosing element."""

    element: Element
    text: str
    link_chars: int
    punctuation: int

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars


def parse_blocks(html: str, block_names: Set[str] = frozenset()) -> list[Block]:
    """Return the visible blocks in document order, tolerating missing and unmatched end tags.

    Inline adverts are dropped. A custom element is a block if its tag contains a token from
    ``block_names``. Two consecutive line breaks end a block. A block that consists mostly of
    multiple links gets a path ending in ``a``.
    """
    parser, position = _PageParser(block_names), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag and tag not in _DOCUMENT_TAGS:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self, block_names: Set[str]) -> None:
        self.blocks: list[Block] = []
        self._block_names = block_names
        self._open = Element()
        self._open_tags = Counter()
        self._elements = 0
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and self._open.shown:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._in_link:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open
            punctuation_count = sum(map(text.count, _PUNCTUATION))
            if self._links > 1 and self._link_chars >= _LINK_DENSITY_THRESHOLD * len(
                text
            ):
                element = (
                    element if element.tag == "h1" else self._child("a", [], "", True)
                )
            self.blocks.append(
                Block(element, text, self._link_chars, punctuation_count)
            )
            self._in_link = False
        self._parts, self._links, self._link_chars = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
        elif tag == "br" and not self._after_break:
            self.add_text(" ")
            self._after_break = self._open.shown
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, *_parse_attributes(attributes))
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            names, element_id, shown = _parse_attributes(attributes)
            is_advert = ADVERT_WORDS.intersection(
                _tokenize_name(" ".join([*names, element_id]))
            )
            if tag in _HIDDEN_TAGS or not shown or self._open_tags[tag] or is_advert:
                self._push(tag, names, element_id, shown=False)
            elif self._is_custom_block(tag):
                self.end_block()
                self._push(tag, [*names, tag], element_id, shown)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or self._is_custom_block(tag):
            self.end_block()
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def _is_custom_block(self, tag: str) -> bool:
        return "-" in tag and not self._block_names.isdisjoint(tag.split("-"))

    def _child(
        self, tag: str, names: list[str], element_id: str, shown: bool
    ) -> Element:
        parent = self._open
        tokens = (tuple(map(_tokenize_name, names)), _tokenize_name(element_id))
        path_id = self._paths.setdefault(
            (parent.path, tag, *names[:1]), len(self._paths) + 1
        )
        self._elements += 1
        return Element(
            parent, self._elements, path_id, tag, *tokens, shown and parent.shown
        )

    def _push(self, tag: str, names: list[str], element_id: str, shown: bool) -> None:
        self._open_tags[tag] += 1
        self._open = self._child(tag, names, element_id, shown)

    def _pop(self) -> str:
        tag, self._open = self._open.tag, self._open.parent
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[list[str], str, bool]:
    """Return an element's class and role names, its id, and whether it is visible."""
    if not attributes:
        return [], "", True
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('role', '')}".split()
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return names, values.get("id", ""), not is_hidden


def _tokenize_name(name: str) -> Name:
    return tuple(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
