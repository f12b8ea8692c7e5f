"""Lenient, linear-time HTML parser that produces hashed element subtrees and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Tag names by category, as defined by the HTML standard.
NON_CONTENT_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|noembed|noframes"
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside br center details dialog div dl fieldset figure footer form header "
    "hgroup hr legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that commonly mark boilerplate around an article.
# The weak signals also appear on elements that wrap the whole page.
BOILERPLATE_TAGS = set("nav aside footer dialog menu button select svg".split())
BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog "
    "alert".split()
)
BOILERPLATE_WORDS = set(
    "comment comments reply replies disqus related recommended".split()
)
WEAK_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies "
    "consent gdpr notice popup modal newsletter subscribe signup share sharing social sidebar side "
    "widget nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer foot".split()
)
HEADER_WORDS = set("header head masthead topbar".split())

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({NON_CONTENT_TAGS_PATTERN})(?=[\s/>]){ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-comments` or `tag-social` describe an element's content, not its role.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateSignal(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate."""

    NONE = 0
    HEADER = 1
    WEAK = 2
    FURNITURE = 3


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    `slot` hashes the path of tags and classes from the root to the element. `subtree` hashes
    that path together with the element's content.
    """

    tag: str
    parent: Element | None = None
    sign: BoilerplateSignal = BoilerplateSignal.NONE
    content_rank: int = 0
    slot: int = 0
    subtree: int = 0
    block_depth: int = 0
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed page: `elements` in document order, and text runs with their element and block id.

    Unclosed and unmatched tags are repaired much as in a browser. A `br` ends a block.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body")]
        self._runs: list[tuple[Element, int, str]] = []
        self._stack, self._block = self.elements[:], 0
        self._open: dict[str, list[int]] = defaultdict(list)

        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                self._block += tag in BLOCK_TAGS
                if slash:
                    self._end(tag)
                elif tag not in VOID_TAGS:
                    self._start(tag, attributes)
            self._add_text(text)
        self._close_from(1)

    def subtrees(self) -> list[Element]:
        """Return the template candidates: block-level elements that contain text."""
        return [
            element
            for element in self.elements
            if element.subtree and element.tag in BLOCK_TAGS
        ]

    def blocks(self, excluded: Set[Element] = frozenset()) -> list[str]:
        """Return the text of each block, omitting `excluded` elements and empty blocks."""
        runs_by_block = defaultdict(list)
        for element, block, text in self._runs:
            if element not in excluded:
                runs_by_block[block].append(unescape(text))
        return [
            text
            for parts in runs_by_block.values()
            if (text := " ".join("".join(parts).split()))
        ]

    def count_blocks(self, elements: Set[Element]) -> int:
        return len(
            {
                block
                for element, block, text in self._runs
                if element in elements and text.strip()
            }
        )

    def within(self, roots: Set[Element]) -> set[Element]:
        """Return `roots` and all their descendants."""
        subtree_elements = set(roots)
        subtree_elements.update(
            element for element in self.elements if element.parent in subtree_elements
        )
        return subtree_elements

    def outside_article(self) -> set[Element]:
        """Return the elements that are marked as boilerplate or lie outside a marked article."""
        articles = self.articles()
        article_elements = self.within(articles)
        boilerplate = {
            element
            for element in (article_elements - articles if articles else self.elements)
            if element.sign
            > (BoilerplateSignal.HEADER if articles else BoilerplateSignal.NONE)
        }
        return self.within(boilerplate) | (
            set(self.elements) - article_elements if articles else self._menus()
        )

    def articles(self) -> set[Element]:
        """Return the outermost `article` or `main` elements with the weakest boilerplate signal.

        On a tie, `article` takes precedence over `main`.
        """
        signals = {None: BoilerplateSignal.NONE}
        ranks = {None: 0}
        candidates = defaultdict(set)
        for element in self.elements:
            signals[element] = max(signals[element.parent], element.sign)
            ranks[element] = max(ranks[element.parent], element.content_rank)
            is_outermost = ranks[element] > ranks[element.parent]
            if (
                is_outermost
                and element.subtree
                and signals[element] < BoilerplateSignal.FURNITURE
            ):
                candidates[signals[element], -element.content_rank].add(element)
        return candidates[min(candidates)] if candidates else set()

    def _menus(self) -> set[Element]:
        """Return the elements whose text is entirely in blocks of only links and separators."""
        links = self.within(
            {element for element in self.elements if element.tag == "a"}
        )
        link_blocks, text_blocks = set(), set()
        for element, block, text in self._runs:
            if element in links:
                link_blocks.add(block)
            elif any(map(str.isalnum, unescape(text))):
                text_blocks.add(block)
        menu_blocks = link_blocks - text_blocks
        content_elements = {
            element
            for element, block, text in self._runs
            if block not in menu_blocks and text.strip()
        }
        return {
            element for element, block, _ in self._runs if block in menu_blocks
        } - content_elements

    def _add_text(self, text: str) -> None:
        if text:
            element = self._stack[-1]
            self._runs.append((element, self._block, text))
            if stripped := text.strip():
                element.content.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._stack[
                depth := self._stack[-1].block_depth
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(depth)
        elif attributes.endswith((" /", '"/', "'/")) or attributes == "/":
            return
        label, signal, content_rank = _classify_tag(tag, attributes)
        parent, depth = self._stack[-1], len(self._stack)
        element = Element(tag, parent, signal, content_rank, _hash(label, parent.slot))
        element.block_depth = depth if tag in BLOCK_TAGS else parent.block_depth
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag].append(depth)

    def _end(self, tag: str) -> None:
        depths = self._open[tag]
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._stack[-1].block_depth):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open[element.tag].pop()
            if element.content:
                element.subtree = _hash("<".join(element.content), element.slot)
                element.parent.content.append(str(element.subtree))


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[str, BoilerplateSignal, int]:
    """Return a start tag's path label, boilerplate signal and content rank.

    The rank is 2 for `article`, 1 for `main` and 0 otherwise.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    classes = NAME_WORD_PATTERN.findall(
        DESCRIPTIVE_CLASS_PATTERN.sub("", attrs.get("class", ""))
    )
    # Ignore the id of a heading or paragraph: it tends to repeat the text, not describe the role.
    names = (
        classes
        if tag in PROSE_TAGS
        else classes + NAME_WORD_PATTERN.findall(attrs.get("id", ""))
    )
    words = {name.lower() for name in names}

    is_hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    if (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        signal = BoilerplateSignal.FURNITURE
    elif tag == "form" or words & WEAK_BOILERPLATE_WORDS:
        signal = BoilerplateSignal.WEAK
    else:
        signal = (
            BoilerplateSignal.HEADER
            if tag == "header" or words & HEADER_WORDS
            else BoilerplateSignal.NONE
        )
    content_rank = 2 if "article" in (tag, role) else int("main" in (tag, role))
    return " ".join([tag, *classes]), signal, content_rank
