"""Split the visible text of an HTML page into blocks annotated with their DOM context. Malformed HTML never raises."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Container
from itertools import accumulate
from typing import NamedTuple

# Block roles inferred from the markup, from least to most likely to be main content. FURNITURE means boilerplate.
FURNITURE, UNDECLARED, MAIN, ARTICLE = range(4)

# Standard HTML elements by category: block-level, void, optional end tag, headings, containers that can hold a whole
# article, and boilerplate that holds no article text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)

# Keywords that commonly mark boilerplate in a class, id or role. The lookarounds exclude modifiers such as
# "has-sidebar" or "comments-open", which only describe what a page contains or allows.
_BOILERPLATE_NAME = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?<![a-z])"
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|complementary"
    r"|footer|contentinfo|masthead|cookies?|consent|notice|newsletter|subscribe|share|social|related|pagination|popup"
    r"|modal|comments?|replies)(?![a-z])(?!-(?:open|closed|enabled|disabled|free)\b)"
)
_HEADER_NAME = re.compile(r"(?:^|\s)(?:(?:site|page|top|main)[-_]?)?header(?:\s|$)")
_ARTICLE_NAME = re.compile(
    r"(?:^|\s)(?:article|(?:article|entry|post|story)[-_]*(?:body|content|text))(?:\s|$)"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none")
_DIGITS = re.compile(r"\d+")
# A numeric character reference too long for Python to parse as an integer.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_OPEN_END = 2**31 - 1
# Minimum characters of paragraph text, set high enough to exclude a form's help text.
_MIN_PROSE = 200


class Block(NamedTuple):
    text: str
    slot: int
    role: int
    reach: list[int]


class _Element(NamedTuple):
    tag: str
    slot: int
    role: int
    in_link: bool
    block_depth: int
    container: list[int]


def extract_text_blocks(page: str | None) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    ``slot`` is a hash of the tags and names of the enclosing block elements. ``role`` is ``FURNITURE`` if those mark
    the block as boilerplate, if it is mostly link text, or if the page declares its main content elsewhere.
    ``reach`` is the range of blocks the article would span if this block were one of its paragraphs: from the preceding
    headline (or the top of the page if there is none) to the end of the block's container.
    """
    parser = _BlockParser(page or "")
    if layout_indices := parser.layout_wrappers():
        parser = _BlockParser(page, layout_indices)

    max_role = max((block.role for block, _ in parser.blocks), default=FURNITURE)
    blocks, headline_index = [], 0
    for (text, slot, role, (start, end)), tag in parser.blocks:
        if tag == "h1" and role != FURNITURE:
            headline_index = len(blocks)
        elif role != max_role:
            role = FURNITURE
        blocks.append(
            Block(
                text,
                slot,
                role,
                (
                    [0, _OPEN_END]
                    if max_role == ARTICLE
                    else [min(start, headline_index), end]
                ),
            )
        )
    return blocks


class _BlockParser:
    """Single-pass HTML parser that collects text blocks.

    Forms and containers with "sidebar" in their names are *wrappers*, indexed in document order. Wrappers count as
    boilerplate unless listed in ``layout_indices``, because some sites wrap the entire page in one.
    """

    def __init__(self, page: str, layout_indices: Container[int] = ()):
        self.blocks: list[tuple[Block, str]] = []
        self._open = [_Element("", 0, UNDECLARED, False, 0, [0, _OPEN_END])]
        self._open_tags = Counter()
        self._texts, self._linked = [], 0
        self._wrappers, self._layout = [], layout_indices

        leading_text, *parts = _MARKUP.split(page)
        self.add_text(leading_text)
        for closing_slash, tag, raw_attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if closing_slash:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), raw_attributes)
            if text:
                self.add_text(text)
        self.end_block()

    def layout_wrappers(self) -> set[int]:
        """Return the indices of wrappers that contain a headline and most of the page's paragraph text.

        The result is empty if the page already declares its main content.
        """
        if not self._wrappers or any(block.role >= MAIN for block, _ in self.blocks):
            return set()
        cum_chars = [
            0,
            *accumulate(len(block.text) * (tag == "p") for block, tag in self.blocks),
        ]
        cum_h1s = [0, *accumulate(tag == "h1" for _, tag in self.blocks)]
        ranges = ((start, min(end, len(self.blocks))) for start, end in self._wrappers)
        return {
            index
            for index, (start, end) in enumerate(ranges)
            if cum_h1s[end] > cum_h1s[start]
            and cum_chars[end] - cum_chars[start] > max(cum_chars[-1] / 2, _MIN_PROSE)
        }

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block().tag, ()):
                self.close(self._block().tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        _, slot, role, in_link, block_depth, container = self._open[-1]
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        names = self._names(tag, attributes) if attributes else ""
        if is_block:
            label = tag if tag in ("html", "body") else tag + _DIGITS.sub("", names)
            slot = zlib.crc32(label.encode(), slot) >> 1
            block_depth = len(self._open)
        is_layout = False
        if tag in _CONTAINER_TAGS:
            container = [len(self.blocks), _OPEN_END]
            if tag == "form" or "sidebar" in names:
                is_layout = len(self._wrappers) in self._layout
                self._wrappers.append(container)
        role = role if is_layout else _classify_element(tag, names, attributes, role)
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._open.append(_Element(tag, slot, role, in_link, block_depth, container))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                closed.container[1] = len(self.blocks)
            if closed.tag == tag:
                break

    def add_text(self, text: str) -> None:
        """Append text to the current block, skipping inline boilerplate such as buttons."""
        element = self._open[-1]
        if element.role != FURNITURE or self._block().role == FURNITURE:
            self._texts.append(html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)))
            if element.in_link:
                self._linked += len(self._texts[-1].strip())

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            tag, slot, role, _, depth, _ = self._block()
            parent_container = self._open[max(depth - 1, 0)].container
            is_menu = self._linked > 0.6 * len(text) and not (
                tag == "h1" or (tag == "p" and role == ARTICLE)
            )
            self.blocks.append(
                (
                    Block(text, slot, FURNITURE if is_menu else role, parent_container),
                    tag,
                )
            )
        self._texts, self._linked = [], 0

    def _names(self, tag: str, attributes: dict[str, str]) -> str:
        """Return the element's class, id, role and itemprop values, joined by spaces.

        Ignores heading ids, which are just slugs of the text, and spans in code, which are just syntax highlighting.
        """
        if tag == "span" and (self._open_tags["pre"] or self._open_tags["code"]):
            return ""
        keys = (
            ("class", "role", "itemprop")
            if tag in _HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        return " ".join(attributes[key] for key in keys if key in attributes)

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]


def _classify_element(
    tag: str, names: str, attributes: dict[str, str], parent_role: int
) -> int:
    """Return an element's role based on its tag, its attributes and its parent's role.

    Classes on ``html`` and ``body`` are ignored because they describe the page layout. A main element overrides a
    boilerplate parent because some sites wrap the entire page in a form.
    """
    if tag in ("html", "body"):
        return parent_role
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_role, MAIN)
    if (
        parent_role == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_role < MAIN)
    ):
        return FURNITURE
    if attributes:
        is_hidden = "hidden" in attributes or _NOT_DISPLAYED.search(
            attributes.get("style", "")
        )
        if (
            is_hidden
            or _BOILERPLATE_NAME.search(names)
            or (parent_role < MAIN and _HEADER_NAME.search(names))
        ):
            return FURNITURE
        if _ARTICLE_NAME.search(names):
            return ARTICLE
    return ARTICLE if tag == "article" else parent_role
