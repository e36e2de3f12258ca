"""Parse HTML into a tree of visible elements, handling implied tags."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from typing import NamedTuple

from phraselight.llm.html_styles import HIDING_VALUES, StyleSheet


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PREFORMATTED = _tag_set("listing plaintext pre textarea xmp")
SPACED_BLOCKS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("blockquote dl figure hr p table")
)
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav optgroup option search section summary"
)
_VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_UNRENDERED = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_STRUCTURAL_TAGS = _tag_set("body colgroup head html")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = CELLS | _TABLE_SCOPE | _tag_set("button caption object")
_INLINE_SCOPE = _SCOPE | BLOCKS
_ITEM_SCOPE = _INLINE_SCOPE - _tag_set("address div p")
_ENDS_PARAGRAPH = BLOCKS - _tag_set("optgroup option textarea")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _ITEM_SCOPE),
    "a": (_tag_set("a"), _INLINE_SCOPE),
    "option": (_tag_set("option"), _SCOPE | _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), _SCOPE | _tag_set("select")),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | _tag_set("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys((*ROW_GROUPS, "caption"), (_TABLE_PARTS, _TABLE_SCOPE)),
}

# Prefixes of the CSS `display` values that make an element block-level or inline.
_BLOCK_DISPLAYS = ("block", "flex", "flow", "grid", "list-item", "table")
_INLINE_DISPLAYS = ("inline", "contents")

MAX_DEPTH = 128
"""Deeper elements are flattened into their parent, as in browsers. Their text is preserved."""

# Every alternative also terminates at end of input, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _tag_set(
        "iframe noembed noframes noscript script style textarea title xmp"
    )
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """An HTML element whose children are nested elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    is_block: bool = False
    shows_text: bool = True
    depth: int = 0
    children: list[Element | str] = field(default_factory=list)


class _Tag(NamedTuple):
    """A start tag, or an end tag if `attributes` is None."""

    name: str
    attributes: dict[str, str] | None = None


def parse(html: str) -> tuple[Element, str | None]:
    """Return the root of the visible element tree and the raw text of the page title."""
    tokens = list(_tokens(html))
    builder = _TreeBuilder(StyleSheet(_extract_stylesheets(tokens)))
    for token in tokens:
        if isinstance(token, str):
            builder.text(token)
        elif token.attributes is None:
            builder.end(token.name)
        else:
            builder.start(*token)
    title = builder.title and "".join(
        c for c in builder.title.children if isinstance(c, str)
    )
    return builder.root, title


def _tokens(html: str) -> Iterator[_Tag | str]:
    """Tokenize HTML into tags and the text between them."""
    source = (
        html.removeprefix("﻿")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    source = _OVERLONG_REFERENCE.sub("�", source)
    position = 0
    while markup := _MARKUP.search(source, position):
        yield source[position : markup.start()]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            yield _Tag(tag)
        elif tag:
            matches = _ATTRIBUTE.findall(markup["attributes"])
            yield _Tag(
                tag,
                {name.lower(): "".join(value) for name, *value in reversed(matches)},
            )
            if tag not in _VOID and _is_self_closing(markup["attributes"]):
                yield _Tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                start = position
                position = _RAW_TEXT_ENDS[tag].search(source, position).start()
                yield source[start:position]
    yield source[position:]


def _extract_stylesheets(tokens: Iterable[_Tag | str]) -> Iterator[str]:
    """Yield the CSS of each style element outside a template. It applies to the whole page."""
    template_depth = 0
    for token, content in pairwise(tokens):
        if isinstance(token, str):
            continue
        is_start = token.attributes is not None
        if token.name == "template":
            template_depth = max(template_depth + (1 if is_start else -1), 0)
        elif (
            token.name == "style"
            and is_start
            and isinstance(content, str)
            and not template_depth
        ):
            media = token.attributes.get("media", "").strip().lower()
            yield content if media in ("", "all", "screen") else f"@media {{{content}}}"


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and attributes[-2:-1] in " \t\n\"'"


class _TreeBuilder:
    """Builds the element tree using a stack of open elements.

    Non-rendered elements are pushed onto the stack but not attached to their parent.
    """

    def __init__(self, stylesheet: StyleSheet):
        self._sheet = stylesheet
        self.root = Element("body")
        self.title: Element | None = None
        self._open = [self.root]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _STRUCTURAL_TAGS or (
            tag in _TABLE_PARTS and not self._find({"table"}, _TABLE_SCOPE)
        ):
            return
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and not self._find({"tr"}, _TABLE_SCOPE):
            self.start("tr", {})
        if tag in _TABLE_PARTS:
            del self._open[self._find({"table", "tr", *ROW_GROUPS}, ()) + 1 :]
        self._insert(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _STRUCTURAL_TAGS:
            return
        if tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _UNRENDERED:
            self._close({tag}, ())
        elif tag in BLOCKS or tag in ("br", "button", "object", "select"):
            was_open = self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
            if not was_open and tag in ("br", "p"):
                self._open[-1].children.append(Element(tag, is_block=tag == "p"))
        elif not self._close({tag}, _INLINE_SCOPE) and (
            depth := self._find({tag}, _SCOPE)
        ):
            # Close a misnested inline element, but leave the blocks inside it open.
            del self._open[depth]

    def text(self, source: str) -> None:
        if source and self._open[-1].shows_text:
            self._open[-1].children.append(unescape(source))

    def _insert(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        style = self._sheet.style(tag, attributes)
        display = style.get("display", "")
        visibility = style.get("visibility")
        element = Element(
            tag,
            attributes,
            is_block=display.startswith(_BLOCK_DISPLAYS)
            or (tag in BLOCKS and not display.startswith(_INLINE_DISPLAYS)),
            shows_text=visibility == "visible"
            or (parent.shows_text and visibility not in HIDING_VALUES),
            depth=parent.depth + 1,
        )
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        is_rendered = tag not in _UNRENDERED and display != "none" and not is_hidden
        if is_rendered:
            parent.children.append(element)
        elif tag == "title" and not self.title and not self._find({"svg"}, ()):
            self.title = element
        if tag not in _VOID and element.depth <= MAX_DEPTH + (not is_rendered):
            self._open.append(element)

    def _find(self, tags: Container[str], boundary_tags: Container[str]) -> int:
        """Return the stack index of the innermost matching open element in scope, or 0 if none."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]
        return bool(depth)
