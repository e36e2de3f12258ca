"""Evaluate the subset of CSS that determines whether an element is visible and block-level."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from enum import IntEnum
from typing import NamedTuple

HIDING_VALUES = ("none", "hidden", "collapse")

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!)?")
_NAME = re.compile(r"[.#]?[\w-]++")
_COMPOUND = re.compile(f"(?:{_NAME.pattern})*+")
_COMBINATOR = re.compile(r"[\s>+~]+")


class _Origin(IntEnum):
    SHEET = 0
    CONDITIONAL = 1
    INLINE = 2


class _Rule(NamedTuple):
    """A declaration for elements matching all of `names`. Rules sort by ascending priority."""

    is_important: bool
    origin: _Origin
    precedence: tuple[int, ...]
    names: frozenset[str]
    property: str
    value: str


class StyleSheet:
    """The `display` and `visibility` rules of a page's style elements.

    Compound selectors of a tag, classes and an id, such as `div.ad`, follow the usual cascade. Any
    other rule depends on media queries, pointer state or other elements, and is *conditional*.
    Conditional rules never hide an element, and any element they might show is treated as visible.
    """

    def __init__(self, sources: Iterable[str]):
        latest_rules: dict[tuple, _Rule] = {}
        blocks = (block for source in sources for block in _blocks(source))
        for source_order, (selectors, body, is_nested) in enumerate(blocks):
            for rule in _parse_rules(selectors, body, is_nested, source_order):
                latest_rules[
                    rule.is_important, rule.origin, rule.names, rule.property
                ] = rule

        # Index each rule by its least frequent name so that few non-matching rules are checked.
        name_counts = Counter(
            name for rule in latest_rules.values() for name in rule.names
        )
        self._by_name: dict[str, list[_Rule]] = defaultdict(list)
        for rule in latest_rules.values():
            self._by_name[min(rule.names, key=name_counts.get)].append(rule)

    def style(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's style from the matching rules and its `style` attribute."""
        rules = [
            _Rule(is_important, _Origin.INLINE, (), frozenset(), name, value)
            for (is_important, name), value in _parse_declarations(
                attributes.get("style", "")
            ).items()
        ]
        if self._by_name:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            names = {tag, f"#{attributes.get('id', '')}", *classes}
            candidates = (
                rule for name in names for rule in self._by_name.get(name, ())
            )
            rules += (rule for rule in candidates if rule.names <= names)
        style = {}
        for rule in sorted(rules):
            if rule.origin != _Origin.CONDITIONAL:
                style[rule.property] = rule.value
            elif style.get(rule.property) in HIDING_VALUES:
                del style[rule.property]
        return style


def _blocks(source: str) -> Iterator[tuple[str, str, bool]]:
    """Yield `(prelude, body, is_nested)` for each brace-delimited CSS block."""
    parts = re.split(r"([{}])", _COMMENT.sub("", source))
    preludes = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            yield preludes.pop(), text, bool(preludes)


def _parse_rules(
    selectors: str, body: str, is_nested: bool, source_order: int
) -> Iterator[_Rule]:
    # Commas inside parentheses do not separate selectors, so treat the whole list as conditional.
    is_plain_list = not is_nested and "(" not in selectors
    for (is_important, name), value in _parse_declarations(body).items():
        for selector in map(str.strip, selectors.split(",")):
            subject = _COMPOUND.match(_COMBINATOR.split(selector)[-1])[0]
            names = frozenset(
                n if n[0] in ".#" else n.lower() for n in _NAME.findall(subject)
            )
            is_unconditional = is_plain_list and subject == selector
            if names and (is_unconditional or value not in HIDING_VALUES):
                origin = _Origin.SHEET if is_unconditional else _Origin.CONDITIONAL
                precedence = (
                    subject.count("#"),
                    subject.count("."),
                    len(names),
                    source_order,
                )
                yield _Rule(is_important, origin, precedence, names, name, value)


def _parse_declarations(body: str) -> dict[tuple[bool, str], str]:
    """Return the last declared value for each `(is_important, property)` pair."""
    return {
        (bool(important), name): value
        for name, value, important in _DECLARATION.findall(body.lower())
    }
