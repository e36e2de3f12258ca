"""Stop word lists and the column expressions that apply them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from phraselight.functions.text import BREAK

# Maximum size of the hash set of precomputed entry substrings. Entries that do not fit, such as
# very long ones, fall back to a substring search.
_MAX_SUBSTRINGS = 20_000


class StopMatch(Enum):
    """How tokens are matched against stop list entries."""

    SUBSTRING = "substring"
    """The token is a substring of an entry, e.g. 'ort' matches the entry 'dort'."""

    EXACT = "exact"
    """The token equals an entry."""


@dataclass(frozen=True)
class StopList:
    """Unnormalized stop words, sorted by code point, and their match mode."""

    entries: tuple[str, ...] = ()
    match: StopMatch = StopMatch.SUBSTRING

    @classmethod
    def of(
        cls, lines: str | Iterable[str], match: StopMatch = StopMatch.SUBSTRING
    ) -> StopList:
        """Build a stop list from one or more strings, split on ASCII whitespace."""
        text = lines if isinstance(lines, str) else " ".join(lines)
        return cls(tuple(sorted(set(re.findall(r"\S+", text, re.ASCII)))), match)

    def to_json(self) -> str:
        """Serialize the stop list to JSON, for storing alongside counts computed with it."""
        return json.dumps({"entries": self.entries, "match": self.match.value})

    @classmethod
    def from_json(cls, text: str) -> StopList:
        payload = json.loads(text)
        return cls.of(payload["entries"], StopMatch(payload["match"]))

    def drops(self, column: str) -> Column:
        """Return a predicate that is true when the token in `column` is a stop word."""
        return F.expr(self._predicate(f"`{column}`"))

    def mask(self, column: str) -> Column:
        """Replace every stop word in a token array column with BREAK."""
        masked = f"IF({self._predicate('token')}, {_sql_string_literal(BREAK)}, token)"
        return F.expr(f"transform(`{column}`, token -> {masked})")

    def _predicate(self, token: str) -> str:
        # Build a SQL string because Column.isin makes several JVM calls per value.
        lookup_values, fallback_entries = self._listed_and_searched
        conditions = []
        if lookup_values:
            conditions.append(
                f"{token} IN ({', '.join(map(_sql_string_literal, lookup_values))})"
            )
        if fallback_entries:
            conditions.append(
                f"contains({_sql_string_literal(' '.join(fallback_entries))}, {token})"
            )
        return " OR ".join(conditions) or "false"

    @cached_property
    def _listed_and_searched(self) -> tuple[list[str], list[str]]:
        if self.match is StopMatch.EXACT:
            return list(self.entries), []
        substrings: set[str] = set()
        fallback_entries = []
        for entry in sorted(self.entries, key=len):
            size = len(entry)
            if len(substrings) + size * size > _MAX_SUBSTRINGS:
                fallback_entries.append(entry)
            else:
                substrings.update(
                    entry[i:j] for i in range(size) for j in range(i + 1, size + 1)
                )
        return sorted(substrings), fallback_entries


def _sql_string_literal(value: str) -> str:
    """Quote `value` as a SQL string literal, escaping braces to prevent `${...}` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
