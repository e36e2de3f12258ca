"""Configuration options for phrase and document scoring."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from enum import Enum


class Match(Enum):
    """The matching mode that determines which phrases contribute to a document's score."""

    RAW = "raw"
    """Match document and background pairs as substrings of the raw text."""

    NORMALIZED = "normalized"
    """Like `RAW`, but match against the text's tokens joined by single spaces."""

    TOKENS = "tokens"
    """Match exactly the document's own pairs."""


class Vocabulary(Enum):
    """The vocabulary used to smooth word probabilities."""

    BACKGROUND_PAIRS = "background-pairs"
    """The foreground's distinct words plus the background's distinct pairs."""

    WORDS = "words"
    """The distinct words across the foreground and background."""


@dataclass(frozen=True)
class ScoringOptions:
    """Scoring configuration.

    Attributes:
        phrase_weight: weight of phraseness in the score.
        info_weight: weight of informativeness in the score.
        vocabulary: vocabulary used to smooth word probabilities.
        match: phrase matching mode. Defaults to raw for table rows and directly entered text, and
            to normalized for files.
        leave_out: whether to compare each foreground with only the rest of the corpus
            (leave-one-out). Requires a background built from a corpus containing every foreground.
    """

    phrase_weight: float = 1.0
    info_weight: float = 1.0
    vocabulary: Vocabulary = Vocabulary.BACKGROUND_PAIRS
    match: Match | None = None
    leave_out: bool = False

    def to_json(self) -> str:
        """Serialize the options to JSON, for storage alongside the scores they produced."""
        weights = {
            name: float(getattr(self, name))
            for name in ("phrase_weight", "info_weight")
        }
        return json.dumps(asdict(self) | weights, default=lambda member: member.value)

    @classmethod
    def from_json(cls, json_str: str) -> ScoringOptions:
        fields = json.loads(json_str)
        match = fields["match"] and Match(fields["match"])
        return cls(
            **fields | {"vocabulary": Vocabulary(fields["vocabulary"]), "match": match}
        )


DEFAULT_OPTIONS = ScoringOptions()
