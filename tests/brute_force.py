"""Pure Python reference implementation of tokenization, counting and scoring, for small inputs."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from phraselight import Match, ScoringOptions, StopList, StopMatch, Vocabulary
from phraselight.options import DEFAULT_OPTIONS


class PhraseScore(NamedTuple):
    fg_count: int
    bg_count: int
    phraseness: float
    informativeness: float
    score: float


def tokens(text: str | None) -> list[str]:
    chars = (
        char for char in (text or "").lower() if unicodedata.category(char)[0] != "P"
    )
    return re.findall(r"\S+", "".join(chars), re.ASCII)


def lines(text: str | None) -> list[str]:
    return re.split(r"[\r\n]", text or "")


def count(
    segments: Iterable[str | None], stop_list: StopList
) -> tuple[Counter, Counter]:
    """Return word counts and pair counts, with pairs keyed as 'w1 w2'."""
    is_exact = stop_list.match is StopMatch.EXACT
    stop_words = stop_list.entries if is_exact else " ".join(stop_list.entries)
    words, pairs = Counter(), Counter()
    for segment in map(tokens, segments):
        words.update(token for token in segment if token not in stop_words)
        pairs.update(
            f"{a} {b}"
            for a, b in pairwise(segment)
            if a not in stop_words and b not in stop_words
        )
    return words, pairs


def phrase_scores(
    foreground: Iterable[str | None],
    background: Iterable[str | None],
    stop_list: StopList,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> dict[str, PhraseScore]:
    fg_words, fg_pairs = count(foreground, stop_list)
    bg_words, bg_pairs = count(background, stop_list)
    candidates = fg_pairs | bg_pairs
    bg_vocabulary = bg_words if options.vocabulary is Vocabulary.WORDS else bg_pairs
    word_denom = len(fg_words | bg_vocabulary) + fg_words.total()
    fg_denom, bg_denom = (
        len(candidates) + counts.total() for counts in (fg_pairs, bg_pairs)
    )

    def score_pair(pair: str) -> PhraseScore:
        p = (fg_pairs[pair] + 1) / fg_denom
        q = (bg_pairs[pair] + 1) / bg_denom
        p_unigram = math.prod(
            (fg_words[word] + 1) / word_denom for word in pair.split(" ")
        )
        phraseness = p * math.log(p / p_unigram)
        informativeness = p * math.log(p / q)
        score = (
            options.phrase_weight * phraseness + options.info_weight * informativeness
        )
        return PhraseScore(
            fg_pairs[pair], bg_pairs[pair], phraseness, informativeness, score
        )

    return {pair: score_pair(pair) for pair in candidates}


def matches(
    segments: list[str | None],
    background: Iterable[str | None],
    stop_list: StopList,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> dict[str, PhraseScore]:
    """Return the scored phrases that occur in the concatenated segments."""
    scores = phrase_scores(segments, background, stop_list, options)
    if options.match is Match.TOKENS:
        return {pair: score for pair, score in scores.items() if score.fg_count}
    text = "".join(segment or "" for segment in segments)
    if options.match is Match.NORMALIZED:
        text = " ".join(tokens(text))
    return {pair: score for pair, score in scores.items() if pair in text}


def document_score(matched: dict[str, PhraseScore]) -> tuple[int, float]:
    return len(matched), math.fsum(phrase.score for phrase in matched.values()) / max(
        len(matched), 1
    )


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a small alphabet, so phrases often match inside other words."""
    separators = [" "] * 14 + [", ", "\n", "\r\n", "  ", "\t", " - ", "-", "\xa0"]
    words = (
        "".join(rng.choices("abcäA😀", weights=(9, 9, 4, 2, 1, 1), k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words)
