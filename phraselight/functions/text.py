"""Expressions that split text into lines, tokens and phrases. Null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes. `\s` is ASCII-only, so a non-breaking space does not split a token.
PUNCTUATION = r"\p{P}"
WHITESPACE = r"\s+"
LINE_END = r"\r\n|\r|\n"

BREAK = ""
"""Sentinel marking a phrase boundary in a token array: a stop word or the end of a line."""


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _remove_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(or_empty(text), PUNCTUATION, "")


def split_at_whitespace(text: Column | str) -> Column:
    """Split text on whitespace and drop empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def normalize(text: Column | str) -> Column:
    """Lowercase text, remove punctuation and collapse whitespace, without trimming.

    Punctuation is removed rather than replaced, so 'Knie-Gelenk' becomes one word.
    """
    return F.regexp_replace(_remove_punctuation(F.lower(text)), WHITESPACE, " ")


def cased_tokens(text: Column | str) -> Column:
    """Tokenize text, preserving case."""
    return split_at_whitespace(_remove_punctuation(text))


def tokens(text: Column | str) -> Column:
    """Return the lowercase tokens in order, including stop words."""
    return cased_tokens(F.lower(text))


def lines(text: Column | str) -> Column:
    """Split text into lines, ignoring one trailing line ending. Empty text gives an empty array."""
    text = or_empty(text)
    stripped = F.regexp_replace(text, rf"(?:{LINE_END})\z", "")
    return F.when(text == "", F.array()).otherwise(F.split(stripped, LINE_END))


def line_tokens(text: Column | str) -> Column:
    """Tokenize text, appending a BREAK after each line."""
    text_lines = F.split(or_empty(text), LINE_END)
    return F.flatten(
        F.transform(text_lines, lambda line: F.array_append(tokens(line), BREAK))
    )


def concat_lines(text: Column | str) -> Column:
    """Concatenate the lines of the text without a separator."""
    return F.regexp_replace(or_empty(text), r"[\r\n]", "")


def phrase(*words: Column | str) -> Column:
    """Join words with single spaces."""
    return F.concat_ws(" ", *words)


def pair_phrases(words: Column | str) -> Column:
    """Return the bigrams of a token array as 'w1 w2' strings, skipping any that include a BREAK."""
    next_words = F.slice(words, 2, F.size(words))
    pairs = F.zip_with(
        words,
        next_words,
        lambda w1, w2: F.when((w1 != BREAK) & (w2 != BREAK), phrase(w1, w2)),
    )
    return F.array_compact(pairs)
