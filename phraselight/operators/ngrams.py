"""Tokenization of texts into rows of tokens, words and n-grams.

The operators take a DataFrame with a `text` column and pass its other columns through. A *word* is
a token that is not a stop word. Stop words keep their positions, so the words on either side of
one never become adjacent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.functions.text import BREAK, line_tokens, lines, tokens

PAIR = ("w1", "w2")


def word_columns(size: int) -> list[str]:
    """Return the column names for a phrase of `size` words."""
    return [f"w{position}" for position in range(1, size + 1)]


def key_columns(texts: DataFrame) -> list[str]:
    """Return all column names except `text`."""
    return [name for name in texts.columns if name != "text"]


def is_phrase(columns: Sequence[str] = PAIR) -> Column:
    """Return whether all the given columns contain words rather than BREAKs."""
    condition = F.col(columns[0]) != BREAK
    for name in columns[1:]:
        condition &= F.col(name) != BREAK
    return condition


def word_arrays(
    texts: DataFrame, stop_list: StopList, by_line: bool = False
) -> DataFrame:
    """Replace `text` with `words`, an array of its tokens with stop words masked as BREAKs.

    If `by_line` is set, each line ending also becomes a BREAK.
    """
    tokenize = line_tokens if by_line else tokens
    masked = texts.withColumn("words", tokenize("text")).withColumn(
        "words", stop_list.mask("words")
    )
    return masked.drop("text")


def sliding_windows(df: DataFrame, size: int = 2) -> DataFrame:
    """Explode `words` into one n-gram per element, with a 1-based `pos` and columns `w1`, `w2`, ...

    Positions past the end are padded with BREAKs. An empty array yields one row of BREAKs with a
    null `pos`.
    """
    columns = word_columns(size)
    shifted = [
        "words",
        *(f"slice(words, {start}, size(words))" for start in range(2, size + 1)),
    ]
    fields = ", ".join(f"{name}: string" for name in columns)
    zipped = f"CAST(arrays_zip({', '.join(shifted)}) AS array<struct<{fields}>>)"
    # With a non-outer explode, Spark adds an empty-array filter that tokenizes the text again.
    return df.selectExpr(
        "*", f"posexplode_outer({zipped}) AS (_index, _window)"
    ).select(
        *(name for name in df.columns if name != "words"),
        F.expr("_index + 1L AS pos"),
        *(F.expr(f"coalesce(_window.{name}, '{BREAK}') AS {name}") for name in columns),
    )


def line_rows(texts: DataFrame) -> DataFrame:
    """Return one row per line, with a 1-based `line_no` and the line as `text`."""
    lines_df = texts.select(
        *key_columns(texts), F.posexplode(lines("text")).alias("line_no", "text")
    )
    return lines_df.withColumn("line_no", (F.col("line_no") + 1).cast("bigint"))


def token_rows(texts: DataFrame) -> DataFrame:
    """Return one row per token, including stop words, with columns `pos` and `token`."""
    unigrams = sliding_windows(
        texts.withColumn("words", tokens("text")).drop("text"), size=1
    )
    return unigrams.filter(F.col("pos").isNotNull()).withColumnRenamed("w1", "token")


def word_rows(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one row per `word`, with its position among all tokens as `pos`."""
    return (
        token_rows(texts)
        .filter(~stop_list.drops("token"))
        .withColumnRenamed("token", "word")
    )


def pair_rows(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one row per pair of adjacent words (`w1`, `w2`), with the position of `w1` as `pos`."""
    return sliding_windows(word_arrays(texts, stop_list)).filter(is_phrase())


def segments(texts: DataFrame) -> DataFrame:
    """Replace `text` with its space-separated tokens (`segment`) and token count (`n_tokens`)."""
    return texts.withColumn("tokens", tokens("text")).select(
        *key_columns(texts),
        F.array_join("tokens", " ").alias("segment"),
        F.size("tokens").cast("bigint").alias("n_tokens"),
    )
