"""Smoothed probabilities and scores computed from counts, for single documents and pooled texts.

A foreground and its background are summarized by five totals:

* `pair_vocabulary`: the number of distinct phrases across both
* `fg_pairs`, `bg_pairs`: the number of phrase occurrences in each
* `word_vocabulary`: the vocabulary size used to smooth word probabilities; see `Vocabulary`
* `fg_words`: the number of word occurrences in the foreground
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.measures import (
    add_one_probability,
    pointwise_kl,
    weighted_score,
)
from phraselight.functions.text import phrase
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import PAIR
from phraselight.options import ScoringOptions, Vocabulary

TOTALS = ("pair_vocabulary", "fg_pairs", "bg_pairs", "word_vocabulary", "fg_words")


def with_background_counts(
    phrases: DataFrame,
    background: LanguageModel,
    options: ScoringOptions,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add `bg_count` to phrases that have an `fg_count`. `sample` is passed to `lookup`."""
    phrases = background.phrases.attach(phrases, "bg_count", sample=sample)
    return subtract_foreground_counts(phrases, options)


def subtract_foreground_counts(
    phrases: DataFrame, options: ScoringOptions
) -> DataFrame:
    """Subtract `fg_count` from `bg_count`, clamping at 0, if `options.leave_out` is set."""
    if options.leave_out:
        phrases = phrases.withColumn(
            "bg_count", F.expr("greatest(bg_count - fg_count, 0)")
        )
    return phrases


def with_totals(
    sums: DataFrame, background: LanguageModel, options: ScoringOptions
) -> DataFrame:
    """Derive the five totals from a foreground's aggregated counts.

    `sums` contains `fg_pairs`, `fg_words`, `fg_distinct_words`, and the distinct counts of terms
    absent from the background: `novel_pairs` and (for `Vocabulary.WORDS`) `novel_words`. The size
    of a union is the background's size plus the novel count, which avoids joining each foreground
    to the full background.
    """
    sums = background.phrases.attach_totals(sums, "bg_distinct_pairs", "bg_pairs")
    if options.vocabulary is Vocabulary.WORDS:
        sums = background.words.attach_totals(sums, "bg_distinct_words", "bg_words")
    if options.leave_out:
        sums = sums.withColumns(
            {
                "bg_distinct_pairs": F.col("bg_distinct_pairs") - F.col("novel_pairs"),
                "bg_pairs": F.col("bg_pairs") - F.col("fg_pairs"),
            }
        )
    return with_vocabularies(sums, options)


def with_vocabularies(sums: DataFrame, options: ScoringOptions) -> DataFrame:
    """Add both vocabulary sizes to `sums`, which must already contain the background totals."""
    if options.vocabulary is Vocabulary.WORDS:
        word_vocab_size = F.col("bg_distinct_words") + F.col("novel_words")
    else:
        word_vocab_size = F.col("bg_distinct_pairs") + F.col("fg_distinct_words")
    pair_vocab_size = F.col("bg_distinct_pairs") + F.col("novel_pairs")
    return sums.withColumns(
        {"pair_vocabulary": pair_vocab_size, "word_vocabulary": word_vocab_size}
    )


def with_measures(
    phrases: DataFrame, options: ScoringOptions, word_cols: Sequence[str] = PAIR
) -> DataFrame:
    """Score phrases that already have columns for phrase counts, word counts and the five totals.

    Adds `phrase`, the probabilities `p_fg`, `p_bg`, `p_w1`, `p_w2`, ... and then `phraseness`,
    `informativeness` and their weighted sum `score`.
    """
    probabilities = {
        "p_fg": add_one_probability("fg_count", "pair_vocabulary", "fg_pairs"),
        "p_bg": add_one_probability("bg_count", "pair_vocabulary", "bg_pairs"),
        **{
            f"p_{name}": add_one_probability(
                f"{name}_count", "word_vocabulary", "fg_words"
            )
            for name in word_cols
        },
    }
    p_independent = reduce(mul, (F.col(f"p_{name}") for name in word_cols))
    measures = {
        "phrase": phrase(*word_cols),
        "phraseness": pointwise_kl(F.col("p_fg"), p_independent),
        "informativeness": pointwise_kl(F.col("p_fg"), F.col("p_bg")),
    }
    score = weighted_score(options.phrase_weight, options.info_weight)
    return (
        phrases.withColumns(probabilities)
        .withColumns(measures)
        .withColumn("score", score)
    )
