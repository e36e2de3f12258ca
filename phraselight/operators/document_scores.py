"""Score each document under its own language model, in a single query plan.

See `document_links` for the input schema. Mean measures are computed without scoring individual
phrases, which would require the windows used in `document_phrases`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.measures import weighted_score
from phraselight.functions.stop_list import StopList
from phraselight.functions.text import BREAK
from phraselight.operators import smoothing
from phraselight.operators.counts import word_counts
from phraselight.operators.document_links import (
    count_document_links,
    count_links_per_background,
    count_links_per_match_mode,
    count_links_with_inline_backgrounds,
)
from phraselight.operators.matching import sample_texts
from phraselight.operators.model import Counts, LanguageModel
from phraselight.operators.ngrams import is_phrase, key_columns
from phraselight.options import DEFAULT_OPTIONS, Match, ScoringOptions, Vocabulary

SCORE_COLUMNS = ("n_phrases", "phraseness", "informativeness", "score")

# Each distinct link's contribution to its document's sums; see `_with_mean_measures`.
_LINK_TERMS = {
    "fg_pairs": "IF(is_pair, fg_count, 0)",
    "bg_pairs": "IF(is_pair, bg_count, 0)",
    "bg_distinct_pairs": "IF(is_pair AND bg_count > 0, 1, 0)",
    "novel_pairs": "IF(is_pair AND bg_count = 0, 1, 0)",
    "n_phrases": "IF(matched, 1, 0)",
    "mass": "IF(matched, fg_count + 1, 0)",
    "pair_logs": "IF(matched, (fg_count + 1) * ln(fg_count + 1), 0)",
    "ratio_logs": "IF(matched, (fg_count + 1) * ln((fg_count + 1) / (bg_count + 1)), 0)",
}


def score_documents(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
    as_files: bool = False,
) -> DataFrame:
    """Return one row per document with the mean measures of its `n_phrases` matched phrases.

    `phraseness`, `informativeness` and `score` are 0 if nothing matches. With `as_files`, each text
    is treated as a file: pairs do not span lines, and matching runs on the concatenated lines.
    """
    links = count_document_links(documents, background, options, as_files)
    sampled_words = None
    if options.vocabulary is Vocabulary.WORDS and not background.words.table.is_small:
        sampled_words = word_counts(sample_texts(documents), background.stop_list)
    return _scores(links, key_columns(documents), background, options, sampled_words)


def score_under_every_match(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like `score_documents`, for each `Match` (in `match_mode`), counting the texts once."""
    links = count_links_per_match_mode(documents, background, options)
    return _scores(links, [*key_columns(documents), "match_mode"], background, options)


def score_against_each_background(
    documents: DataFrame,
    backgrounds: LanguageModel,
    model_names: Sequence[str],
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like `score_documents`, against each named model, counting the texts only once.

    `backgrounds` must have exactly one key column, which holds the model name.
    """
    links = count_links_per_background(documents, backgrounds, model_names, options)
    return _scores(
        links, [*key_columns(documents), *backgrounds.keys], backgrounds, options
    )


def score_against_own_backgrounds(
    documents: DataFrame, stop_list: StopList, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Like `score_documents`, for rows with an inline background in `bg_text`."""
    keys = key_columns(documents.drop("bg_text"))
    links = count_links_with_inline_backgrounds(documents, stop_list, options)
    sums = smoothing.with_vocabularies(
        _sum_by_document(_sum_by_word(links, keys), keys), options
    )
    return _with_mean_measures(sums, options).select(*keys, *SCORE_COLUMNS)


def document_totals(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per document with the five totals of its model; see `smoothing`."""
    keys = key_columns(documents)
    links = count_document_links(
        documents, background, replace(options, match=Match.TOKENS)
    )
    return _aggregate_document_totals(links, keys, background, options).select(
        *keys, *smoothing.TOTALS
    )


def _scores(
    links: DataFrame,
    keys: Sequence[str],
    background: LanguageModel,
    options: ScoringOptions,
    sampled_words: DataFrame | None = None,
) -> DataFrame:
    sums = _aggregate_document_totals(links, keys, background, options, sampled_words)
    return _with_mean_measures(sums, options).select(*keys, *SCORE_COLUMNS)


def _aggregate_document_totals(
    links: DataFrame,
    keys: Sequence[str],
    background: LanguageModel,
    options: ScoringOptions,
    sampled_words: DataFrame | None = None,
) -> DataFrame:
    words = _sum_by_word(links, keys)
    if options.vocabulary is Vocabulary.WORDS:
        sums = _sum_with_novel_words(
            words.drop("bg_word_count"), keys, background.words, sampled_words
        )
    else:
        sums = _sum_by_document(words, keys)
    # The links cover only part of a shared background, so take its totals from the model instead.
    sums = sums.drop("bg_distinct_words", "bg_distinct_pairs", "bg_pairs")
    return smoothing.with_totals(sums, background, options)


def _sum_with_novel_words(
    words: DataFrame, keys: Sequence[str], bg_counts: Counts, sample: DataFrame | None
) -> DataFrame:
    """Like `_sum_by_document`, with `novel_words` counting the words missing from `bg_counts`.

    If `bg_counts` is too large to broadcast, frequent words are pre-aggregated in the document's
    partition. Only that aggregate row and the document's remaining words are shuffled.
    """
    if bg_counts.table.is_small:
        return _sum_by_document(bg_counts.attach(words, "bg_word_count"), keys)
    join_keys = [*bg_counts.keys, "word"]
    rare_word = F.when(F.col("bg_word_count").isNull(), F.col("word")).otherwise(BREAK)

    def mark_rare_words(df: DataFrame) -> DataFrame:
        frequent_words = bg_counts.common.toDF(*join_keys, "bg_word_count")
        return df.join(frequent_words, join_keys, "left").withColumn("_rare", rare_word)

    if sample is not None:
        sample = mark_rare_words(sample).drop("word", "n", "bg_word_count").distinct()
    partial_sums = _sum_by_document(mark_rare_words(words), [*keys, "_rare"])
    sum_columns = partial_sums.drop(
        *keys, "_rare", "bg_distinct_words", "novel_words"
    ).columns
    is_novel = (F.col("_rare") != BREAK) & (F.col("bg_word_count") == 0)
    return (
        bg_counts.attach(partial_sums, "bg_word_count", ["_rare"], sample)
        .groupBy(*keys)
        .agg(
            F.count_if(is_novel).alias("novel_words"),
            *(F.sum(c).alias(c) for c in sum_columns),
        )
    )


def _sum_by_word(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per document and word, with its counts and the mass of its matched pairs.

    Link-level terms are attributed to each link's first word, so they are counted once.
    """
    is_first = F.expr(
        "explode(IF(matched, array(true, false), array(true))) AS is_first"
    )
    aggregates = [
        "sum(IF(is_first, fg_count, 0)) AS word_count",
        "sum(IF(is_first, bg_count, 0)) AS bg_word_count",
        f"sum({_LINK_TERMS['mass']}) AS word_mass",
        *(
            f"sum(IF(is_first, {term}, 0)) AS {name}"
            for name, term in _LINK_TERMS.items()
        ),
    ]
    return (
        links.select("*", is_phrase().alias("is_pair"), is_first)
        .groupBy(*keys, F.expr("IF(is_first, w1, w2) AS word"))
        .agg(*map(F.expr, aggregates))
    )


def _sum_by_document(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = [
        "sum(IF(is_word, word_count, 0)) AS fg_words",
        "count_if(is_word AND word_count > 0) AS fg_distinct_words",
        "count_if(is_word AND bg_word_count > 0) AS bg_distinct_words",
        "count_if(is_word AND bg_word_count = 0) AS novel_words",
        "sum(word_mass * ln(word_count + 1)) AS word_logs",
        *(f"sum({name}) AS {name}" for name in _LINK_TERMS),
    ]
    words = words.withColumn("is_word", F.col("word") != BREAK)
    return words.groupBy(*keys).agg(*map(F.expr, aggregates))


def _with_mean_measures(sums: DataFrame, options: ScoringOptions) -> DataFrame:
    """Compute each document's mean measures from its sums.

    A pair with mass m = fg_count + 1 has probability m / F. The denominators F (foreground pairs),
    B (background pairs) and W (words) are each a vocabulary size plus a total count. They factor
    out of the logarithms:

        phraseness      = m * (ln m - ln(w1_count + 1) - ln(w2_count + 1) + ln(W * W / F)) / F
        informativeness = m * (ln(m / (bg_count + 1)) + ln(B / F)) / F

    Pairs can therefore be summed in the same pass that computes the totals.
    """
    fg_denominator = "double(pair_vocabulary + fg_pairs)"
    bg_denominator = "double(pair_vocabulary + bg_pairs)"
    word_denominator = "double(word_vocabulary + fg_words)"

    def mean_measure(log_sum: str, ratio_numerator: str) -> Column:
        total = (
            f"({log_sum} + mass * ln(try_divide({ratio_numerator}, {fg_denominator})))"
        )
        # Terms that cancel exactly leave floating-point error, which must not be ranked as a score.
        is_nonzero = f"n_phrases > 0 AND abs({total}) > 1e-12 * abs({log_sum})"
        return F.expr(f"IF({is_nonzero}, {total} / ({fg_denominator} * n_phrases), 0)")

    means = {
        "phraseness": mean_measure(
            "pair_logs - word_logs", f"{word_denominator} * {word_denominator}"
        ),
        "informativeness": mean_measure("ratio_logs", bg_denominator),
    }
    score = weighted_score(options.phrase_weight, options.info_weight)
    return sums.withColumns(means).withColumn("score", score)
