"""Scoring the phrases of pooled foregrounds: a folder, a whole corpus, or each of its groups.

A pooled foreground can be as large as the data, so nothing here is partitioned by foreground.
Counts are shuffled by term, and totals are joined back as small tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.measures import ranking_order
from phraselight.operators import matching, smoothing
from phraselight.operators.gluing import build_concatenated_passages
from phraselight.operators.joins import sample_lookup_rows, with_group_aggregates
from phraselight.operators.model import Counts, LanguageModel
from phraselight.operators.ngrams import PAIR
from phraselight.operators.ordering import top_rows
from phraselight.options import DEFAULT_OPTIONS, Match, ScoringOptions, Vocabulary
from phraselight.storage.scratch import materialize

# So many frequent phrases set the score to reach. This has no bearing on the result.
_INITIAL_CANDIDATE_COUNT = 500
# Well above the share by which two scores that rank as equal can differ.
_TIE_MARGIN = 1e-6


def align_counts(foreground: DataFrame, background: DataFrame) -> DataFrame:
    """Set two tables of counts `n` side by side as `fg_count` and `bg_count`, 0 where absent.

    This is their full outer join, done as a hash aggregation so that neither side is sorted.
    """
    terms = foreground.drop("n").columns
    fg_rows = foreground.select(
        *terms, F.col("n").alias("fg_count"), F.lit(0).alias("bg_count")
    )
    both = fg_rows.union(background.select(*terms, F.lit(0), "n"))
    return both.groupBy(*terms).agg(
        *(F.sum(n).alias(n) for n in ("fg_count", "bg_count"))
    )


def with_word_counts(phrases: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the model's count of each word of the phrase as `w1_count`, `w2_count`, ..."""
    sample = sample_lookup_rows(phrases)
    for word in model.phrases.terms:
        phrases = model.words.attach(phrases, f"{word}_count", [word], sample)
    return phrases


def score_foreground_phrases(
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score the phrases of each foreground; see `smoothing.with_measures` for the columns.

    The background's keys, if it has any, must be among the foreground's.
    """
    phrases = materialize(_foreground_phrase_counts(foreground, background, options))
    return _compute_phrase_scores(phrases, foreground, background, options)


def top_phrases(
    foreground: LanguageModel,
    background: LanguageModel,
    k: int,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """The k best phrases of each foreground, with their counts, `score` and `rank`.

    All phrases count in the totals, but those too rare to be among the best are not looked up
    again. A phrase would score most if the background lacked it and its words stood nowhere else,
    and it must reach the k-th best score of the most frequent phrases.
    """
    keys = foreground.keys
    terms = foreground.phrases.terms
    totals = materialize(pooled_totals(foreground, background, options))

    def best(counts: DataFrame) -> DataFrame:
        only = Counts(counts, keys, terms)
        own = materialize(
            _foreground_phrase_counts(
                replace(foreground, phrases=only), background, options
            )
        )
        features = with_group_aggregates(
            with_word_counts(own, foreground), totals, keys
        )
        scored = smoothing.with_measures(features, options, terms)
        phrases = scored.select(*keys, "phrase", "fg_count", "bg_count", "score")
        return top_rows(phrases, ranking_order("score", "phrase"), k, keys)

    counts = foreground.phrases.rows
    if min(options.phrase_weight, options.info_weight) < 0:
        return best(counts)
    recurring = counts.filter(F.col("n") > 1)
    frequent = best(
        top_rows(
            recurring, [-F.col("n"), *terms], max(k, _INITIAL_CANDIDATE_COUNT), keys
        )
    )
    to_reach = F.expr(
        f"max(IF(rank = {k}, score - abs(score) * {_TIE_MARGIN}, NULL)) AS to_reach"
    )
    at_best = {f"{name}_count": F.col("n") for name in ("fg", *terms)} | {
        "bg_count": F.lit(0)
    }
    bounds = with_group_aggregates(counts.withColumns(at_best), totals, keys)
    bounds = with_group_aggregates(bounds, frequent.groupBy(*keys).agg(to_reach), keys)
    bounds = smoothing.with_measures(bounds, options, terms)
    return best(bounds.filter("to_reach IS NULL OR score >= to_reach"))


def score_all_phrases(
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score the phrases of one foreground and those that only its background has."""
    return _compute_phrase_scores(
        _all_phrase_counts(foreground, background, options),
        foreground,
        background,
        options,
    )


def pooled_totals(
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """The five totals of each foreground's model; see `smoothing`.

    Every phrase counts as novel at first, so only those that the background may have are looked up.
    """
    keys = foreground.keys
    known = _known_phrases(background, options)
    own = foreground.phrases.rows.withColumnRenamed("n", "fg_count")
    likely = own if known.table.is_small else known.keep_likely(own)
    shared = smoothing.subtract_foreground_counts(
        known.attach(likely, "bg_count"), options
    )
    terms = own.select(
        *keys, F.expr("fg_count AS fg_pairs"), F.expr("1L AS novel_pairs")
    )
    terms = terms.union(
        shared.filter("bg_count > 0").select(*keys, F.lit(0), F.lit(-1))
    )
    return _totals(terms, foreground, background, options)


def score_concatenated_text(
    blocks: DataFrame,
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """`n_phrases` and mean `score` for all the text that `foreground` was counted from.

    Phrases are searched in that text's `blocks`, glued end to end; see `gluing`. A single
    foreground gives one row. A family of them gives one for each member that matches anything.
    """
    if options.match is Match.TOKENS:
        listed = _foreground_phrase_counts if foreground.keys else _all_phrase_counts
        phrases = listed(foreground, background, options)
        matched = phrases.filter(F.col("fg_count") > 0)
    elif foreground.keys:
        # Listing the background's phrases for every member would multiply them.
        own = foreground.phrases.rows
        found = _concatenated_text_candidates(
            blocks, foreground, background, options
        ).withColumn("n", F.lit(0))
        merged = (
            own.unionByName(found)
            .groupBy(*foreground.keys, *PAIR)
            .agg(F.sum("n").alias("fg_count"), (F.min("n") == 0).alias("matched"))
        )
        counted = smoothing.with_background_counts(
            merged, background, options, sample_lookup_rows(own)
        )
        counted = materialize(counted.filter("fg_count > 0 OR bg_count > 0"))
        phrases = counted.filter("fg_count > 0")
        matched = counted.filter("matched").drop("matched")
    else:
        phrases = _all_phrase_counts(foreground, background, options)
        found = _concatenated_text_candidates(blocks, foreground, background, options)
        matched = phrases.join(found.distinct(), list(PAIR), "semi")
    scored = _compute_phrase_scores(
        phrases, foreground, background, options, only=matched
    )
    return scored.groupBy(*foreground.keys).agg(
        F.count("*").alias("n_phrases"),
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("score"),
    )


def _concatenated_text_candidates(
    blocks: DataFrame,
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions,
) -> DataFrame:
    """Substrings of the glued blocks, among them all that are a phrase of either side."""
    # A phrase of both sides is listed twice, which does not matter to a search.
    either = foreground.phrases.rows.select(*PAIR, "n").union(background.phrases.rows)
    known = Counts(either, [], PAIR, is_stored=True)
    longest = max(known.word_lengths, default=0)
    passages = build_concatenated_passages(
        blocks, options.match is not Match.RAW, longest
    )
    return matching.candidate_pairs(passages, known, background.stop_list)


def _known_phrases(background: LanguageModel, options: ScoringOptions) -> Counts:
    # The rest of the corpus lacks a phrase that occurs only once, so it need not be looked up.
    return background.phrases.recurring() if options.leave_out else background.phrases


def _foreground_phrase_counts(
    foreground: LanguageModel, background: LanguageModel, options: ScoringOptions
) -> DataFrame:
    background = replace(background, phrases=_known_phrases(background, options))
    own = foreground.phrases.rows.withColumnRenamed("n", "fg_count")
    return smoothing.with_background_counts(own, background, options)


def _all_phrase_counts(
    foreground: LanguageModel, background: LanguageModel, options: ScoringOptions
) -> DataFrame:
    if foreground.keys or background.keys:
        raise ValueError(
            "Background-only phrases can be listed for a single foreground only."
        )
    phrases = align_counts(foreground.phrases.rows, background.phrases.rows)
    if options.leave_out:
        phrases = phrases.withColumn("bg_count", F.col("bg_count") - F.col("fg_count"))
    return materialize(phrases)


def _compute_phrase_scores(
    phrases: DataFrame,
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions,
    only: DataFrame | None = None,
) -> DataFrame:
    """Score the phrases, or `only` some of them, under the totals of all."""
    terms = (
        F.expr("fg_count AS fg_pairs"),
        F.expr("bigint(bg_count = 0) AS novel_pairs"),
    )
    totals = _totals(
        phrases.select(*foreground.keys, *terms), foreground, background, options
    )
    features = with_word_counts(phrases if only is None else only, foreground)
    features = with_group_aggregates(features, totals, foreground.keys)
    return smoothing.with_measures(features, options, foreground.phrases.terms)


def _totals(
    of_phrases: DataFrame,
    foreground: LanguageModel,
    background: LanguageModel,
    options: ScoringOptions,
) -> DataFrame:
    """The totals, from rows of the keys and what they add to `fg_pairs` and `novel_pairs`."""
    keys = foreground.keys
    words = foreground.words.rows
    word_terms = [F.col("n").alias("fg_words"), F.lit(1).alias("fg_distinct_words")]
    if options.vocabulary is Vocabulary.WORDS:
        words = background.words.attach(words, "bg_count")
        word_terms.append(F.expr("bigint(bg_count = 0) AS novel_words"))
    terms = of_phrases.unionByName(
        words.select(*keys, *word_terms), allowMissingColumns=True
    )
    sums = terms.groupBy(*keys).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in terms.drop(*keys).columns
        )
    )
    return smoothing.with_totals(sums, background, options).select(
        *keys, *smoothing.TOTALS
    )
