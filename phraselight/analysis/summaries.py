"""Summary statistics and breakdowns of document scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal
from phraselight.functions.measures import ranking_order, first_by
from phraselight.operators.document_phrases import score_document_phrases
from phraselight.operators.model import LanguageModel
from phraselight.operators.ordering import with_group_rank
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions


def explain_scores(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the mean phraseness, mean informativeness and `best_phrase` for each `id`.

    `n_background_only` counts how many of the `n_phrases` are not bigrams of the document itself,
    but background bigrams that matched inside longer words.
    """
    matches = score_document_phrases(
        documents.select("id", "text"), background, options
    )
    breakdown = matches.groupBy("id").agg(
        F.count("*").alias("n_phrases"),
        F.count_if(F.col("fg_count") == 0).alias("n_background_only"),
        F.avg("phraseness").alias("mean_phraseness"),
        F.avg("informativeness").alias("mean_informativeness"),
        first_by("phrase", ranking_order("score", "phrase")).alias("best_phrase"),
    )
    return documents.select("id").join(breakdown, "id", "left").fillna(0)


def summarize_scores(scores: DataFrame, group_column: str) -> DataFrame:
    """Return `n_docs`, `n_unmatched` and the mean, exact median and maximum score per group.

    The median comes from a distributed ranking because `percentile` holds a whole group in memory.
    """
    scores = scores.select(group_column, "id", "n_phrases", "score")
    ranked = with_group_rank(scores, [group_column], ["score", "id"])
    is_median_row = F.abs(2 * F.col("rank") - F.col("group_size") - 1) <= 1
    return ranked.groupBy(group_column).agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("n_phrases") == 0).alias("n_unmatched"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(is_median_row, F.col("score"))).alias("median_score"),
        F.max("score").alias("max_score"),
    )


def score_percentiles(
    scores: DataFrame, percentiles: Sequence[int], relative_error: float = 0.0001
) -> DataFrame:
    """Return the approximate score `cutoff` at each `percentile`.

    The rank error is at most `relative_error` times `n_docs`.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary = scores.agg(
        array_literal(percentiles, "bigint").alias("percentile"),
        F.percentile_approx("score", fractions, round(1 / relative_error)).alias(
            "cutoff"
        ),
        F.count("*").alias("n_docs"),
    )
    return summary.select(F.inline(F.arrays_zip("percentile", "cutoff")), "n_docs")
