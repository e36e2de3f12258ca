"""Evaluate phrase scores and document rankings against rater judgements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.measures import ranking_order, first_by
from phraselight.operators.document_phrases import score_own_phrases
from phraselight.operators.joins import filter_by_keys
from phraselight.operators.model import LanguageModel

_MEASURE_COLUMNS = {
    "phraseness": "phraseness",
    "informativeness": "informativeness",
    "sum": "score",
}


def build_labeled_phrases(
    documents: DataFrame, labels: DataFrame, background: LanguageModel
) -> DataFrame:
    """Return each document's labeled bigrams with their measures, `n_verdicts` and `n_accepted`.

    `labels` has columns `id`, `phrase`, `rater` and `accepted`. Rows are deduplicated and null
    labels are ignored. Only labeled documents are scored.
    """
    label_counts = (
        labels.dropna(subset=["phrase", "accepted"])
        .distinct()
        .groupBy("id", "phrase")
        .agg(
            F.count("*").alias("n_verdicts"), F.count_if("accepted").alias("n_accepted")
        )
    )
    labeled_docs = filter_by_keys(documents.select("id", "text"), labels.select("id"))
    phrases = score_own_phrases(labeled_docs, background).select(
        "id", "phrase", *_MEASURE_COLUMNS.values()
    )
    return phrases.join(label_counts, ["id", "phrase"])


def count_hits_by_measure(labeled_phrases: DataFrame) -> DataFrame:
    """Per `measure`, count documents whose top labeled phrase was accepted (`n_hits` of `n_docs`)."""

    def is_top_accepted(column: str) -> Column:
        return first_by(F.col("n_accepted") > 0, ranking_order(column, "phrase"))

    doc_hits = labeled_phrases.groupBy("id").agg(
        *(is_top_accepted(c).alias(name) for name, c in _MEASURE_COLUMNS.items())
    )
    hit_counts = doc_hits.agg(
        F.count("*").alias("n_docs"),
        *(F.count_if(m).alias(m) for m in _MEASURE_COLUMNS),
    )
    by_measure = hit_counts.unpivot(
        "n_docs", list(_MEASURE_COLUMNS), "measure", "n_hits"
    )
    return by_measure.select("measure", "n_docs", "n_hits")


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `grade_sum` per `id`, ignoring duplicate rows and null grades."""
    valid_ratings = ratings.dropna(subset="grade").distinct()
    return valid_ratings.groupBy("id").agg(
        F.count("*").alias("n_ratings"), F.sum("grade").alias("grade_sum")
    )


def grades_by_decile(ranking: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute `n_docs`, `n_ratings` and `mean_grade` per ranking decile, where 1 is the top."""
    decile = F.expr(f"1 + 10 * (rank - 1) DIV {max(ranking.count(), 1)}")
    return (
        ranking.join(aggregate_ratings(ratings), "id", "left")
        .groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("n_docs"),
            F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
            (F.sum("grade_sum") / F.sum("n_ratings")).alias("mean_grade"),
        )
    )
