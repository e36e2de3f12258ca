"""Score each version of a document against its previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.operators.document_scores import score_against_own_backgrounds
from phraselight.operators.joins import filter_by_keys
from phraselight.operators.ordering import with_previous
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions
from phraselight.sources.feed import usable_fetches


def revision_scores(
    feed: DataFrame,
    documents: DataFrame,
    stop_list: StopList,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score each fetched text against the document's previous fetch (`previous_fetch_id`).

    A document's first fetch is scored against its text in `documents`. Fetches are sorted without
    the text column, and without a window function because they may be skewed towards one document.
    """
    fetches = usable_fetches(feed).filter(~F.col("gone"))
    sort_keys = ["id", "fetched_at", "fetch_id"]
    lagged = with_previous(
        fetches.select(*sort_keys).distinct(),
        sort_keys,
        F.struct(*sort_keys),
        "previous",
    )
    previous_fetch_id = F.when(
        F.col("previous.id") == F.col("id"), F.col("previous.fetch_id")
    )

    # Fetched versions are keyed by fetch id; the stored version is keyed by document id.
    revisions = lagged.select(
        "fetch_id",
        "id",
        previous_fetch_id.alias("previous_fetch_id"),
        previous_fetch_id.isNull().alias("is_stored"),
        F.coalesce(previous_fetch_id, "id").alias("version"),
    )
    texts = fetches.select("fetch_id", "text").distinct()
    stored_docs = filter_by_keys(documents, lagged.select("id"))
    versions = texts.select(F.lit(False), "*").union(
        stored_docs.select(F.lit(True), "id", "text")
    )
    version_keys = ["is_stored", "version"]
    with_backgrounds = revisions.join(
        versions.toDF(*version_keys, "bg_text"), version_keys, "left"
    )
    text_pairs = with_backgrounds.drop(*version_keys).join(texts, "fetch_id")
    scores = score_against_own_backgrounds(text_pairs, stop_list, options)
    return scores.select("fetch_id", "id", "previous_fetch_id", "n_phrases", "score")
