"""Batch scoring of user-supplied texts, each against the background specified by its request.

A request has a `request_id`, an `fg_text`, a `bg_kind` and a kind-specific argument: `bg_id` for
'document', `bg_folder` for 'files', `bg_text` for 'text' and none for 'keywords'. Rows with the same
`request_id` are duplicates. Each background is counted once, however many requests reference it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.jobs.backgrounds import KeywordBackground
from phraselight.operators.document_scores import (
    score_against_own_backgrounds,
    score_documents,
)
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import line_rows
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions
from phraselight.sources.documents import filter_by_id
from phraselight.storage.output import Output
from phraselight.storage.scratch import materialize, scratch_scope
from phraselight.storage.tables import KeyedTable

KINDS = KEYWORDS, DOCUMENT, FILES, TEXT = "keywords", "document", "files", "text"
OK = "ok"
BAD_KIND = "bad_kind"
NO_BACKGROUND = "no_background"


@dataclass(frozen=True)
class BackgroundSources:
    """Source data for the backgrounds that requests can reference.

    Attributes:
        documents: `id` and `text`, for the kinds 'keywords' and 'document'.
        files: `folder` and `text`, as whole files or as lines, for the kind 'files'.
        keyword_report: where to write the corpus's keywords when they are used.
    """

    documents: DataFrame | None = None
    files: DataFrame | None = None
    keyword_report: Output | None = None


def score_requests(
    requests: DataFrame,
    sources: BackgroundSources,
    stop_list: StopList,
    kinds: Sequence[str] = KINDS,
    output: Output | None = None,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score requests of the given kinds and return `request_id`, `n_phrases` and `score`.

    A request that references a missing background is scored against an empty one.
    """
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"Choose among the kinds {KINDS}, not {kinds}.")
    text = F.col("fg_text").alias("text")
    score_dfs = []
    if shared_kinds := [kind for kind in kinds if kind != TEXT]:
        backgrounds = (
            _load_requested_backgrounds(requests, sources, stop_list, kind)
            for kind in shared_kinds
        )
        models = LanguageModel.count(
            reduce(DataFrame.unionByName, backgrounds), stop_list
        )
        texts = _filter_by_kind(requests, *shared_kinds).select(
            "request_id", _requested_background_name(), text
        )
        score_dfs.append(
            score_documents(texts.distinct(), models, options).drop("background")
        )
    if TEXT in kinds:
        texts = _filter_by_kind(requests, TEXT).select("request_id", text, "bg_text")
        score_dfs.append(
            score_against_own_backgrounds(texts.distinct(), stop_list, options)
        )
    scores = reduce(DataFrame.unionByName, score_dfs).select(
        "request_id", "n_phrases", "score"
    )
    return output.write(scores) if output else scores


def validate_requests(requests: DataFrame, sources: BackgroundSources) -> DataFrame:
    """Add each request's `status`: 'ok', 'bad_kind' or 'no_background'."""
    documents = _select_requested_documents(requests, sources).select(
        _background_name(DOCUMENT, "id")
    )
    folders = sources.files.select(_background_name(FILES, "folder")).distinct()
    known_backgrounds = LookupTable.of(
        documents.union(folders).withColumn("is_known", F.lit(True))
    )
    kind = F.col("bg_kind")
    has_background = (
        F.col("is_known")
        | (kind == KEYWORDS)
        | ((kind == TEXT) & F.col("bg_text").isNotNull())
    )
    status = (
        F.when(has_background, OK)
        .when(kind.isin(*KINDS), NO_BACKGROUND)
        .otherwise(BAD_KIND)
    )
    joined = lookup(
        requests.select("*", _requested_background_name()),
        known_backgrounds,
        ["background"],
    )
    return joined.select(*requests.columns, status.alias("status"))


def run_requests(
    requests: DataFrame,
    sources: BackgroundSources,
    stop_list: StopList,
    scores_path: str,
    quarantine_path: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Validate a batch, score the valid requests and quarantine the rest with a rejection reason.

    Requests scored by an earlier run are skipped. Quarantined requests are retried, and removed from
    the quarantine once their background exists. Returns `request_id`, `status`, `n_phrases` and
    `score` for all requests processed so far.
    """
    spark = requests.sparkSession
    results = KeyedTable(spark, scores_path, ["request_id"])
    quarantine = KeyedTable(spark, quarantine_path, ["request_id"])
    with scratch_scope(spark):
        requests = requests.distinct()
        if results.exists():
            completed = results.read().filter(F.col("status") == OK)
            requests = requests.join(completed, "request_id", "anti")
        validated = materialize(validate_requests(requests, sources))
        valid = validated.filter(F.col("status") == OK)
        rejected = validated.filter(F.col("status") != OK)

        resolved = None
        if quarantine.exists():
            resolved = valid.join(quarantine.read(), "request_id", "semi")
        quarantine.upsert(
            rejected.withColumnRenamed("status", "reason"), deleted=resolved
        )
        scores = score_requests(valid, sources, stop_list, options=options)
        scored = scores.select(
            "request_id", F.lit(OK).alias("status"), "n_phrases", "score"
        )
        unscored = rejected.select("request_id", "status")
        results.upsert(scored.unionByName(unscored, allowMissingColumns=True))
    return results.read()


def _filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(F.col("bg_kind").isin(*kinds))


def _background_name(kind: str, key_col: str) -> Column:
    return F.concat(F.lit(f"{kind}:"), F.col(key_col).cast("string")).alias(
        "background"
    )


def _requested_background_name() -> Column:
    kind = F.col("bg_kind")
    return (
        F.when(kind == KEYWORDS, KEYWORDS)
        .when(kind == DOCUMENT, _background_name(DOCUMENT, "bg_id"))
        .when(kind == FILES, _background_name(FILES, "bg_folder"))
        .alias("background")
    )


def _select_requested_documents(
    requests: DataFrame, sources: BackgroundSources
) -> DataFrame:
    return filter_by_id(
        sources.documents, _filter_by_kind(requests, DOCUMENT).select("bg_id")
    )


def _load_requested_backgrounds(
    requests: DataFrame, sources: BackgroundSources, stop_list: StopList, kind: str
) -> DataFrame:
    """Return the segments (`background`, `text`) of the requested backgrounds of the given kind."""
    if kind == DOCUMENT:
        return _select_requested_documents(requests, sources).select(
            _background_name(kind, "id"), "text"
        )
    if kind == FILES:
        folders = (
            _filter_by_kind(requests, kind)
            .select(F.col("bg_folder").alias("folder"))
            .distinct()
        )
        files = lookup(sources.files, LookupTable.of(folders), ["folder"], "semi")
        return line_rows(files).select(_background_name(kind, "folder"), "text")
    # Keyword extraction scans the whole corpus, so skip it if the batch has no keyword requests.
    corpus = (
        sources.documents.limit(0)
        if _filter_by_kind(requests, kind).isEmpty()
        else sources.documents
    )
    keywords = KeywordBackground(corpus, report=sources.keyword_report)
    segments = keywords.segments(requests.sparkSession, stop_list)
    return segments.select(F.lit(KEYWORDS).alias("background"), "text")
