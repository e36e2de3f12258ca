"""The main jobs: score any foreground against any background."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from phraselight.functions.stop_list import StopList
from phraselight.jobs.backgrounds import Background
from phraselight.jobs.foregrounds import Foreground
from phraselight.operators.model import LanguageModel
from phraselight.operators.phrase_scores import score_all_phrases
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions
from phraselight.storage.output import Output
from phraselight.storage.scratch import scratch_scope

PHRASE_COLUMNS = (
    "phrase",
    "fg_count",
    "bg_count",
    "phraseness",
    "informativeness",
    "score",
)


def run_scoring(
    spark: SparkSession,
    background: Background | LanguageModel,
    foreground: Foreground,
    stop_list: StopList,
    output: Output | None = None,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Score the foreground documents and return the scores, writing them to `output` if given.

    A document's score is the mean over its distinct bigrams. It is high when those bigrams are strong
    collocations and distinctive relative to the background; it does not measure similarity.

    If `background` is a precomputed `LanguageModel`, its own stop list is used.
    """
    with _scratch_scope_for_output(spark, output):
        scores = foreground.score(spark, _model(spark, background, stop_list), options)
        return output.write(scores) if output else scores


def run_phrase_scoring(
    spark: SparkSession,
    background: Background | LanguageModel,
    foreground: Foreground,
    stop_list: StopList,
    output: Output | None = None,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like `run_scoring`, but score each phrase in the combined foreground or the background."""
    with _scratch_scope_for_output(spark, output):
        bg_model = _model(spark, background, stop_list)
        fg_model = LanguageModel.count(foreground.segments(spark), bg_model.stop_list)
        phrases = score_all_phrases(fg_model, bg_model, options).select(*PHRASE_COLUMNS)
        return output.write(phrases) if output else phrases


def _scratch_scope_for_output(
    spark: SparkSession, output: Output | None
) -> AbstractContextManager:
    """Clean up intermediate tables only if the result is written; a lazy result still needs them."""
    return scratch_scope(spark) if output else nullcontext()


def _model(
    spark: SparkSession, background: Background | LanguageModel, stop_list: StopList
) -> LanguageModel:
    if isinstance(background, LanguageModel):
        return background
    return LanguageModel.count(background.segments(spark, stop_list), stop_list)
