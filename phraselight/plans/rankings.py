"""Document rankings with alternative scoring options and backgrounds, plus score reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.analysis import comparisons, evaluation, revisions, summaries
from phraselight.functions.measures import ranking_order
from phraselight.functions.stop_list import StopMatch
from phraselight.jobs.foregrounds import TableForeground
from phraselight.operators.counts import keyword_texts, top_keywords
from phraselight.operators.document_scores import (
    score_documents,
    score_under_every_match,
)
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import line_rows
from phraselight.operators.ordering import with_group_rank, with_rank
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions, Vocabulary
from phraselight.plans.inputs import GENERAL_FOLDER, Inputs

WEIGHTINGS = ((1, 1), (1, 0), (0, 1), (1, 5), (1, 20))
SPECIALIST_FOLDER = "topic_01"


def rank_corpus_exact_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus with exact stop word matching, so substrings of stop words are kept."""
    inputs = Inputs(spark, data_dir)
    stop_list = replace(inputs.stop_list, match=StopMatch.EXACT)
    return _rank_crawl(
        inputs, LanguageModel.count(inputs.lines(GENERAL_FOLDER), stop_list)
    )


def rank_corpus_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus, smoothing unigram probabilities over foreground and background words."""
    inputs = Inputs(spark, data_dir)
    return _rank_crawl(
        inputs, inputs.general_model(), ScoringOptions(vocabulary=Vocabulary.WORDS)
    )


def rank_corpus_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each document against the rest of the corpus (leave-one-out)."""
    inputs = Inputs(spark, data_dir)
    return _rank_crawl(
        inputs, inputs.model(inputs.texts()), ScoringOptions(leave_out=True)
    )


def rank_within_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank documents within each search keyword group against that group's top 20 words."""
    inputs = Inputs(spark, data_dir)
    top_words = top_keywords(inputs.texts("keyword"), inputs.stop_list)
    backgrounds = inputs.model(keyword_texts(top_words))
    scores = score_documents(inputs.texts("id", "keyword"), backgrounds)
    scores = scores.select("id", "keyword", "n_phrases", "score")
    return with_group_rank(scores, ["keyword"], ranking_order("score", "id")).drop(
        "group_size"
    )


def rank_files_vs_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the text files, scoring each individually against the full corpus."""
    inputs = Inputs(spark, data_dir)
    files = inputs.files().select("file_path", "text")
    scores = score_documents(files, inputs.model(inputs.texts()), as_files=True)
    scores = scores.select("file_path", "n_phrases", "score")
    return with_rank(scores, ranking_order("score", "file_path"))


def weighted_score_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus under five weightings of phraseness and informativeness."""
    inputs = Inputs(spark, data_dir)
    scores = score_documents(inputs.texts("id"), inputs.general_model())
    bigint_weights = {
        name: F.col(name).cast("bigint") for name in ("phrase_weight", "info_weight")
    }
    return comparisons.sweep_weights(scores, WEIGHTINGS).withColumns(bigint_weights)


def compare_match_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the raw, normalized and token match modes."""
    inputs = Inputs(spark, data_dir)
    scores = score_under_every_match(inputs.texts("id"), inputs.general_model())
    return scores.select("id", "match_mode", "n_phrases", "score")


def background_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's rank change from the general to a topic-specific background."""
    inputs = Inputs(spark, data_dir)
    lines = line_rows(inputs.files(GENERAL_FOLDER, SPECIALIST_FOLDER)).select(
        "folder", "text"
    )
    folder_models = inputs.model(lines)
    return comparisons.compare_rankings(
        inputs.documents, folder_models, GENERAL_FOLDER, SPECIALIST_FOLDER
    )


def closest_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the folder whose language model best fits each document."""
    inputs = Inputs(spark, data_dir)
    return comparisons.find_closest_folders(
        inputs.documents, inputs.files(), inputs.stop_list
    )


def keyword_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize document scores by search keyword."""
    inputs = Inputs(spark, data_dir)
    background = inputs.model_of(inputs.background_document())
    scores = score_documents(inputs.texts("id", "keyword"), background)
    return summaries.summarize_scores(scores, "keyword")


def explain_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mean phraseness, mean informativeness and top-scoring phrase."""
    inputs = Inputs(spark, data_dir)
    return summaries.explain_scores(inputs.documents, inputs.general_model())


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fetched version of a document against the previous version."""
    inputs = Inputs(spark, data_dir)
    return revisions.revision_scores(
        inputs.table("crawl_feed"), inputs.documents, inputs.stop_list
    )


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus against the saved baseline text and return the mean grade per decile."""
    inputs = Inputs(spark, data_dir)
    ranking = _rank_crawl(inputs, inputs.model_of(inputs.baseline()))
    return evaluation.grades_by_decile(ranking, inputs.table("doc_ratings"))


def _rank_crawl(
    inputs: Inputs, background: LanguageModel, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    return TableForeground(inputs.documents).score(inputs.spark, background, options)
