"""End-to-end scoring jobs for each combination of foreground and background type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.jobs import requests
from phraselight.jobs.backgrounds import (
    Background,
    FolderBackground,
    KeywordBackground,
    RowsBackground,
    TextBackground,
)
from phraselight.jobs.foregrounds import (
    EachFolderForeground,
    FolderForeground,
    Foreground,
    TableForeground,
    TextForeground,
)
from phraselight.jobs.model_store import ModelStore
from phraselight.jobs.requests import BackgroundSources
from phraselight.jobs.scoring import run_phrase_scoring, run_scoring
from phraselight.plans.inputs import GENERAL_FOLDER, INBOX_FOLDER, Inputs
from phraselight.sources.stop_lists import read_stop_list
from phraselight.storage.output import Output

# The most common function words in German, English, French and Spanish.
MULTILINGUAL_STOP_WORDS = (
    "der die das und nicht the of and to that de la les que el los"
)


def rank_corpus_vs_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all crawled documents against the corpus's top 20 keywords."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, _keyword_background(inputs), TableForeground(inputs.documents))


def rank_corpus_vs_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all crawled documents against a single document from the corpus."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, inputs.background_document(), TableForeground(inputs.documents))


def rank_corpus_vs_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all crawled documents against the general folder."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, _general_background(inputs), TableForeground(inputs.documents))


def rank_corpus_vs_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one model per folder, then rank the corpus against the general folder's model."""
    inputs = Inputs(spark, data_dir)
    store = ModelStore(spark, inputs.new_path("models"))
    store.save(inputs.files(), inputs.stop_list)
    try:
        background = store.load(GENERAL_FOLDER, inputs.stop_list)
    except KeyError:
        background = TextBackground("")
    foreground = TableForeground(inputs.documents)
    return run_scoring(
        spark, background, foreground, inputs.stop_list, inputs.output("scores")
    )


def rank_corpus_vs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all crawled documents against a user-supplied text."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, inputs.baseline(), TableForeground(inputs.documents))


def score_files_vs_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox folder as a single text against the corpus's top 20 keywords."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, _keyword_background(inputs), _inbox_foreground(inputs))


def score_files_vs_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox folder as a single text against a crawled document."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, inputs.background_document(), _inbox_foreground(inputs))


def score_files_vs_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox folder as a single text against the general folder."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, _general_background(inputs), _inbox_foreground(inputs))


def score_files_vs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox folder as a single text against a user-supplied text."""
    inputs = Inputs(spark, data_dir)
    return _run(inputs, inputs.baseline(), _inbox_foreground(inputs))


def score_each_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each folder of text files separately against the general folder."""
    inputs = Inputs(spark, data_dir)
    root = inputs.text_folder()
    foreground = EachFolderForeground(root, expected=inputs.files().select("folder"))
    return _run(
        inputs, FolderBackground(inputs.path_list(root, GENERAL_FOLDER)), foreground
    )


def score_path_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a folder list as one text against another list, whose duplicate entry counts twice."""
    inputs = Inputs(spark, data_dir)
    fg_folders = ("topic_02", INBOX_FOLDER, "topic_01")
    bg_folders = (GENERAL_FOLDER, "topic_03", "topic_04", "topic_03")
    root = inputs.text_folder(*fg_folders, *bg_folders)
    background = FolderBackground(inputs.path_list(root, *bg_folders))
    return _run(
        inputs, background, FolderForeground(inputs.path_list(root, *fg_folders))
    )


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one user-supplied text against the entire corpus."""
    inputs = Inputs(spark, data_dir)
    return _run(
        inputs, RowsBackground(inputs.documents), TextForeground(inputs.baseline().text)
    )


def score_texts_vs_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests that use the corpus's top keywords as their background."""
    inputs = Inputs(spark, data_dir)
    sources = BackgroundSources(
        inputs.documents, keyword_report=inputs.output("keywords")
    )
    return _score_requests(inputs, requests.KEYWORDS, sources)


def score_texts_vs_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request's text against the crawled document specified in the request."""
    inputs = Inputs(spark, data_dir)
    return _score_requests(
        inputs, requests.DOCUMENT, BackgroundSources(inputs.documents)
    )


def score_texts_vs_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request's text against the folder specified in the request."""
    inputs = Inputs(spark, data_dir)
    sources = BackgroundSources(files=inputs.text_folder().lines(spark))
    return _score_requests(inputs, requests.FILES, sources)


def score_texts_vs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request's text against the background text supplied in the request."""
    return _score_requests(Inputs(spark, data_dir), requests.TEXT, BackgroundSources())


def run_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all requests, score the valid ones and quarantine the rest."""
    inputs = Inputs(spark, data_dir)
    return requests.run_requests(
        inputs.table("score_requests"),
        BackgroundSources(inputs.documents, inputs.files()),
        inputs.stop_list,
        scores_path=inputs.new_path("scores"),
        quarantine_path=inputs.new_path("quarantine"),
    )


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a multilingual table with custom column names against one of its sources."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.table("documents")
    return run_scoring(
        spark,
        RowsBackground(documents.filter(F.col("source") == "src0")),
        TableForeground(documents, id_column="doc_id"),
        StopList.of(MULTILINGUAL_STOP_WORDS),
        inputs.output("ranking"),
    )


def score_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every phrase that occurs in the inbox folder or the general folder."""
    inputs = Inputs(spark, data_dir)
    stop_list = read_stop_list(spark, inputs.stop_file())
    output = inputs.output("phrases")
    return run_phrase_scoring(
        spark, _general_background(inputs), _inbox_foreground(inputs), stop_list, output
    )


def write_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus against the inbox folder, export to CSV and return the written rows."""
    inputs = Inputs(spark, data_dir)
    csv_output = Output(
        inputs.new_path("ranking"), format="csv", options={"header": "true"}
    )
    background = RowsBackground(inputs.lines(INBOX_FOLDER))
    foreground = TableForeground(inputs.documents)
    return run_scoring(spark, background, foreground, inputs.stop_list, csv_output)


def _run(inputs: Inputs, background: Background, foreground: Foreground) -> DataFrame:
    stop_list = read_stop_list(inputs.spark, inputs.stop_file())
    return run_scoring(
        inputs.spark, background, foreground, stop_list, inputs.output("scores")
    )


def _score_requests(inputs: Inputs, kind: str, sources: BackgroundSources) -> DataFrame:
    batch = inputs.table("score_requests")
    output = inputs.output("scores")
    return requests.score_requests(batch, sources, inputs.stop_list, [kind], output)


def _keyword_background(inputs: Inputs) -> Background:
    return KeywordBackground(inputs.documents, report=inputs.output("keywords"))


def _general_background(inputs: Inputs) -> Background:
    return FolderBackground(inputs.text_folder(GENERAL_FOLDER))


def _inbox_foreground(inputs: Inputs) -> Foreground:
    return FolderForeground(inputs.text_folder(INBOX_FOLDER))
