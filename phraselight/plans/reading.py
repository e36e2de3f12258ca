"""Plans that read job inputs: documents, stop words, backgrounds and foregrounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.text import or_empty
from phraselight.jobs import requests
from phraselight.jobs.backgrounds import FolderBackground, KeywordBackground
from phraselight.jobs.foregrounds import FolderForeground
from phraselight.operators.counts import pair_counts
from phraselight.operators.ngrams import line_rows, segments
from phraselight.operators.partitioning import spread
from phraselight.plans.inputs import GENERAL_FOLDER, INBOX_FOLDER, Inputs
from phraselight.sources import documents
from phraselight.sources.stop_lists import parse_stop_words


def project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a table with custom column names to the `id`, `text` and `keyword` schema."""
    columns = documents.DocumentColumns(id="doc_id", keyword="source")
    return documents.project_documents(
        Inputs(spark, data_dir).table("documents"), columns
    )


def filter_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled documents referenced as a background by any request."""
    inputs = Inputs(spark, data_dir)
    bg_ids = _read_requests(inputs, requests.DOCUMENT).select("bg_id")
    return documents.filter_by_id(inputs.documents, bg_ids)


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct entries from the stop list text file."""
    return parse_stop_words(spark.read.text(Inputs(spark, data_dir).stop_file()))


def read_file_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all text files and tokenize each line."""
    files = Inputs(spark, data_dir).text_folder().files(spark)
    return segments(line_rows(files.select("file_path", "text")))


def background_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams in the general folder, reading its files line by line."""
    inputs = Inputs(spark, data_dir)
    background = FolderBackground(inputs.text_folder(GENERAL_FOLDER))
    return pair_counts(background.segments(spark, inputs.stop_list), inputs.stop_list)


def background_from_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams in the text built from the top 20 corpus keywords."""
    inputs = Inputs(spark, data_dir)
    background = KeywordBackground(inputs.documents)
    return pair_counts(background.segments(spark, inputs.stop_list), inputs.stop_list)


def background_from_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams in each crawled document referenced as a background by any request."""
    bg_documents = filter_by_id(spark, data_dir).select("id", "text")
    return pair_counts(bg_documents, Inputs(spark, data_dir).stop_list)


def background_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams in each background text supplied inline with a request."""
    inputs = Inputs(spark, data_dir)
    bg_texts = _read_requests(inputs, requests.TEXT).select(
        "request_id", F.col("bg_text").alias("text")
    )
    return pair_counts(bg_texts.distinct(), inputs.stop_list)


def foreground_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled document's tokens and the raw `match_text` used for phrase matching."""
    texts = spread(Inputs(spark, data_dir).texts("id"))
    return segments(texts.withColumn("match_text", or_empty("text")))


def foreground_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's tokens and the raw `match_text` used for phrase matching."""
    score_requests = Inputs(spark, data_dir).table("score_requests")
    fg_texts = score_requests.select(
        "request_id", F.col("fg_text").alias("text")
    ).distinct()
    return segments(fg_texts.withColumn("match_text", or_empty("text")))


def foreground_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox folder as a single foreground.

    Return each line's tokens and the token boundaries (`gap` rows) of the concatenated files.
    """
    return FolderForeground(Inputs(spark, data_dir).text_folder(INBOX_FOLDER)).describe(
        spark
    )


def _read_requests(inputs: Inputs, kind: str) -> DataFrame:
    return inputs.table("score_requests").filter(F.col("bg_kind") == kind)
