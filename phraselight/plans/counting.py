"""Plans for tokenization, n-gram counts and frequency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phraselight.analysis import frequencies, stop_words
from phraselight.functions.stop_list import StopList
from phraselight.functions.text import normalize, or_empty, phrase
from phraselight.operators import counts, ngrams
from phraselight.operators.ngrams import PAIR
from phraselight.operators.partitioning import repartition_by_document, spread
from phraselight.plans.inputs import Inputs


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document, remove punctuation and collapse whitespace."""
    texts = spread(Inputs(spark, data_dir).texts("id"))
    return texts.select("id", normalize("text").alias("normalized"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document token, with its position."""
    return ngrams.token_rows(spread(Inputs(spark, data_dir).texts("id")))


def unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unigrams from each line of the text files, without stop word filtering."""
    return ngrams.token_rows(_file_lines(Inputs(spark, data_dir)))


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bigrams within each line of the text files, without stop word filtering."""
    bigrams_df = ngrams.pair_rows(_file_lines(Inputs(spark, data_dir)), StopList())
    return bigrams_df.withColumn("phrase", phrase(*PAIR))


def filter_stop_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document tokens with stop words removed."""
    inputs = Inputs(spark, data_dir)
    return ngrams.word_rows(spread(inputs.texts("id")), inputs.stop_list)


def filter_stop_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document bigrams in which neither token is a stop word."""
    inputs = Inputs(spark, data_dir)
    bigrams_df = ngrams.pair_rows(spread(inputs.texts("id")), inputs.stop_list)
    return bigrams_df.withColumn("phrase", phrase(*PAIR))


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams per document."""
    inputs = Inputs(spark, data_dir)
    return counts.word_counts(
        repartition_by_document(inputs.texts("id"), ["id"]), inputs.stop_list
    )


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams per document."""
    inputs = Inputs(spark, data_dir)
    return counts.pair_counts(
        repartition_by_document(inputs.texts("id"), ["id"]), inputs.stop_list
    )


def rank_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full unigram and bigram frequency lists for the corpus."""
    inputs = Inputs(spark, data_dir)
    return frequencies.frequency_lists(inputs.model(inputs.texts()))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in the corpus."""
    inputs = Inputs(spark, data_dir)
    return counts.top_keywords(inputs.texts(), inputs.stop_list)


def stop_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corpus tokens that are dropped only because they are substrings of a stop word."""
    inputs = Inputs(spark, data_dir)
    return stop_words.find_tokens_dropped_by_substring(inputs.texts(), inputs.stop_list)


def derive_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and write a stop list per language from its top 50 tokens by document frequency."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.table("documents").withColumn("lang", or_empty("lang"))
    candidates = inputs.output("proposals").write(
        stop_words.propose_stop_words(texts, k=50)
    )
    stop_words.write_stop_lists(candidates, inputs.new_path("stop-lists"))
    return candidates


def _file_lines(inputs: Inputs) -> DataFrame:
    return ngrams.line_rows(spread(inputs.files().select("file_path", "text")))
