"""Audit an existing stop list, or derive one from a corpus."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal
from phraselight.functions.measures import frequency_order
from phraselight.functions.stop_list import StopList, StopMatch
from phraselight.functions.text import BREAK, tokens
from phraselight.operators.counts import document_frequencies
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import key_columns, sliding_windows, word_arrays
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import spread


def find_tokens_dropped_by_substring(
    texts: DataFrame, stop_list: StopList
) -> DataFrame:
    """Find tokens that the stop list drops under substring matching but not exact matching.

    Returns `token`, the first `entry` containing it, its occurrence count `n` and `n_docs`.
    """
    is_substring_match = replace(stop_list, match=StopMatch.SUBSTRING).drops("term")
    is_exact_match = replace(stop_list, match=StopMatch.EXACT).drops("term")
    dropped = _token_frequencies(texts.select("text")).filter(
        is_substring_match & ~is_exact_match
    )
    entries = array_literal(stop_list.entries, "string")
    matches = F.filter(entries, lambda entry: entry.contains(F.col("term")))
    return dropped.select(
        F.col("term").alias("token"), matches[0].alias("entry"), "n", "n_docs"
    )


def propose_stop_words(texts: DataFrame, k: int) -> DataFrame:
    """Propose the top k tokens by document frequency as stop words for each `lang`.

    Returns `lang`, `token`, `n_docs`, `n`, the `doc_share` of the language's texts, and `rank`.
    """
    texts = texts.select("lang", "text")
    frequencies = _token_frequencies(texts).withColumnRenamed("term", "token")
    top_tokens = top_rows(
        frequencies, frequency_order("n_docs", "n", "token"), k, ["lang"]
    )
    doc_share = F.col("n_docs") / F.col("count")
    with_totals = top_tokens.join(texts.groupBy("lang").count(), "lang")
    return with_totals.select(
        "lang", "token", "n_docs", "n", doc_share.alias("doc_share"), "rank"
    )


def write_stop_lists(proposals: DataFrame, path: str) -> None:
    """Write `propose_stop_words` output as one text file per language in `<path>/lang=<lang>`."""
    sorted_proposals = proposals.repartition("lang").sortWithinPartitions(
        "lang", "rank"
    )
    sorted_proposals.select("lang", "token").write.partitionBy("lang").text(path)


def count_with_derived_stop_lists(texts: DataFrame, k: int) -> LanguageModel:
    """Like `LanguageModel.count`, but with k stop words per `lang` from `propose_stop_words`."""
    stop_words = LookupTable.of(
        propose_stop_words(texts, k).select("lang", "token", "rank")
    )
    bigrams = (
        sliding_windows(word_arrays(spread(texts), StopList()))
        .filter(F.col("w1") != BREAK)
        .drop("pos")
    )
    # If the stop word lookup needs no shuffle, filter before aggregating the bigrams.
    counts = bigrams.withColumn("n", F.lit(1))
    if not stop_words.is_small:
        counts = bigrams.groupBy(bigrams.columns).agg(F.count("*").alias("n"))
    # Drop bigrams starting with a stop word; mask a trailing one so it doesn't count as a phrase.
    filtered = lookup(
        counts, stop_words.renamed("lang", "w1", "stop"), ["lang", "w1"], "anti"
    )
    filtered = lookup(
        filtered, stop_words.renamed("lang", "w2", "stop"), ["lang", "w2"]
    )
    filtered = filtered.withColumn(
        "w2", F.when(F.isnull("stop"), F.col("w2")).otherwise(BREAK)
    )
    filtered = filtered.groupBy(bigrams.columns).agg(F.sum("n").alias("n"))
    return LanguageModel.from_links(filtered, key_columns(texts), StopList())


def _token_frequencies(texts: DataFrame) -> DataFrame:
    return document_frequencies(
        spread(texts).withColumn("terms", tokens("text")).drop("text")
    )
