"""Word and phrase frequencies.

Counts are grouped by all columns other than `text`. Every count uses partial aggregation, so even
a frequent word or a large group shuffles only one row per term per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.measures import frequency_order
from phraselight.functions.stop_list import StopList
from phraselight.functions.text import BREAK, pair_phrases
from phraselight.operators import ngrams
from phraselight.operators.ngrams import PAIR, key_columns
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import spread

KEYWORD_COUNT = 20


def word_counts(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return the occurrence count `n` of each `word`."""
    words = ngrams.word_rows(texts, stop_list)
    return words.groupBy(*key_columns(texts), "word").agg(F.count("*").alias("n"))


def pair_counts(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return the occurrence count `n` of each bigram (`w1`, `w2`)."""
    pairs = ngrams.pair_rows(texts, stop_list)
    return pairs.groupBy(*key_columns(texts), *PAIR).agg(F.count("*").alias("n"))


def link_counts(arrays: DataFrame, size: int = 2) -> DataFrame:
    """Count words and n-grams of `size` words in a single pass over the `words` arrays.

    Each occurrence of a word `w1` is counted once, with the rest of the n-gram it starts, or padded
    with BREAK if it starts none. Summing `n` by `w1` therefore gives the word counts.
    """
    first_column, *remaining_columns = columns = ngrams.word_columns(size)
    windows = (
        ngrams.sliding_windows(arrays, size)
        .filter(F.col(first_column) != BREAK)
        .drop("pos")
    )
    if size > 2:
        is_complete = ngrams.is_phrase(columns)
        windows = windows.withColumns(
            {
                c: F.when(is_complete, F.col(c)).otherwise(BREAK)
                for c in remaining_columns
            }
        )
    return windows.groupBy(*windows.columns).agg(F.count("*").alias("n"))


def phrase_arrays(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Replace `text` with `terms`, an array of its bigrams as 'w1 w2', including duplicates."""
    arrays = ngrams.word_arrays(texts, stop_list)
    return arrays.withColumn("terms", pair_phrases("words")).drop("words")


def word_and_phrase_arrays(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Like `phrase_arrays`, but also include the text's individual words in `terms`."""
    terms = F.concat(F.array_remove("words", BREAK), pair_phrases("words"))
    return ngrams.word_arrays(texts, stop_list).withColumn("terms", terms).drop("words")


def explode_distinct_terms(arrays: DataFrame) -> DataFrame:
    """Explode each `terms` array into one row per distinct `term`."""
    exploded = arrays.withColumn("term", F.explode_outer(F.array_distinct("terms")))
    return exploded.drop("terms").filter(F.col("term").isNotNull())


def document_frequencies(arrays: DataFrame) -> DataFrame:
    """Return the occurrence count `n` and document frequency `n_docs` of each `term` in `terms`.

    Each row emits its distinct terms followed by all its terms, so both counts share one shuffle.
    """
    keys = [name for name in arrays.columns if name != "terms"]
    exploded = arrays.withColumn("once", F.array_distinct("terms")).select(
        *keys,
        F.size("once").alias("n_distinct"),
        F.posexplode_outer(F.concat("once", "terms")).alias("index", "term"),
    )
    is_distinct_entry = F.col("index") < F.col("n_distinct")
    return (
        exploded.filter(F.col("term").isNotNull())
        .groupBy(*keys, "term")
        .agg(
            F.count_if(~is_distinct_entry).alias("n"),
            F.count_if(is_distinct_entry).alias("n_docs"),
        )
    )


def top_keywords(
    texts: DataFrame, stop_list: StopList, k: int = KEYWORD_COUNT
) -> DataFrame:
    """Return `word`, `n` and `rank` for the k most frequent words, breaking ties by code point."""
    counts = word_counts(spread(texts), stop_list)
    return top_rows(counts, frequency_order("n", "word"), k, key_columns(texts))


def keyword_texts(keywords: DataFrame) -> DataFrame:
    """Concatenate each group's `top_keywords` into one `text`, in rank order."""
    keys = keywords.drop("word", "n", "rank").columns
    ranked_words = F.array_sort(F.collect_list(F.struct("rank", "word")))["word"]
    return keywords.groupBy(*keys).agg(F.array_join(ranked_words, " ").alias("text"))
