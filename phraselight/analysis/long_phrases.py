"""Mine maximal frequent phrases across documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.functions.text import phrase
from phraselight.operators import ngrams
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.partitioning import repartition_by_document
from phraselight.storage.scratch import materialize


def find_maximal_phrases(
    documents: DataFrame, stop_list: StopList, min_docs: int = 5, max_words: int = 8
) -> DataFrame:
    """Find n-grams that occur in at least `min_docs` documents and have no frequent extension.

    Returns `phrase`, `n_words` and `n_docs`. An n-gram can only be frequent if its prefix is, so
    each pass doubles the length and keeps only the positions where a frequent prefix starts.
    """
    texts = repartition_by_document(documents.select("id", "text"), ["id"])
    windows = ngrams.sliding_windows(ngrams.word_arrays(texts, stop_list), max_words)
    # BREAK is an empty string, so truncating at the first double space stops at the first BREAK.
    lookahead = F.rtrim(
        F.substring_index(phrase(*ngrams.word_columns(max_words)), "  ", 1)
    )
    candidates = windows.filter(ngrams.is_phrase()).select(
        "id", lookahead.alias("ahead")
    )

    length = 2
    pass_results = [_find_frequent_ngrams(candidates, length, length, min_docs)]
    while length < max_words:
        extendable = candidates.filter(_word_count("ahead") > length)
        with_prefix = extendable.withColumn(
            "phrase", F.substring_index("ahead", " ", length)
        )
        candidates = materialize(
            lookup(with_prefix, pass_results[-1], ["phrase"], "semi").drop("phrase")
        )
        min_length = length + 1
        length = min(2 * length, max_words)
        pass_results.append(
            _find_frequent_ngrams(candidates, min_length, length, min_docs)
        )

    frequent = reduce(DataFrame.unionByName, (result.rows for result in pass_results))
    subphrases = F.array(
        F.expr("substring_index(phrase, ' ', n_words - 1)"),
        F.expr("substring_index(phrase, ' ', 1 - n_words)"),
    )
    non_maximal = frequent.filter(F.col("n_words") > 2).select(
        F.explode(subphrases).alias("phrase")
    )
    return frequent.join(non_maximal.distinct(), "phrase", "anti")


def _word_count(column: str) -> Column:
    return F.length(column) - F.length(F.replace(column, F.lit(" "))) + 1


def _find_frequent_ngrams(
    candidates: DataFrame, min_length: int, max_length: int, min_docs: int
) -> LookupTable:
    lengths = F.sequence(
        F.lit(min_length), F.least(F.lit(max_length), _word_count("ahead"))
    )
    doc_ngrams = candidates.withColumn("n_words", F.explode(lengths)).select(
        "id",
        F.expr("substring_index(ahead, ' ', n_words)").alias("phrase"),
        F.col("n_words").cast("bigint"),
    )
    doc_counts = (
        doc_ngrams.distinct()
        .groupBy("phrase", "n_words")
        .agg(F.count("*").alias("n_docs"))
    )
    return LookupTable.of(doc_counts.filter(F.col("n_docs") >= min_docs))
