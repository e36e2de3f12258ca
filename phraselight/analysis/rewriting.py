"""Phrase-based text rewriting: collocation merging and extractive summarisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.analysis.frequencies import with_phraseness
from phraselight.functions.measures import ranking_order, round_significant
from phraselight.functions.text import or_empty, tokens
from phraselight.operators import ngrams
from phraselight.operators.document_phrases import score_own_phrases
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import PAIR, key_columns
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import (
    SAMPLE_WEIGHT,
    repartition_by_document,
    text_task_count,
)

_SENTENCE_END = r"[\r\n]|(?<=[.!?])\s"
_TRIMMED = r"(?s)\S(.*\S)?"


def merge_collocations(
    documents: DataFrame, corpus: LanguageModel, min_count: int = 5
) -> DataFrame:
    """Replace `text` by its tokens as `segmented`, with '_' inside `n_joined` fixed expressions.

    An expression is a pair that the corpus has `min_count` times, with positive phraseness. Where
    two overlap, the stronger one is joined, or else the left one. The other columns identify a row.
    """
    keys = key_columns(documents)
    collocations = LookupTable.of(
        with_phraseness(corpus.phrases.rows.filter(F.col("n") >= min_count), corpus)
        .filter("phraseness > 0")
        .select(*PAIR, round_significant("phraseness").alias("strength"))
    )
    doc_tokens = (
        repartition_by_document(documents, keys)
        .withColumn("words", tokens("text"))
        .drop("text")
    )
    bigrams = ngrams.sliding_windows(
        doc_tokens.withColumn("words", corpus.stop_list.mask("words"))
    )
    frequencies = corpus.phrases.recurring().rows.withColumnRenamed("n", SAMPLE_WEIGHT)
    matches = lookup(
        bigrams.filter(ngrams.is_phrase()), collocations, PAIR, "inner", frequencies
    )
    merge_positions = (
        repartition_by_document(matches, keys)
        .withColumn("is_joined", _wins_overlap(keys, -1) & _wins_overlap(keys, 1))
        .filter("is_joined")
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("cuts"))
    )
    segments_sql = """zip_with(array_prepend(cuts, 0), array_append(cuts, size(words)),
        (start, end) -> array_join(slice(words, start + 1, end - start), ' '))"""
    return (
        doc_tokens.join(merge_positions, keys, "left")
        .withColumn("cuts", F.coalesce("cuts", F.array()))
        .selectExpr(
            *keys,
            f"array_join({segments_sql}, '_') AS segmented",
            "bigint(size(cuts)) AS n_joined",
        )
    )


def _wins_overlap(keys: list[str], side: int) -> Column:
    """Return whether a collocation survives overlap resolution on `side` (-1 left, 1 right).

    In a chain of increasingly strong overlaps, greedy selection merges the strongest, skips the
    next, and so on. The result depends only on the parity of the chain length, so needs no loop.
    """
    window = Window.partitionBy(*keys).orderBy(-side * F.col("pos"))
    neighbour_strength = F.lag("strength").over(window)
    neighbour_wins = (
        neighbour_strength >= F.col("strength")
        if side < 0
        else neighbour_strength > F.col("strength")
    )
    is_dominated = neighbour_wins & (F.lag("pos").over(window) == F.col("pos") + side)
    strongest_pos = F.last(
        F.when(is_dominated, None).otherwise(F.col("pos")), ignorenulls=True
    )
    return (F.col("pos") - strongest_pos.over(window)) % 2 == 0


def best_sentences(
    documents: DataFrame, background: LanguageModel, k: int = 3
) -> DataFrame:
    """Replace `text` with its top k sentences: `sentence_no`, `sentence`, `score` and `rank`.

    Sentences are split at line breaks and at whitespace after '.', '!' or '?'. A sentence's score
    sums the document-level scores of its distinct bigrams; sentences with no bigrams are dropped.
    """
    keys = key_columns(documents)
    sentence_keys = [*keys, "sentence_no"]
    raw_sentences = F.split(or_empty("text"), _SENTENCE_END)
    trimmed = F.array_remove(
        F.transform(raw_sentences, lambda s: F.regexp_extract(s, _TRIMMED, 0)), ""
    )
    sentences = (
        repartition_by_document(documents, keys, text_task_count(documents))
        .select(*keys, F.posexplode_outer(trimmed).alias("sentence_no", "text"))
        .withColumn("sentence_no", F.expr("sentence_no + 1L"))
    )
    # Union and groupBy preserve the partitioning by document; joins would shuffle the bigrams.
    bigrams = ngrams.pair_rows(sentences, background.stop_list).drop("pos")
    scores = score_own_phrases(documents, background).select(*keys, *PAIR, "score")
    # Re-alias the first union branch so the subplans stay identical and reuse one shuffle.
    contributions = (
        bigrams.toDF(*bigrams.columns)
        .unionByName(scores, allowMissingColumns=True)
        .groupBy(*keys, *PAIR)
        .agg(
            F.collect_set("sentence_no").alias("sentence_no"),
            F.max("score").alias("score"),
        )
        .select(*keys, F.explode("sentence_no").alias("sentence_no"), "score")
    )
    scored_sentences = (
        contributions.groupBy(sentence_keys)
        .agg(F.sum("score").alias("score"))
        .unionByName(sentences, allowMissingColumns=True)
        .groupBy(sentence_keys)
        .agg(F.max("text").alias("sentence"), F.max("score").alias("score"))
        .filter("score IS NOT NULL")
    )
    return top_rows(scored_sentences, ranking_order("score", "sentence_no"), k, keys)
