"""Analysis of the word co-occurrence graph, with words as nodes and bigrams as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.text import phrase
from phraselight.operators.graphs import connected_components, page_rank
from phraselight.operators.joins import with_group_aggregates
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import PAIR
from phraselight.operators.phrase_scores import with_word_counts
from phraselight.storage.scratch import materialize


def word_centrality(pair_counts: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each `word`'s PageRank `weight` and `strength` (weighted degree, without self-loops)."""
    edges = (
        pair_counts.filter(F.col("w1") != F.col("w2"))
        .select(*PAIR, "n")
        .toDF("a", "b", "n")
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "word")


def cluster_phrases(
    model: LanguageModel, min_count: int = 3, max_word_ratio: int = 20
) -> DataFrame:
    """Cluster collocations into connected components linked by shared words.

    A bigram is a collocation if it occurs at least `min_count` times and neither word is more than
    `max_word_ratio` times as frequent. That ratio also bounds the number of collocations per word.
    Returns `phrase`, `n`, `family` (the cluster's first phrase in sort order) and `family_size`.
    """
    pairs = with_word_counts(model.phrases.rows.filter(F.col("n") >= min_count), model)
    is_collocation = max_word_ratio * F.col("n") >= F.greatest("w1_count", "w2_count")
    edges = materialize(pairs.filter(is_collocation).select(*PAIR, "n"))
    components = connected_components(edges.toDF("a", "b", "n")).withColumnRenamed(
        "node", "w1"
    )
    phrases = edges.withColumn("phrase", phrase(*PAIR))
    members = phrases.join(components, "w1").select("component", "phrase", "n")
    cluster_stats = members.groupBy("component").agg(
        F.min("phrase").alias("family"), F.count("*").alias("family_size")
    )
    return with_group_aggregates(members, cluster_stats, ["component"]).drop(
        "component"
    )
