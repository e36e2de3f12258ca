"""Compare document scores across weightings and background models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal
from phraselight.functions.measures import (
    ranking_order,
    round_significant,
    weighted_score,
)
from phraselight.functions.stop_list import StopList
from phraselight.operators.counts import word_counts
from phraselight.operators.document_scores import score_against_each_background
from phraselight.operators.hash_filter import HashFilter
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.matching import sample_texts
from phraselight.operators.model import LanguageModel
from phraselight.operators.ordering import with_group_rank
from phraselight.operators.partitioning import (
    repartition_by_document,
    spread,
    text_task_count,
)
from phraselight.storage.scratch import materialize


def sweep_weights(
    scores: DataFrame, weightings: Sequence[tuple[float, float]]
) -> DataFrame:
    """Rank the output of `score_documents` for each (`phrase_weight`, `info_weight`) pair.

    The mean score is linear in the weights, so the texts only need to be scored once.
    """
    weight_cols = ("phrase_weight", "info_weight")
    weight_grid = array_literal(
        (dict(zip(weight_cols, weighting)) for weighting in dict.fromkeys(weightings)),
        "struct<phrase_weight: double, info_weight: double>",
    )
    score = weighted_score(*map(F.col, weight_cols))
    rescored = scores.select("*", F.inline(weight_grid)).select(
        "id", *weight_cols, score.alias("score")
    )
    return with_group_rank(rescored, weight_cols, ranking_order("score", "id")).drop(
        "group_size"
    )


def compare_rankings(
    documents: DataFrame, folder_models: LanguageModel, general: str, topic: str
) -> DataFrame:
    """Score and rank each `id` against two of the background models keyed by `folder`.

    `shift` is the number of ranks a document gains when the topic model replaces the general one.
    """
    scores = score_against_each_background(
        documents.select("id", "text"), folder_models, [general, topic]
    )
    scores = scores.select("id", "folder", "score")
    ranked = with_group_rank(scores, ["folder"], ranking_order("score", "id"))

    def get_folder_value(folder: str, column: str) -> Column:
        return F.max(F.when(F.col("folder") == folder, F.col(column)))

    pivoted = ranked.groupBy("id").agg(
        get_folder_value(general, "score").alias("general_score"),
        get_folder_value(topic, "score").alias("topic_score"),
        get_folder_value(general, "rank").alias("general_rank"),
        get_folder_value(topic, "rank").alias("topic_rank"),
    )
    return pivoted.withColumn("shift", F.col("general_rank") - F.col("topic_rank"))


def find_closest_folders(
    documents: DataFrame, files: DataFrame, stop_list: StopList
) -> DataFrame:
    """For each `id`, find the `folder` whose add-one unigram model minimises `cross_entropy`.

    Only the `n_known` in-vocabulary tokens (words seen in any file) are scored. With vocabulary
    size V and T tokens in a folder, the cross entropy is ln(V + T) minus the mean of ln(count + 1).
    Words missing from a folder contribute zero, so the only candidates are folders that share a
    word with the document, plus the smallest folder, which beats all the remaining ones.
    """
    counts = materialize(word_counts(spread(files.select("folder", "text")), stop_list))
    inverted_index = counts.groupBy("word").agg(
        F.expr("sort_array(collect_list(struct(folder, n AS in_folder))) AS folders"),
        F.sum("n").alias("uses"),
    )
    vocabulary = LookupTable.of(inverted_index)
    folder_counts = counts.select("folder", "n").union(files.select("folder", F.lit(0)))
    upper_bound = F.log(F.sum("n") + vocabulary.rows.count())
    upper_bounds = LookupTable.of(
        folder_counts.groupBy("folder").agg(upper_bound.alias("ceiling"))
    )
    smallest_folder = upper_bounds.rows.agg(_best_folder_value("ceiling")).first()[
        "folder"
    ]

    # Add a zero-count posting for the smallest folder to each known word, so its row counts n_known.
    fallback = F.struct(F.lit(smallest_folder), F.lit(0))
    postings = F.array_append(
        "folders", fallback.cast(inverted_index.schema["folders"].dataType.elementType)
    )
    candidates = (
        _count_known_words(documents.select("id", "text"), vocabulary, stop_list)
        .select("id", "n", F.inline(postings))
        .selectExpr("*", "log1p(in_folder) AS gain", "int(in_folder = 0) AS known")
        .groupBy("id", "folder")
        .agg(
            *(F.sum(F.col("n") * F.col(name)).alias(name) for name in ("gain", "known"))
        )
        .withColumn("n_known", F.sum("known").over(Window.partitionBy("id")))
    )
    closest = (
        lookup(candidates, upper_bounds, ["folder"])
        .withColumn(
            "cross_entropy", F.col("ceiling") - F.col("gain") / F.col("n_known")
        )
        .groupBy("id", "n_known")
        .agg(
            _best_folder_value("cross_entropy"),
            _best_folder_value("cross_entropy", "cross_entropy"),
        )
    )
    all_docs = documents.select("id").join(closest, "id", "left").fillna(0, ["n_known"])
    return all_docs.select("id", "folder", "n_known", "cross_entropy")


def _count_known_words(
    texts: DataFrame, vocabulary: LookupTable, stop_list: StopList
) -> DataFrame:
    """Return each known word's count `n` and `folders` per document, partitioned by `id`.

    Common words dominate the output because they occur in most documents and folders. They are
    always joined map-side, where out-of-vocabulary words are also filtered out. Only rare words
    may need a shuffle.
    """
    n_tasks = text_task_count(texts)
    columns = ["id", "n", "folders"]
    doc_words = word_counts(repartition_by_document(texts, ["id"], n_tasks), stop_list)
    if vocabulary.is_small:
        return lookup(doc_words, vocabulary, ["word"], "inner").select(columns)
    common_words = vocabulary.commonest("uses")
    word_hash = F.xxhash64("word")
    vocab_filter = HashFilter.approximate(
        vocabulary.rows.select(word_hash), vocabulary.rows.count()
    )
    rare_words, rare_sample = (
        vocab_filter.keep(df.join(common_words, "word", "anti"), word_hash)
        for df in (doc_words, word_counts(sample_texts(texts), stop_list))
    )
    rare_matches = lookup(
        rare_words, vocabulary, ["word"], "inner", rare_sample
    ).select(columns)
    # Re-alias the first union branch so both branches reuse the same shuffle of the texts.
    common_matches = doc_words.join(common_words, "word").select(columns).toDF(*columns)
    return common_matches.union(repartition_by_document(rare_matches, ["id"], n_tasks))


def _best_folder_value(measure: str, column: str = "folder") -> Column:
    """Aggregate to `column` of the folder with the lowest `measure`, breaking ties by name."""
    return F.min_by(column, F.struct(round_significant(measure), "folder")).alias(
        column
    )
