"""Per-document inputs to scoring: word counts, pair counts and the phrases matched in the text.

The operators take rows with a `text` column. The other columns must uniquely identify the row and
are passed through to the result. They must include the background's keys, if it has any.

The output rows are *links*: a word `w1` and the next word `w2`, which is BREAK if no word follows.
Each link has its `fg_count` in the document, its `bg_count`, and a `matched` flag for matched
phrases. Every document has at least one row.

Raw texts are shuffled once, by document, and their links stay in those partitions. If the
background is too large to broadcast, only its frequent pairs and a hash filter of all its pairs are
broadcast. The remaining lookups use a salted join, with hot keys estimated from a sample of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.functions.text import BREAK, concat_lines, normalize
from phraselight.operators import matching, ngrams, smoothing
from phraselight.operators.joins import lookup
from phraselight.operators.model import Counts, LanguageModel
from phraselight.operators.ngrams import PAIR, is_phrase, key_columns
from phraselight.operators.partitioning import repartition_by_document, text_task_count
from phraselight.options import DEFAULT_OPTIONS, Match, ScoringOptions

# Maps documents to their links, followed by any candidate DataFrames with the same columns.
_Reader = Callable[[DataFrame], list[DataFrame]]
_FLAG_COLUMNS = ("matched", "in_normalized")


def count_document_links(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
    as_files: bool = False,
    include_start_links: bool = False,
) -> DataFrame:
    """Return each document's distinct links and matching background pairs, with both counts.

    With `as_files`, each text is treated as a file: pairs do not span lines, and matching runs on
    the concatenated lines. `include_start_links` adds a (BREAK, word) link for each word that has
    no preceding word.
    """

    def extract_links(texts: DataFrame) -> list[DataFrame]:
        return _link_occurrences(
            texts, background, options, as_files, include_start_links
        )

    return _count_links_with_background(
        documents, extract_links, background.phrases, options
    )


def count_links_per_background(
    documents: DataFrame,
    backgrounds: LanguageModel,
    model_names: Sequence[str],
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like `count_document_links`, against each named model, counting the texts only once.

    `backgrounds` must have exactly one key column, which holds the model name.
    """
    (key,) = backgrounds.keys
    model_name = F.explode(F.array(*map(F.lit, dict.fromkeys(model_names))))

    def extract_links(texts: DataFrame) -> list[DataFrame]:
        return _link_occurrences(texts, backgrounds, options)

    return _count_links_with_background(
        documents, extract_links, backgrounds.phrases, options, [model_name.alias(key)]
    )


def count_links_per_match_mode(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like `count_document_links`, for each `Match` (in `match_mode`), counting the texts once."""
    keys = key_columns(documents)
    stop_list = background.stop_list

    def extract_links(texts: DataFrame) -> list[DataFrame]:
        raw_links = _link_occurrences(
            texts, background, replace(options, match=Match.RAW)
        )
        normalized = texts.withColumn("text", normalize("text"))
        candidates = matching.prefilter_pairs(normalized, background.phrases, stop_list)
        candidates = candidates.selectExpr(
            "*", "false AS matched", "0 AS fg_count", "true AS in_normalized"
        )
        return [
            *(df.withColumn("in_normalized", F.lit(False)) for df in raw_links),
            candidates,
        ]

    # A document's own pairs are always substrings of its normalized text.
    is_document_pair = is_phrase() & (F.col("fg_count") > 0)
    match_conditions = {
        Match.RAW.value: F.col("matched"),
        Match.NORMALIZED.value: is_document_pair | F.col("in_normalized"),
        Match.TOKENS.value: is_document_pair,
    }
    stacked_modes = F.stack(
        F.lit(3),
        *(
            col
            for mode, cond in match_conditions.items()
            for col in (F.lit(mode), cond)
        ),
    )
    return _count_links_with_background(
        documents, extract_links, background.phrases, options
    ).select(
        *keys,
        *PAIR,
        "fg_count",
        "bg_count",
        stacked_modes.alias("match_mode", "matched"),
    )


def count_links_with_inline_backgrounds(
    documents: DataFrame, stop_list: StopList, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Like `count_document_links`, for rows with an inline background in `bg_text`.

    The result includes all of that background's links. Rows are independent, so no join is needed.
    """
    keys = key_columns(documents.drop("bg_text"))
    documents = _with_match_text(
        repartition_by_document(documents, keys), options, as_files=False
    )
    unpivot_sql = "stack(2, true, text, false, bg_text) AS (in_foreground, side)"
    texts = (
        _index_match_text(documents)
        .selectExpr("*", unpivot_sql)
        .drop("text", "bg_text")
    )
    links = _links(texts.withColumnRenamed("side", "text"), stop_list)
    in_foreground = F.col("in_foreground")
    matched = F.col("matched")
    if options.match is Match.TOKENS:
        matched &= in_foreground
    return links.groupBy(*keys, *PAIR).agg(
        F.count_if(in_foreground).alias("fg_count"),
        F.count_if(~in_foreground).alias("bg_count"),
        F.max(matched).alias("matched"),
    )


def matched_pairs(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the pairs that contribute to each document's score, with `fg_count` and `bg_count`."""
    return (
        count_document_links(documents, background, options)
        .filter("matched")
        .drop("matched")
    )


def _with_match_text(
    documents: DataFrame, options: ScoringOptions, as_files: bool
) -> DataFrame:
    """Add the `match_text` column to search for phrases, unless the mode is `Match.TOKENS`."""
    match = options.match or (Match.NORMALIZED if as_files else Match.RAW)
    if match is Match.TOKENS:
        return documents
    text = concat_lines("text") if as_files else F.col("text")
    return documents.withColumn(
        "match_text", text if match is Match.RAW else normalize(text)
    )


def _index_match_text(documents: DataFrame) -> DataFrame:
    """Build search buckets for `match_text`, if the column is present."""
    if "match_text" in documents.columns:
        source_columns = [
            name for name in ("text", "bg_text") if name in documents.columns
        ]
        return matching.with_search_buckets(documents, "match_text", source_columns)
    return documents


def _links(
    documents: DataFrame,
    stop_list: StopList,
    by_line: bool = False,
    include_start_links: bool = False,
) -> DataFrame:
    """Return one row per word `w1`, with the next word `w2` and a `matched` flag for the pair.

    A document's first row is always kept, so that every document appears in the output.
    """
    matched = is_phrase()
    if "shelves" in documents.columns:
        matched &= matching.buckets_contain_pair()
    word_arrays = ngrams.word_arrays(documents, stop_list, by_line)
    keep_condition = (F.col("w1") != BREAK) | (F.coalesce("pos", F.lit(1)) == 1)
    if include_start_links:
        word_arrays = word_arrays.withColumn(
            "words", F.concat(F.array(F.lit(BREAK)), "words")
        )
        keep_condition |= F.col("w2") != BREAK
    links = ngrams.sliding_windows(word_arrays).filter(keep_condition)
    return links.withColumn("matched", matched).drop("pos", "shelves")


def _link_occurrences(
    documents: DataFrame,
    background: LanguageModel,
    options: ScoringOptions,
    as_files: bool = False,
    include_start_links: bool = False,
) -> list[DataFrame]:
    """Return the document links (`fg_count` 1), then any background candidates (`fg_count` 0)."""
    stop_list = background.stop_list
    documents = _with_match_text(documents, options, as_files)
    fg_links = _links(
        _index_match_text(documents), stop_list, as_files, include_start_links
    )
    fg_links = fg_links.withColumn("fg_count", F.lit(1))
    if "match_text" not in documents.columns:
        return [fg_links]
    texts = documents.drop("text").withColumnRenamed("match_text", "text")
    candidates = matching.prefilter_pairs(texts, background.phrases, stop_list)
    return [fg_links, candidates.selectExpr("*", "true AS matched", "0 AS fg_count")]


def _union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    # The branches reuse a shuffle exchange only if their plans below it are identical. Spark keeps
    # a union's column aliases in its first branch only, so add fresh aliases on top of that branch.
    return reduce(
        lambda acc, df: acc.unionByName(df), others, first.toDF(*first.columns)
    )


def _aggregate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences into one row per document and link."""
    max_columns = [
        name for name in occurrences.columns if name in (*_FLAG_COLUMNS, "bg_count")
    ]
    return occurrences.groupBy(occurrences.drop("fg_count", *max_columns).columns).agg(
        F.sum("fg_count").alias("fg_count"),
        *(F.max(name).alias(name) for name in max_columns),
    )


def _count_links_with_background(
    documents: DataFrame,
    extract_links: _Reader,
    bg_counts: Counts,
    options: ScoringOptions,
    model_keys: Sequence[Column] = (),
) -> DataFrame:
    """Return the distinct links with their `bg_count`, dropping pairs where both counts are zero.

    `model_keys` supplies the key columns of `bg_counts` that the documents lack.
    """
    keys = key_columns(documents)
    join_keys = [*bg_counts.keys, *PAIR]
    n_tasks = text_task_count(documents)
    partitioned = repartition_by_document(documents, keys, n_tasks)
    fg_links, *candidates = extract_links(partitioned)
    if bg_counts.table.is_small:
        links = bg_counts.attach(
            _aggregate_occurrences(_union_all(fg_links, *candidates)).select(
                "*", *model_keys
            ),
            "bg_count",
        )
    else:
        sample = matching.sample_texts(documents)
        lookup_pairs, sampled_pairs = (
            _candidate_pairs_to_match(texts, extract_links, bg_counts, model_keys)
            for texts in (partitioned, sample)
        )
        bg_links = lookup(
            lookup_pairs,
            bg_counts.table.renamed(*join_keys, "bg_count"),
            join_keys,
            "inner",
            sampled_pairs,
        )
        bg_links = repartition_by_document(bg_links, keys, n_tasks).withColumn(
            "fg_count", F.lit(0)
        )
        fg_links = fg_links.select("*", *model_keys, F.expr("0L AS bg_count"))
        links = (
            _aggregate_occurrences(_union_all(fg_links, bg_links))
            .join(bg_counts.common.toDF(*join_keys, "_common"), join_keys, "left")
            .withColumn("bg_count", F.coalesce("_common", "bg_count"))
            .drop("_common")
        )
    links = smoothing.subtract_foreground_counts(links, options)
    return repartition_by_document(
        links.filter("fg_count > 0 OR bg_count > 0"), keys, n_tasks
    )


def _candidate_pairs_to_match(
    documents: DataFrame,
    extract_links: _Reader,
    bg_counts: Counts,
    model_keys: Sequence[Column],
) -> DataFrame:
    """Return each text's distinct pairs that may be in `bg_counts`.

    Foreground pairs already covered by the broadcast table of frequent pairs are excluded.
    """
    join_keys = [*bg_counts.keys, *PAIR]
    fg_links, *candidates = extract_links(
        documents.withColumn("_text", F.xxhash64("text"))
    )
    # Foreground pairs are matched in the document's partition, so avoid searching for them twice.
    cleared_flags = {
        name: F.lit(False) for name in _FLAG_COLUMNS if name in fg_links.columns
    }
    pairs = _union_all(
        fg_links.filter(is_phrase()).withColumns(cleared_flags), *candidates
    )
    return (
        _aggregate_occurrences(bg_counts.keep_likely(pairs.select("*", *model_keys)))
        .join(bg_counts.common.toDF(*join_keys, "_common"), join_keys, "left")
        .filter("_common IS NULL OR fg_count = 0")
        .drop("_text", "_common", "fg_count")
    )
