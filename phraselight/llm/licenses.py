"""Detect each file's licence, either declared in the file or inherited from the nearest directory.

Passages are matched to templates by the cosine similarity of their sparse TF-IDF vectors, computed
as a join on terms. A prefilter drops only passages that provably cannot reach the threshold.
Inheritance from licence files is then resolved by a join on paths. Only built-in expressions are
used. Texts are scanned once, and a header repeated across many files is scored once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.functions.text import pair_phrases
from phraselight.llm.documents import text_or_empty
from phraselight.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.partitioning import repartition_by_document, spread
from phraselight.storage.scratch import materialize

UNKNOWN = "NOASSERTION"
"""Licence assigned to a licence file that matches no template."""

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?\z"
)
_PARAGRAPH_END = r"\n[ \t\r]*\n"
_SENTENCE_END = r"\n|\.\s+(?=[A-Z])"
_WORD = r"[\p{L}\p{N}]++(?:\.[0-9]++)?"
_WORD_START = r"(?<!\p{L})"
_WORD_GAP = r"[^\p{L}\p{N}]*+"
_WORD_END = r"(?!(?<=\p{L})\p{L})"
_ROUNDING_MARGIN = 1e-8
_MANY_COPIES = 50


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.7,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `similarity`, `inherited` and `license_path` per row.

    A header may appear anywhere in a text of any length: every paragraph, line and sentence is a
    candidate, as is the full text of a file named like LICENSE or COPYING. The most similar
    template scoring at least `min_similarity` is selected, with ties broken by licence name.
    'All rights reserved' is used only if no other licence matches.

    Files without a match, including null and empty ones, inherit from the best licence file in the
    nearest directory that has one; `inherited` is true and `license_path` names that file. If it
    is unrecognised, they inherit `UNKNOWN`. With no such directory, or a null path, their licence
    is null. Duplicate rows, ids and paths are each evaluated on their own text.

    `templates` has the columns `license` and `text`, and defaults to the built-in templates.
    """
    if templates is None:
        templates = local_table(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    rows = files.select(id_column, path_column, text_or_empty(text_column)).toDF(
        "doc_id", "path", "text"
    )
    classified = _with_declared_license(spread(rows), templates, min_similarity)
    resolved = F.coalesce("own", "above")
    return lookup(
        classified, _resolve_directory_licenses(classified), ["directory"]
    ).select(
        "doc_id",
        "path",
        resolved.license.alias("license"),
        resolved.similarity.alias("similarity"),
        F.expr("own IS NULL AND above IS NOT NULL AS inherited"),
        resolved.path.alias("license_path"),
    )


def _with_declared_license(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Replace `text` with `own`, a struct of the declared licence. Better matches sort first."""
    is_license_file = F.col("path").rlike(_LICENSE_FILE)
    index = _build_template_index(templates)
    prefilter_pattern = _build_prefilter_pattern(index, min_similarity)
    scanned = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            _extract_passages(F.col("text"), is_license_file, prefilter_pattern).alias(
                "passages"
            ),
        )
    )
    passages = scanned.select("file", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.unhex(F.md5("text")))
    matches = _match_templates(_deduplicate_passages(passages), index, min_similarity)
    sort_key = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("is_last_resort"),
        (1 - F.col("similarity")).alias("distance"),
        "license",
        "similarity",
    )
    best_by_passage = LookupTable.of(
        matches.groupBy("passage").agg(F.min(sort_key).alias("best"))
    )
    file_matches = lookup(passages.drop("text"), best_by_passage, ["passage"], "inner")
    best_by_file = LookupTable.of(
        file_matches.groupBy("file").agg(F.min("best").alias("best"))
    )

    match_type = best_by_file.rows.schema["best"].dataType
    unknown = F.expr(f"struct(true, 1D, '{UNKNOWN}', 0D)").cast(match_type)
    declared = F.coalesce("best", F.when(is_license_file, unknown)).withField(
        "path", F.col("path")
    )
    segments = F.expr("filter(split(path, '/'), name -> name NOT IN ('', '.'))")
    directory = F.array_join(
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), "/"
    )
    return scanned.join(best_by_file.hinted, "file", "left").select(
        "doc_id",
        "path",
        directory.alias("directory"),
        is_license_file.alias("is_license_file"),
        declared.alias("own"),
    )


def _build_prefilter_pattern(index: LookupTable, min_similarity: float) -> str:
    """Build a regex that matches every lowercased passage able to reach `min_similarity`.

    Cosine similarity is bounded by the norm of the template's weights on the terms it shares with
    the passage. Each template therefore contributes terms until the norm of its remaining terms is
    below `min_similarity`. Any order would be correct; long, high-weight terms are taken first
    because few are needed and they are rare in ordinary prose.
    """
    if not index.is_small:
        return _WORD
    weight = F.col("weight")
    template_window = Window.partitionBy("template").orderBy(
        weight * F.length("term"), "term"
    )
    prefilter_terms = (
        index.rows.select("term", F.inline("postings"))
        .withColumn("reach", F.sqrt(F.sum(weight * weight).over(template_window)))
        .filter(F.col("reach") >= min_similarity - _ROUNDING_MARGIN)
    )
    terms = sorted(
        row.term for row in prefilter_terms.select("term").distinct().collect()
    )
    return f"{_WORD_START}{_build_trie_pattern(terms)}{_WORD_END}" if terms else "(?!)"


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a trie regex from sorted terms, so matching time barely grows with the term count."""
    prefix = commonprefix(terms)
    head = _WORD_GAP.join(map(re.escape, prefix.split(" ")))
    if len(terms) == 1:
        return head
    branches = groupby(
        (term[len(prefix) :] for term in terms), key=lambda suffix: suffix[:1]
    )
    return f"{head}(?:{'|'.join(_build_trie_pattern(list(suffixes)) for _, suffixes in branches)})"


def _extract_passages(
    text: Column, is_license_file: Column, prefilter_pattern: str
) -> Column:
    def is_candidate(passage: Column) -> Column:
        return F.lower(passage).rlike(prefilter_pattern)

    full_text = F.array(F.when(is_license_file, text))
    passages = F.concat(
        full_text, F.split(text, _PARAGRAPH_END), F.split(text, _SENTENCE_END)
    )
    return F.when(
        is_candidate(text), F.array_distinct(F.filter(passages, is_candidate))
    ).when(is_license_file, full_text)


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return distinct (`passage`, `text`) rows partitioned by passage, shuffling the texts once.

    Passages repeated across many files are reduced to one copy before the shuffle to avoid skew.
    """
    counts = passages.groupBy("passage").agg(
        F.count("*").alias("n"), F.min("file").alias("sender")
    )
    hot_keys = LookupTable.of(counts.filter(F.col("n") >= _MANY_COPIES).drop("n"))
    pruned = lookup(passages, hot_keys, ["passage"]).filter(
        "sender IS NULL OR sender = file"
    )
    return repartition_by_document(
        pruned.select("passage", "text"), ["passage"]
    ).distinct()


def _match_templates(
    passages: DataFrame, index: LookupTable, min_similarity: float
) -> DataFrame:
    """Return `passage`, `license` and `similarity` for each match of at least `min_similarity`.

    Out-of-vocabulary terms get the minimum IDF, so names and years barely affect the score.
    """
    term_freqs = _term_frequencies(passages)
    weight = F.col("tf") * F.coalesce("idf", F.lit(1))
    return (
        lookup(term_freqs, index, ["term"])
        .withColumn("unit", _l2_normalize(weight, "passage"))
        .select("passage", "unit", F.inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(F.round(F.sum(F.col("unit") * F.col("weight")), 9).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )


def _build_template_index(templates: DataFrame) -> LookupTable:
    """Build an inverted index of `term`, `idf` across licences and template weight `postings`."""
    valid = templates.select("license", "text").dropna().distinct()
    n_licenses = valid.select("license").distinct().count()
    term_freqs = _term_frequencies(
        valid.withColumn("template", F.xxhash64("license", "text"))
    )
    idf = 1 + F.log((1 + n_licenses) / (1 + F.count_distinct("license")))
    return LookupTable.of(
        term_freqs.join(term_freqs.groupBy("term").agg(idf.alias("idf")), "term")
        .withColumn("weight", _l2_normalize(F.col("tf") * F.col("idf"), "template"))
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _term_frequencies(rows: DataFrame) -> DataFrame:
    """Explode `text` into one row per unigram or bigram `term`, with sublinear frequency `tf`."""
    keys = rows.drop("text").columns
    words = rows.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    )
    terms = words.select(
        *keys, F.explode(F.concat("words", pair_phrases("words"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _l2_normalize(weight: Column, vector_key: str) -> Column:
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(vector_key)))


def _resolve_directory_licenses(files: DataFrame) -> LookupTable:
    """Map each `directory` to `above`: its own licence, or else its nearest ancestor's."""
    declared = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    depths = "sequence(0, size(split(directory, '/')))"
    ancestors = (
        files.select("directory")
        .distinct()
        .selectExpr("directory", f"explode({depths}) AS depth")
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    licensed_ancestors = lookup(
        ancestors, LookupTable.of(declared), ["ancestor"], "inner"
    )
    return LookupTable.of(
        licensed_ancestors.groupBy("directory").agg(
            F.expr("max_by(declared, depth) AS above")
        )
    )
