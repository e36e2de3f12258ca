"""Substring matching of phrases in texts, without a cross join of phrases and texts.

A phrase 'w1 w2' contains exactly one space. A *token pair* consists of the longest runs of word
characters on either side of a space in the text. The phrase is a substring if and only if, for some
token pair, the left token ends with w1 and the right token starts with w2. This allows two
matching strategies:

* `with_search_buckets` and `buckets_contain_pair` match phrases from the same row as the text.
* `candidate_pairs` matches phrases from a table of any size, using equi-joins on those affixes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList, StopMatch
from phraselight.functions.text import or_empty, tokens
from phraselight.operators import ngrams
from phraselight.operators.model import Counts
from phraselight.operators.ngrams import PAIR
from phraselight.operators.partitioning import weighted_sample
from phraselight.storage.scratch import materialize

# Characters other than the space that never occur in a word.
_NON_WORD_PATTERN = r"[\p{P}A-Z\t-\r]"
_TOKEN_PAIR_PATTERN = r"(?<![^ ])(?=([^ ]++ [^ ]++))"

# Up to about this size, scanning the full text is faster than bucketing its token pairs first.
_SHORT_TEXT_BYTES = 3000
_ITEMS_PER_BUCKET = 8
_NARROW_SEAM, _WIDE_SEAM = 1, 3
# A boundary shared by at least _CROWD token pairs is skewed. A token pair is expanded into its
# phrases only if there are at most _FEW_PHRASES of them.
_CROWD, _FEW_PHRASES = 200, 64

_SAMPLED_TEXTS_PER_TASK = 20


def with_search_buckets(
    df: DataFrame, text_col: str, source_cols: Sequence[str]
) -> DataFrame:
    """Replace `text_col` with `shelves`, an array of search buckets.

    Use `buckets_contain_pair` to search the buckets for word pairs taken from `source_cols`.

    A short text is stored as a single bucket. Scanning a long text for each of its pairs would take
    quadratic time, so its token pairs are bucketed by the hash of their *boundary*, the characters
    around the space. A phrase can only occur in a token pair with the same boundary. Each token
    pair is indexed twice: by a wide boundary, and by a narrow one for phrases with a very short word.

    Words with common prefixes and suffixes cause bucket skew. In a skewed text, token pairs are
    expanded into the phrases that the row's own words form in them, which are then bucketed by the
    hash of the full phrase.
    """
    text = or_empty(text_col)
    token_pairs = F.array_distinct(
        F.regexp_extract_all(_mask_non_word_chars(text), F.lit(_TOKEN_PAIR_PATTERN))
    )
    repeat_flags = (
        f"zip_with(sorted, slice(sorted, {_CROWD}, size(sorted)), (a, b) -> a = b)"
    )
    has_hot_boundary = _let_bindings_sql(
        {"sorted": "sort_array(_seams)"}, f"array_contains({repeat_flags}, true)"
    )
    is_skewed = F.expr(f"IF(size(_gaps) >= {_CROWD}, {has_hot_boundary}, false)")
    source_words = F.array_distinct(tokens(F.concat_ws(" ", *source_cols)))
    buckets = F.expr(
        f"IF(_gaps IS NULL, array(`{text_col}`), {_long_text_buckets_sql()}) AS shelves"
    )
    return (
        df.withColumn(
            "_gaps", F.when(F.octet_length(text) > _SHORT_TEXT_BYTES, token_pairs)
        )
        .withColumn("_seams", F.expr(_boundary_hashes_sql("_gaps")))
        .withColumn("_words", F.when(is_skewed, source_words))
        .select(*(name for name in df.columns if name != text_col), buckets)
    )


def buckets_contain_pair() -> Column:
    """Return whether 'w1 w2' is a substring of the text indexed in the `shelves` column."""
    phrase = "concat(w1, ' ', w2)"
    width = f"IF(least(length(w1), length(w2)) < {_WIDE_SEAM}, {_NARROW_SEAM}, {_WIDE_SEAM})"
    boundary_match = _bucket_contains_sql(
        "shelves", _boundary_hash_sql(phrase, width), phrase
    )
    phrase_match = _bucket_contains_sql("shelves", f"hash({phrase})", phrase)
    is_match = f"IF(size(shelves) = 1, contains(shelves[0], {phrase}), {boundary_match} OR {phrase_match})"
    return F.expr(f"coalesce({is_match}, false)")


def sample_texts(texts: DataFrame) -> DataFrame:
    """Materialize a small sample of texts for estimating hot keys in shuffle joins."""
    return materialize(weighted_sample(texts, _SAMPLED_TEXTS_PER_TASK))


def candidate_pairs(
    texts: DataFrame, phrase_counts: Counts, stop_list: StopList
) -> DataFrame:
    """Explode `text` into candidate pairs (`w1`, `w2`) that are substrings of it, without a shuffle.

    The result includes every pair in `phrase_counts` that occurs in the text, possibly with
    duplicates. It also has a few false positives, which the caller's join with the counts removes.
    """
    return phrase_counts.keep_likely(prefilter_pairs(texts, phrase_counts, stop_list))


def prefilter_pairs(
    texts: DataFrame, phrase_counts: Counts, stop_list: StopList
) -> DataFrame:
    """Like `candidate_pairs`, but apply only the word filter, which allows more false positives."""
    return _with_known_affixes(_gaps(texts, stop_list), phrase_counts).select(
        *ngrams.key_columns(texts), *PAIR
    )


def _mask_non_word_chars(text: Column) -> Column:
    """Replace each non-word character with two spaces, so that no phrase can match across it."""
    return F.regexp_replace(text, _NON_WORD_PATTERN, "  ")


def _long_text_buckets_sql() -> str:
    """Build SQL that buckets `_gaps` by boundary hash (`_seams`), or by phrase if `_words` is not null."""

    def known_affixes_sql(substring_func: str, token_index: int) -> str:
        extract_affix = (
            f"n -> {substring_func}(substring_index(gap, ' ', {token_index}), n)"
        )
        candidates = f"transform(slice(_lengths, 1, length(gap)), {extract_affix})"
        return f"filter(array_distinct({candidates}), x -> {_bucket_contains_sql('_known', 'hash(x)', 'x')})"

    affixes = f"struct(gap AS gap, {known_affixes_sql('right', 1)} AS w1, {known_affixes_sql('left', -1)} AS w2)"
    is_expandable = f"size(gap.w1) * size(gap.w2) <= {_FEW_PHRASES}"
    to_phrases = "gap -> flatten(transform(gap.w1, a -> transform(gap.w2, b -> concat(a, ' ', b))))"
    expandable_pairs = f"filter(_split, gap -> {is_expandable})"
    bindings = {
        "_known": _hash_buckets_sql("_words", "transform(_words, x -> hash(x))"),
        "_lengths": "sort_array(array_distinct(transform(_words, x -> length(x))))",
        "_split": f"transform(IF(_words IS NULL, NULL, _gaps), gap -> {affixes})",
        "_found": f"array_distinct(flatten(transform({expandable_pairs}, {to_phrases})))",
        "_rest": f"filter(_split, gap -> NOT {is_expandable}).gap",
        "_items": "coalesce(concat(_rest, _rest, _found), concat(_gaps, _gaps))",
    }
    hashes = f"coalesce(concat({_boundary_hashes_sql('_rest')}, transform(_found, x -> hash(x))), _seams)"
    return _let_bindings_sql(bindings, _hash_buckets_sql("_items", hashes))


def _let_bindings_sql(bindings: Mapping[str, str], body: str) -> str:
    """Build SQL that evaluates each binding once, in order, and then evaluates `body`."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _hash_buckets_sql(items: str, hashes: str) -> str:
    """Build SQL that assigns each string in the array column `items` to a bucket by its hash."""
    # Each entry packs the bucket ID into the high 32 bits and the item index into the low 32 bits,
    # so one integer sort groups all items. Index 0 marks the tab delimiter that starts a bucket.
    n_buckets = f"(size({items}) DIV {_ITEMS_PER_BUCKET} + 2)"
    entries = f"""sort_array(concat(
        transform(sequence(1L, {n_buckets} - 1), shelf -> shiftleft(shelf, 32)),
        transform({hashes}, (code, i) -> shiftleft(pmod(code, {n_buckets}), 32) + i + 1)))"""
    bucketed_items = rf"transform({entries}, e -> coalesce(get({items}, int(e & {2**32 - 1}) - 1), '\t'))"
    return rf"split(array_join({bucketed_items}, '\n'), '\t')"


def _bucket_contains_sql(buckets: str, hash_code: str, substring: str) -> str:
    return f"contains({buckets}[pmod({hash_code}, size({buckets}))], {substring})"


def _boundary_hashes_sql(token_pairs: str) -> str:
    narrow, wide = (
        _boundary_hash_sql("gap", width) for width in (_NARROW_SEAM, _WIDE_SEAM)
    )
    return f"concat(transform({token_pairs}, gap -> {narrow}), transform({token_pairs}, gap -> {wide}))"


def _boundary_hash_sql(token_pair: str, width: int | str) -> str:
    return f"hash(substring({token_pair}, instr({token_pair}, ' ') - {width}, 2 * {width} + 1))"


def _gaps(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Explode `text` into token pairs (`left`, `right`), as UTF-8 bytes for faster slicing."""
    keys = ngrams.key_columns(texts)
    tokenized = texts.select(
        *keys, F.split(_mask_non_word_chars(or_empty("text")), " ").alias("words")
    )
    is_valid_pair = ngrams.is_phrase()
    if stop_list.match is StopMatch.SUBSTRING:
        # In this mode every affix of a stop list entry is a stop word, so no phrase overlaps one.
        exact_stop_list = replace(stop_list, match=StopMatch.EXACT)
        is_valid_pair &= ~exact_stop_list.drops("w1") & ~exact_stop_list.drops("w2")
    binary_cols = (F.expr("binary(w1) AS left"), F.expr("binary(w2) AS right"))
    return (
        ngrams.sliding_windows(tokenized)
        .filter(is_valid_pair)
        .select(*keys, *binary_cols)
    )


def _with_known_affixes(token_pairs: DataFrame, phrase_counts: Counts) -> DataFrame:
    """Add each suffix `w1` of `left` and prefix `w2` of `right` that pass the known-word filter.

    Only the lengths of known words are tried, which bounds the cost of very long tokens.
    """
    lengths = f"array({', '.join(map(str, phrase_counts.word_lengths or [1]))})"
    for token_col, word_col, start in (
        ("left", "w1", "-_length"),
        ("right", "w2", "1"),
    ):
        affixes = (
            token_pairs.selectExpr(
                "*", f"explode(slice({lengths}, 1, length({token_col}))) AS _length"
            )
            .filter(f"_length <= length({token_col})")
            .selectExpr("*", f"substring({token_col}, {start}, _length) AS _affix")
        )
        known_affixes = phrase_counts.word_filter.keep(affixes, F.xxhash64("_affix"))
        token_pairs = known_affixes.select(
            *token_pairs.columns, F.expr(f"string(_affix) AS {word_col}")
        )
    return token_pairs
