"""Detect benchmark passages in training texts, including near matches with substituted words.

Both sides are hashed with *spaced seeds*: masks that select some positions of a token sequence and
skip the rest (Burkhardt and Kärkkäinen, 2003). The sides are joined on the hash, and the tokens
around each hit are then compared. Only built-in expressions are used, and no text is shuffled.

A document *overlaps* an item if any window of 16 tokens matches in at least 13 positions, which
covers every shared 13-gram. An item of up to 12 tokens must match in full. Items with fewer than 8
tokens totalling fewer than 40 characters are too short to indicate contamination; they are skipped
and counted in a warning.

Tokens are lowercased runs of letters, marks and digits. In scripts that are written without
spaces, each character with its marks is a token.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.llm.documents import select_keyed_texts, text_or_empty, join_findings
from phraselight.operators.hash_filter import HashFilter
from phraselight.operators.joins import HASH_ROW_BYTES, LookupTable, lookup
from phraselight.storage.scratch import materialize

_log = logging.getLogger(__name__)

# Use code point ranges because looking up each character's Unicode script by name is slow.
_UNSPACED_SCRIPTS = {
    "Thai, Lao": r"\x{0E00}-\x{0EFF}",
    "Myanmar": r"\x{1000}-\x{109F}\x{A9E0}-\x{A9FF}\x{AA60}-\x{AA7F}",
    "Khmer": r"\x{1780}-\x{17FF}",
    "Tai": r"\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}\x{AA80}-\x{AADF}",
    "Balinese, Javanese": r"\x{1B00}-\x{1B7F}\x{A980}-\x{A9DF}",
    "Kana, Bopomofo": r"\x{3040}-\x{312F}\x{31A0}-\x{31FF}\x{FF66}-\x{FF9F}\x{1AFF0}-\x{1B16F}",
    "Han, Yi": r"\x{3005}-\x{303C}\x{3400}-\x{A48F}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}",
}
_UNSPACED = "".join(_UNSPACED_SCRIPTS.values())
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_TOKEN = rf"[[a-z0-9][{_WORD_CHARS}&&[^{_UNSPACED}]]]+|[{_WORD_CHARS}]\p{{M}}*"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap thresholds and seed masks. The masks are validated to have no false negatives.

    Attributes:
        window: number of consecutive tokens to compare.
        matches: minimum matching tokens per window. An item with fewer tokens must match in full.
        shortest_item: minimum token count for using the masks. Shorter items are matched exactly.
        masks: spaced seed patterns, with '1' for a hashed position and '0' for a skipped one.
        fewest_chars: an item below `shortest_item` is ignored if its tokens have fewer characters.
    """

    window: int = 16
    matches: int = 13
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111001001", "10010001111", "11111111")
    fewest_chars: int = 40

    def __post_init__(self) -> None:
        if not 0 < self.shortest_item <= self.matches <= self.window:
            raise ValueError("Expected 0 < shortest_item <= matches <= window.")
        if self.fewest_chars < 1:
            raise ValueError("Expected 0 < fewest_chars.")
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("A mask must read its first and its last place.")
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("No mask fits into the shortest item.")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.window - self.matches):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}."
                )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per overlap between a document and a `benchmark` item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the document's token offsets `start` (0-based) and `end`
    (exclusive), and the matching token count `n_matched`. Texts are never truncated. Null and
    empty texts have no overlaps. Duplicate rows count once, and items with identical tokens are
    reported once under their smallest id.
    """
    overlaps = _find_overlaps(
        select_keyed_texts(documents, id_column, text_column), benchmark, rule
    )
    return overlaps.select("document.doc_id", "item_id", "start", "end", "n_matched")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and an overlap summary for each input row.

    `n_items` counts the overlapping items. `item_id` is the item with the highest `n_matched`
    (ties go to the smallest id), or null. Each row is evaluated on its own text, even if its id is
    null or duplicated. An empty benchmark flags nothing. See `find_benchmark_overlaps`.
    """
    return _with_overlap_summary(
        documents, benchmark, rule, id_column, text_column
    ).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(n_matched, 0) AS n_matched",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated` and return the rest unchanged."""
    annotated = _with_overlap_summary(
        documents, benchmark, rule, id_column, text_column
    )
    return annotated.filter("n_items IS NULL").select("row.*")


def find_ignored_items(
    benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return the `benchmark` rows skipped for being short enough to match by chance."""
    return benchmark.filter(
        ~_is_long_enough(_tokens(text_or_empty("text")), rule or OverlapRule())
    )


def _with_overlap_summary(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    overlaps = _find_overlaps(
        select_keyed_texts(documents, id_column, text_column), benchmark, rule
    )
    findings = overlaps.groupBy("document").agg(
        F.expr("count(DISTINCT struct(item_id)) AS n_items"),
        F.expr("min(struct(-n_matched, item_id)).item_id AS item_id"),
        F.max("n_matched").alias("n_matched"),
    )
    return join_findings(documents, findings, id_column, text_column)


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule | None
) -> DataFrame:
    rule = rule or OverlapRule()
    if n_ignored := find_ignored_items(benchmark, rule).count():
        _log.warning(
            "Ignoring %d benchmark items that are too short to be evidence.", n_ignored
        )
    items = LookupTable.of(
        benchmark.groupBy(_tokens(text_or_empty("text")).alias("tokens"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(_is_long_enough(F.col("tokens"), rule))
        .select(F.monotonically_increasing_id().alias("item"), "item_id", "tokens")
    )
    seeds, masks = _build_seed_index(items.rows, rule)
    seed_filter = HashFilter.of(
        seeds.rows.select("seed"), seeds.size_bytes // HASH_ROW_BYTES
    )

    # Keep only the tokens that can share a window with a hit, so the full text is not passed on.
    tokenized = texts.select("document", _tokens(F.col("text")).alias("tokens"))
    hits = (
        seed_filter.keep(_with_seeds(tokenized, masks), F.col("seed"))
        .withColumn("first", F.expr(f"greatest(place - {rule.window - 1}, 0)"))
        .withColumn(
            "tokens", F.expr(f"slice(tokens, first + 1, place - first + {rule.window})")
        )
    )
    if not (seeds.is_small and items.is_small):
        hits = materialize(hits)
    aligned = lookup(hits, seeds, ["seed"], "inner").selectExpr(
        "*", "place - item_place AS shift"
    )
    aligned = lookup(
        aligned, items.renamed("item", "item_id", "item_tokens"), ["item"], "inner"
    )
    return (
        aligned.select("document", "item", "item_id", "shift", *_match_columns(rule))
        .select(
            "document", "item", "item_id", "shift", _explode_verified_positions(rule)
        )
        .filter("place IS NOT NULL")
        .groupBy("document", "item", "item_id", "shift")
        .agg(
            F.min("place").alias("start"),
            (F.max("place") + 1).alias("end"),
            F.count_distinct("place").alias("n_matched"),
        )
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def _is_long_enough(tokens: Column, rule: OverlapRule) -> Column:
    n_chars = F.length(F.array_join(tokens, ""))
    return (F.size(tokens) >= rule.shortest_item) | (n_chars >= rule.fewest_chars)


def _build_seed_index(
    items: DataFrame, rule: OverlapRule
) -> tuple[LookupTable, list[str]]:
    """Return the seed lookup table and its masks. A short item has one seed over all its tokens."""
    n_tokens = F.size("tokens")
    is_short = n_tokens < rule.shortest_item
    seeds = _with_seeds(items.filter(~is_short), rule.masks)
    masks = set(rule.masks)
    for (length,) in items.filter(is_short).select(n_tokens).distinct().collect():
        seeds = seeds.union(
            _with_seeds(items.filter(n_tokens == length), ["1" * length])
        )
        masks.add("1" * length)
    return LookupTable.of(
        seeds.selectExpr("seed", "item", "place AS item_place")
    ), sorted(masks)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _with_seeds(tokenized: DataFrame, masks: Iterable[str]) -> DataFrame:
    """Add a `seed` hash for each mask at each token position (`place`) where the mask fits."""
    # An outer explode stops the optimiser from tokenising again to filter out empty arrays.
    positions = tokenized.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    )
    seed_hashes = (
        F.when(
            F.col("place") + len(mask) <= F.size("tokens"),
            F.xxhash64(
                F.lit(mask),
                *(F.get("tokens", F.col("place") + i) for i in _mask_offsets(mask)),
            ),
        )
        for mask in masks
    )
    seeds = positions.select(
        *tokenized.columns, "place", F.explode(F.array(*seed_hashes)).alias("seed")
    )
    return seeds.filter("seed IS NOT NULL")


def _match_columns(rule: OverlapRule) -> list[Column]:
    """Return columns for the matching document positions around a hit and the required count."""
    is_match = "tokens[place - first] = get(item_tokens, place - shift)"
    return [
        F.expr(
            f"filter(sequence(first, first + size(tokens) - 1), place -> {is_match}) AS agreeing"
        ),
        F.expr(f"least(size(item_tokens), {rule.matches}) AS needed"),
    ]


def _explode_verified_positions(rule: OverlapRule) -> Column:
    """Emit one row per matching position (`place`) in a window that meets the match threshold."""
    meets_threshold = f"get(agreeing, i + needed - 1) - place < {rule.window}"
    window = f"slice(agreeing, i + 1, IF({meets_threshold}, needed, 0))"
    windows = f"transform(agreeing, (place, i) -> {window})"
    return F.expr(f"explode_outer(array_distinct(flatten({windows}))) AS place")
