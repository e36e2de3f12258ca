"""Search a text that spans many rows without collecting it into a single row.

Each row is a *block*: a file, or consecutive lines of a file. Blocks are concatenated with line
endings removed, so a word or phrase can span several blocks. The interior of each block is searched
in place. Only the block boundaries are sorted and merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.functions.text import (
    BREAK,
    PUNCTUATION,
    WHITESPACE,
    concat_lines,
    tokens,
)
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.ordering import with_running_sums


def build_concatenated_passages(
    blocks: DataFrame, normalized: bool = True, longest: int = 1000
) -> DataFrame:
    """Return `text` rows that cover exactly the two-word substrings of the concatenated blocks.

    `blocks` has a unique, sortable `place` column and a `text` column. Any other columns identify
    which text a block belongs to. With `normalized`, the concatenated text is treated as its tokens
    joined by single spaces; otherwise it is used as is. Only words of up to `longest` characters
    are searched for, so row size does not grow with the number of blocks.
    """
    keys = blocks.drop("place", "text").columns
    split_blocks = _split_block_boundaries(blocks, keys, normalized)
    inner_passages = split_blocks.select(
        *keys, F.array_join("inside", " ").alias("text")
    )

    # Adjacent segments share an offset, which pairs each with the previous segment's last piece.
    endpoints_sql = "stack(2, start, NULL, array_join(pieces, ' '), end, element_at(pieces, -1), NULL)"
    boundary_passages = (
        _build_segments(split_blocks, keys, normalized, longest)
        .selectExpr(*keys, f"{endpoints_sql} AS (position, before, after)")
        .groupBy(*keys, "position")
        .agg(F.concat_ws(" ", F.max("before"), F.max("after")))
    )
    return inner_passages.union(boundary_passages.drop("position"))


def _split_block_boundaries(
    blocks: DataFrame, keys: Sequence[str], normalized: bool
) -> DataFrame:
    """Split each block at its first and last space into `head`, the `inside` pieces, and `tail`.

    A block without a space has only a head. Heads and tails are not normalized until they are
    concatenated, because lowercasing a letter can depend on the adjacent characters.
    """
    chunks = F.col("chunks")
    inner_chunks = F.slice(chunks, 2, F.greatest(F.size(chunks) - 2, F.lit(0)))
    separator = WHITESPACE if normalized else " "
    return blocks.withColumn("chunks", F.split(concat_lines("text"), separator)).select(
        *keys,
        "place",
        chunks[0].alias("head"),
        (tokens(F.array_join(inner_chunks, " ")) if normalized else inner_chunks).alias(
            "inside"
        ),
        F.when(F.size(chunks) > 1, F.element_at(chunks, -1)).alias("tail"),
    )


def _build_segments(
    split_blocks: DataFrame, keys: Sequence[str], normalized: bool, longest: int
) -> DataFrame:
    """Return one segment per block that contains a space.

    `pieces` holds the block's collapsed interior, followed by the chunk that starts with its tail,
    and spans the offsets `start` to `end`. Empty segments are dropped.
    """
    # Stripped punctuation only affects whether a preceding sigma lowercases to its final form, so
    # a single placeholder character can replace it.
    placeholder = F.expr(
        "IF(contains(lower(concat('aΣ', fragment, 'a')), 'ς'), '-', '')"
    )
    fragment = F.when(F.col("start") < F.col("end"), F.col("fragment")).otherwise(
        placeholder
    )
    sorted_fragments = F.sort_array(
        F.collect_set(F.struct("start", "end", fragment.alias("fragment")))
    )
    chunk = F.array_join(sorted_fragments["fragment"], "")
    trailing_pieces = tokens(chunk) if normalized else F.array(chunk)
    inner_pieces = F.flatten(F.collect_list("inside"))
    return (
        _trim_long_chunks(
            _build_fragments(split_blocks, keys, normalized),
            [*keys, "stretch"],
            longest,
        )
        .groupBy(*keys, "stretch")
        .agg(
            F.concat(inner_pieces, trailing_pieces).alias("pieces"),
            (F.min("start") - F.size(inner_pieces) - int(not normalized)).alias(
                "start"
            ),
            F.max("end").alias("end"),
        )
        .filter("start < end")
    )


def _build_fragments(
    split_blocks: DataFrame, keys: Sequence[str], normalized: bool
) -> DataFrame:
    """Return one `fragment` row per head and tail, with its segment ID in `stretch`.

    Tail rows also carry the preceding `inside` pieces. `start` and `end` are cumulative offsets
    that count fragment characters and collapsed interior pieces. In raw text a block's space also
    counts, since even an empty chunk separates the chunks on either side.
    """

    def fragment_length(column: str) -> Column:
        text = F.regexp_replace(column, PUNCTUATION, "") if normalized else column
        return F.coalesce(F.length(text), F.lit(0))

    n_spaces = F.col("tail").isNotNull().cast("int")
    length_after_head = (
        F.size("inside") + fragment_length("tail") + (0 if normalized else n_spaces)
    )
    with_offsets = with_running_sums(
        split_blocks.withColumn("inside", _collapse_inner_pieces("inside")),
        [*keys, "place"],
        {"stretch": n_spaces, "end": fragment_length("head") + length_after_head},
    )
    head_columns = (
        F.col("stretch") - n_spaces,
        F.col("end") - length_after_head,
        "head",
        F.lit(None),
    )
    head_and_tail = F.stack(F.lit(2), *head_columns, "stretch", "end", "tail", "inside")
    return (
        with_offsets.select(
            *keys, head_and_tail.alias("stretch", "end", "fragment", "inside")
        )
        .filter("fragment IS NOT NULL")
        .withColumn("start", F.col("end") - fragment_length("fragment"))
    )


def _trim_long_chunks(
    fragments: DataFrame, chunk_keys: Sequence[str], longest: int
) -> DataFrame:
    """Drop the middle of long chunks, as a phrase extends at most one word length into a chunk."""
    trim_ranges = LookupTable.of(
        fragments.groupBy(*chunk_keys)
        .agg(
            (F.min("start") + longest).alias("low"),
            (F.max("end") - longest).alias("high"),
        )
        .filter("low < high")
    )
    return lookup(fragments, trim_ranges, chunk_keys).filter(
        "low IS NULL OR start <= low OR end >= high"
    )


def _collapse_inner_pieces(column: str) -> Column:
    """Keep the first and last piece, replacing any pieces between them with a single BREAK."""
    collapsed = F.array(F.element_at(column, 1), F.lit(BREAK), F.element_at(column, -1))
    return F.when(F.size(column) > 2, collapsed).otherwise(F.col(column))
