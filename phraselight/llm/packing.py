"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. `patterns` turns it into a plan that assigns
the n-th piece of each length to a slot, and the pieces are then joined to that plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal, local_table
from phraselight.llm.patterns import Pattern, plan_patterns
from phraselight.operators.partitioning import task_count
from phraselight.storage.scratch import materialize

MAX_CAPACITY = 16_384
"""Capacity limit, since the planner holds about capacity * capacity / 12 patterns in memory."""

_SLICES_PER_TASK = 8
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, "
    "first_offset bigint"
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, without gaps or overlaps.

    `pieces` has `doc_id`, `piece` and `length`, as returned by `token_pieces`. All input columns
    are kept, except that existing `sequence_id` and `offset` columns are replaced. Duplicate rows
    are placed separately, equal lengths are ordered by id and piece, and empty input returns no
    rows. Raises ValueError if a length is null, below 1 or above `capacity`.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must lie between 1 and {MAX_CAPACITY}.")
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    histogram = _length_histogram(materialized, capacity)
    fitted, residual = plan_patterns(histogram)
    slots = local_table(
        pieces.sparkSession, _generate_slots([*fitted, *residual]), _SLOTS_SCHEMA
    )
    return (
        _rank_within_length(materialized, histogram)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `n_tokens`, `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_or_zero = F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _generate_slots(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOTS_SCHEMA` rows mapping each length's rank ranges to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for runs, repeats in patterns:
        offset = 0
        for length, copies in runs:
            end_rank = next_rank[length] + repeats * copies
            yield length, next_rank[length], end_rank, first_sequence, copies, offset
            next_rank[length] = end_rank
            offset += length * copies
        first_sequence += repeats


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Wrap each piece in a `row` struct and assign a 0-based `rank` within its `length`.

    To avoid skew, frequent lengths are split into slices much smaller than a task's share of rows,
    and each slice is ranked separately. There is at most one slice per length plus a few per task,
    so the slice sizes are safe to collect.
    """
    spark = pieces.sparkSession
    slice_size = histogram.sum() // (task_count(spark) * _SLICES_PER_TASK) + 1
    sliced = pieces.select(
        F.struct("*").alias("row"), "length", _slice(histogram // slice_size + 1)
    )
    running_counts, rank_offsets = Counter(), []
    for length, slice_id, size in sorted(
        sliced.groupBy("length", "slice").count().collect()
    ):
        rank_offsets.append((length, slice_id, running_counts[length]))
        running_counts[length] += size
    rank_offsets = local_table(
        spark, rank_offsets, "length bigint, slice bigint, before bigint"
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        sliced.withColumn("number", F.row_number().over(slice_window))
        .join(F.broadcast(rank_offsets), ["length", "slice"])
        .selectExpr("row", "length", "before + number - 1 AS rank")
    )


def _slice(slices_by_length: np.ndarray) -> Column:
    n_slices = F.get(
        array_literal(slices_by_length.tolist(), "bigint"), F.col("length").cast("int")
    )
    return F.pmod(F.xxhash64("doc_id", "piece"), n_slices).alias("slice")
