"""Convert chat logs to training texts, dropping duplicate conversations and partial snapshots.

A service that logs every request stores a conversation again after each turn. Such a snapshot is a
prefix of a longer conversation. Snapshots are detected with rolling prefix hashes and removed with
an anti-join, so only maximal conversations are rendered. Deduplication shuffles only digests.

The operators take rows of `conv_id`, `turn`, `role` and `text`, and ignore other columns. Turns are
sorted by turn number, nulls last, with ties broken by role and text digest. Only the relative order
matters, not the numbers. Duplicate rows count once, a null role becomes 'unknown', a null text
becomes empty, and rows with a null `conv_id` are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.llm.documents import text_or_empty
from phraselight.operators.joins import LookupTable
from phraselight.operators.ordering import with_group_rank

SEGMENT_TURNS = 1024
"""Maximum turns per segment. Longer conversations are split so they need not fit in one task."""

_HASH_COLUMNS = ["hash_0", "hash_1"]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, its role, `before_text`, its text and `after_text`.

    The default is ChatML. The text and `after_text` of `trained_role` make up the trained spans.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Drop conversations that are duplicates or prefixes of a longer conversation.

    Returns `conv_id`, `n_turns` and `n_copies`, keeping the smallest id among duplicates.
    """
    return _drop_prefixes_and_duplicates(
        _numbered(_clean_turns(turns), segment_turns), segment_turns
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render the conversations kept by `deduplicate_conversations`, one row per 0-based `segment`.

    Concatenating `text` in segment order gives the full conversation. Turns are never split or
    truncated. `trained_spans` holds `start` and exclusive `end` code point offsets into the row's
    text.
    """
    cleaned_turns = _clean_turns(turns)
    ranked_turns = _numbered(cleaned_turns, segment_turns)
    join_keys = ["conv_id", *_TURN_ORDER]
    segment_lookup = LookupTable.of(
        ranked_turns.filter("segment > 0").select(*join_keys, "segment")
    )
    segments = (
        cleaned_turns.join(segment_lookup.hinted, join_keys, "left")
        .groupBy("conv_id", F.coalesce("segment", F.lit(0)).alias("segment"))
        .agg(F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text"))).alias("turns"))
    )
    segment_ids = F.expr(f"explode(sequence(0L, (n_turns - 1) DIV {segment_turns}))")
    deduplicated = _drop_prefixes_and_duplicates(
        ranked_turns, segment_turns
    ).withColumn("segment", segment_ids)
    return segments.join(deduplicated, ["conv_id", "segment"]).select(
        "conv_id",
        "segment",
        "n_turns",
        "n_copies",
        *_render_turns(F.col("turns"), template),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.md5(text_or_empty("text")).alias("digest"),
        text_or_empty("text").alias("text"),
    )


def _numbered(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Drop `text`, deduplicate the turns, and add `rank`, `segment` and `group_size`."""
    ranked_turns = with_group_rank(
        turns.drop("text").distinct(), ["conv_id"], _TURN_ORDER
    )
    return ranked_turns.withColumn("segment", F.expr(f"(rank - 1) DIV {segment_turns}"))


def _drop_prefixes_and_duplicates(
    ranked_turns: DataFrame, segment_turns: int
) -> DataFrame:
    prefixes = _prefix_hashes(ranked_turns, segment_turns)
    # Aggregate both sides first so that common prefixes or conversations do not skew the join.
    proper_prefixes = (
        prefixes.filter("n_turns < group_size")
        .select("n_turns", *_HASH_COLUMNS)
        .distinct()
    )
    conversations = (
        prefixes.filter("n_turns = group_size")
        .groupBy("n_turns", *_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    return conversations.join(proper_prefixes, proper_prefixes.columns, "anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _prefix_hashes(ranked_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Compute the 128-bit hash of each conversation's first `n_turns` turns.

    Each turn is hashed with its position, and the hashes are XORed. This allows a cumulative XOR
    within each segment, combined with the hash of all preceding segments.
    """
    turn_hashes = ranked_turns.select(
        "conv_id",
        "segment",
        "group_size",
        F.col("rank").alias("n_turns"),
        *(
            F.xxhash64(F.lit(name), "rank", "role", "digest").alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    preceding_hashes = LookupTable.of(
        turn_hashes.filter(F.col("group_size") > segment_turns)
        .groupBy("conv_id", "segment")
        .agg(*(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS))
        .select(
            "conv_id",
            (F.col("segment") + 1).alias("segment"),
            *(
                F.bit_xor(name).over(segment_window).alias(f"carried_{name}")
                for name in _HASH_COLUMNS
            ),
        )
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy("n_turns")
    cumulative_hashes = turn_hashes.withColumns(
        {name: F.bit_xor(name).over(turn_window) for name in _HASH_COLUMNS}
    )
    return cumulative_hashes.join(
        preceding_hashes.hinted, ["conv_id", "segment"], "left"
    ).withColumns(
        {
            name: F.expr(f"{name} ^ coalesce(carried_{name}, 0)")
            for name in _HASH_COLUMNS
        }
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn.role, F.lit(template.before_text)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn.text, F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(render_header(turn))
        end = (start + F.length(render_body(turn))).alias("end")
        with_span = F.array_append(acc.spans, F.struct(start.alias("start"), end))
        spans = F.when(turn.role == template.trained_role, with_span).otherwise(
            acc.spans
        )
        return F.struct(end, spans.alias("spans"))

    initial_value = F.expr("struct(0, array())").cast(
        "struct<end: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(render_header(turn), render_body(turn))
        ),
        "",
    )
    return [
        text.alias("text"),
        F.aggregate(turns, initial_value, accumulate_spans).spans.alias(
            "trained_spans"
        ),
    ]
