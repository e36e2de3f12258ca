"""Build each document's set of word shingles, ordered by document frequency.

Shingles are represented by 64-bit hashes. Frequencies are computed over the whole corpus without
exploding shingles into rows: documents are grouped into blocks, each block requests the frequency
of each distinct shingle once, and requests and responses are shuffled as packed arrays. A shingle
that occurs in every document therefore costs one entry per block and does not become a hot key.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from phraselight.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    release_unused_memory,
    split_words,
)
from phraselight.operators.partitioning import task_count

_BLOCK_BYTES = 5 << 20
_ROW_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS_PER_DOUBLING = 6

_FREQUENCY_REQUEST_SCHEMA = (
    "bucket bigint, block bigint, lower_bits binary, upper_bits_and_counts binary"
)
_FREQUENCY_RESPONSE_SCHEMA = "bucket bigint, block bigint, levels binary"
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, shingles array<bigint>"


def build_ordered_shingle_sets(
    texts: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Return `n_shingles` and the shared `shingles` for each (`doc_id`, `text`) row.

    Shingles follow one global ordering, rarest first. Shingles unique to a row would sort first,
    and are omitted because they cannot contribute to an intersection. The array is empty if the
    row has a null id or shares less than `percent` of its shingles.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_buckets = total_bytes // _BLOCK_BYTES + 1
    n_tasks = task_count(texts.sparkSession)
    block = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(ceil(n_buckets / n_tasks) * n_tasks)
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group by block, assigning blocks evenly to tasks; hashing so few keys would cause skew."""
        assigned = df.withColumn("task", (F.col("block") % n_tasks).cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "block")

    def build_requests(documents: pa.Table) -> pa.Table:
        return release_unused_memory(
            _build_frequency_requests(documents, n_words, n_buckets)
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        return release_unused_memory(_compute_frequency_levels(requests))

    def build_sets(documents: pa.Table, responses: pa.Table) -> pa.Table:
        return release_unused_memory(
            _build_block_sets(documents, responses, n_words, percent)
        )

    blocks = group_by_block(texts.withColumn("block", block))
    requests = blocks.applyInArrow(build_requests, _FREQUENCY_REQUEST_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        build_responses, _FREQUENCY_RESPONSE_SCHEMA
    )
    return blocks.cogroup(group_by_block(responses)).applyInArrow(
        build_sets, _SETS_SCHEMA
    )


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and each hash's row index."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    lengths = np.diff(words.offsets)

    # Zero-pad each text so that texts shorter than a shingle need no special handling.
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1], np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]

    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    shingle_starts = concat_ranges(starts[:-1], counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for word_offset in range(n_words):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + padded[word_offset:][
            shingle_starts
        ]

    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    return hashes[is_first], row_indices[is_first]


def _build_frequency_requests(
    documents: pa.Table, n_words: int, n_buckets: int
) -> pa.Table:
    """Pack a block's distinct hashes and their counts into one row per hash-range bucket."""
    hashes, _ = shingle_hashes(documents["text"].combine_chunks(), n_words)
    distinct, counts = np.unique(hashes, return_counts=True)
    buckets, sizes = np.unique((distinct >> 32) * n_buckets >> 32, return_counts=True)
    # Sorted hashes share upper bits and most counts are 1, so both compress well when stored
    # separately from the lower bits.
    hash_parts = distinct.astype("<u8").view("<u2").reshape(-1, 4)
    upper_and_counts = np.stack(
        [hash_parts[:, 3], counts.clip(max=0xFFFF)], axis=1
    ).astype("<u2")
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "block": pa.repeat(documents["block"][0], len(buckets)),
            "lower_bits": _pack_binary(hash_parts[:, :3], sizes),
            "upper_bits_and_counts": _pack_binary(upper_and_counts, sizes),
        }
    )


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Return one byte per requested hash: its log-scaled document frequency, or 0 if unique."""
    lower = _unpack_binary(requests["lower_bits"], "<u2").reshape(-1, 3)
    upper, counts = (
        _unpack_binary(requests["upper_bits_and_counts"], "<u2").reshape(-1, 2).T
    )
    hashes = np.column_stack([lower, upper]).view("<u8").ravel()
    inverse = np.unique(hashes, return_inverse=True)[1]
    levels = (_LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse, counts))).clip(
        max=0xFF
    )
    sizes = pc.binary_length(requests["lower_bits"]).to_numpy() // lower[0].nbytes
    packed = _pack_binary(levels.astype(np.uint8)[inverse, None], sizes)
    return requests.select(["bucket", "block"]).append_column("levels", packed)


def _build_block_sets(
    documents: pa.Table, responses: pa.Table, n_words: int, percent: int
) -> pa.Table:
    hashes, row_indices = shingle_hashes(documents["text"].combine_chunks(), n_words)
    levels = _unpack_binary(responses.sort_by("bucket")["levels"], "u1")
    levels = levels[np.unique(hashes, return_inverse=True)[1]]

    sizes = np.bincount(row_indices, minlength=documents.num_rows)
    n_shared = np.bincount(row_indices[levels > 0], minlength=documents.num_rows)
    is_candidate = (100 * n_shared >= percent * sizes) & documents[
        "doc_id"
    ].is_valid().to_numpy()
    selected = np.flatnonzero((levels > 0) & is_candidate[row_indices])
    sorted_hashes = hashes[
        selected[np.lexsort((levels[selected], row_indices[selected]))]
    ].view(np.int64)
    shingles = pa.ListArray.from_arrays(
        lengths_to_offsets(n_shared * is_candidate), sorted_hashes
    )
    return pa.table(
        {"doc_id": documents["doc_id"], "n_shingles": sizes, "shingles": shingles}
    )


def _pack_binary(matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive matrix rows into binary values, with `sizes[i]` rows in value i."""
    offsets = (lengths_to_offsets(sizes) * matrix.shape[1] * matrix.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_binary(values: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)
