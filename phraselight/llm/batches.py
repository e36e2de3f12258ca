"""Executor-side helpers for processing Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text i is `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null texts are treated as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    codes = tokens.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == tokens.dictionary.index("").as_py())
    return EncodedWords(
        tokens.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about `target_bytes` each, to decouple memory use from batch size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*boundaries, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def release_unused_memory[T](result: T) -> T:
    """Release unused Arrow pool memory to the OS and return `result` unchanged.

    Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a task-side getter that calls `factory` once per Python worker and caches the result."""
    # A worker keeps its copy of a broadcast value from one task to the next.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
