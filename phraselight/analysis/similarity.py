"""Distributional similarity search over a corpus's frequent phrases.

Each phrase is represented by a vector of context words weighted by positive pointwise mutual
information (PPMI), and compared by cosine similarity of the full vectors. The search is exact:
phrases are hash-partitioned into blocks, which are materialized once and streamed through a cross
join. Each task holds a few blocks and their running top k. Memory is therefore bounded and disk
usage scales with the vectors, but runtime is quadratic in the number of phrases.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.analysis.frequencies import occurrences_in_context
from phraselight.functions.measures import frequency_order
from phraselight.functions.stop_list import StopList
from phraselight.functions.text import phrase, split_at_whitespace
from phraselight.operators.counts import pair_counts
from phraselight.operators.joins import LookupTable, with_group_aggregates
from phraselight.operators.ngrams import PAIR
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import (
    repartition_by_document,
    row_index_in_partition,
    spread,
)
from phraselight.storage.scratch import materialize, materialize_and_aggregate

# Upper bounds on the average block size. These affect task size only, not the result.
_BLOCK_PHRASES = 2048
_BLOCK_WORDS = 1 << 19
# Query blocks per task, number of candidate stripes, and approximate products per step.
_TASK_BLOCKS = 8
_STRIPES = 4
_STEP_PRODUCTS = 1 << 17
# For the most frequent context words, dense matrix multiplication is faster than a sparse join.
_DENSE_WORDS = 64
_DIGITS = 12
_BATCH_SETTINGS = (
    "spark.sql.execution.arrow.maxRecordsPerBatch",
    "spark.sql.parquet.columnarReaderBatchSize",
)


def find_similar_phrases(
    texts: DataFrame,
    stop_list: StopList,
    min_count: int = 5,
    neighbours: int = 10,
    width: int = 5,
) -> DataFrame:
    """Find the nearest neighbours of each phrase that occurs at least `min_count` times.

    The context window is `width` tokens on each side. Neighbours that share a word with the phrase
    are excluded as uninformative. Returns `phrase`, `neighbour`, `similarity` and `rank`; the last
    three are null for a phrase with no neighbours. Include an id column alongside `text` so that
    duplicate texts can be distributed across tasks.
    """
    counts = pair_counts(spread(texts.select("text")), stop_list).filter(
        F.col("n") >= min_count
    )
    frequent = LookupTable.of(counts.select(phrase(*PAIR).alias("phrase")))
    vectors, (n_phrases, n_words) = materialize_and_aggregate(
        _build_context_vectors(texts, frequent, stop_list, width),
        [F.count("*").alias("n_phrases"), F.sum(F.size("context")).alias("n_words")],
    )
    n_blocks = ceil(max(n_phrases / _BLOCK_PHRASES, (n_words or 0) / _BLOCK_WORDS, 1))
    candidates = _nearest_by_stripe(
        _pack_blocks(vectors, n_blocks), n_blocks, neighbours
    )
    nearest = top_rows(
        candidates, frequency_order("similarity", "neighbour"), neighbours, ["phrase"]
    )
    return frequent.rows.join(nearest, "phrase", "left")


def _build_context_vectors(
    texts: DataFrame, phrases: LookupTable, stop_list: StopList, width: int
) -> DataFrame:
    """Build each `phrase`'s sparse `context` vector of (hashed `word`, `weight`) and its `norm`.

    Words unique to one phrase add nothing to any dot product, so they count only towards the norm.
    """
    context_words = split_at_whitespace(phrase("left_context", "right_context"))
    contexts, (total,) = materialize_and_aggregate(
        occurrences_in_context(texts, phrases, width)
        .select("phrase", F.explode(context_words).alias("word"))
        .filter(~stop_list.drops("word"))
        .groupBy("phrase", "word")
        .agg(F.count("*").alias("n")),
        [F.sum("n").alias("total")],
    )
    phrase_totals = contexts.groupBy("phrase").agg(F.sum("n").alias("of_phrase"))
    word_totals = contexts.groupBy("word").agg(F.sum("n").alias("of_word"))
    ppmi_weights = (
        with_group_aggregates(
            with_group_aggregates(contexts, phrase_totals, ["phrase"]),
            word_totals,
            ["word"],
        )
        .withColumn("weight", F.expr(f"ln(n / of_phrase * {total or 0} / of_word)"))
        .filter("weight > 0")
        .selectExpr(
            "phrase", "xxhash64(word) AS word", "weight", "n < of_word AS is_shared"
        )
    )
    shared_entries = F.collect_list(
        F.when(F.col("is_shared"), F.struct("word", "weight"))
    )
    # Sum in sorted order so identical vectors get identical norms and tie exactly.
    sum_squares_sql = (
        "aggregate(sort_array(collect_list(weight)), 0D, (total, w) -> total + w * w)"
    )
    return (
        ppmi_weights.groupBy("phrase")
        .agg(
            F.sort_array(shared_entries).alias("context"),
            F.expr(f"sqrt({sum_squares_sql}) AS norm"),
        )
        .filter("size(context) > 0")
    )


def _pack_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per `block`, with its vectors in `packed` as a pickled `_VectorBlock`."""
    word_frequencies = (
        vectors.select(F.explode("context.word").alias("word")).groupBy("word").count()
    )
    top_words = word_frequencies.orderBy(*frequency_order("count", "word")).take(
        _DENSE_WORDS
    )
    dense_words = np.array(sorted(row.word for row in top_words), np.int64)

    def pack(table: pa.Table) -> pa.Table:
        packed = _VectorBlock.of(table.sort_by("phrase"), dense_words).packed()
        return pa.table({"block": table["block"][:1], "packed": [packed]})

    with_block_ids = vectors.selectExpr(
        "*",
        f"pmod(xxhash64(phrase), {n_blocks}) AS block",
        "xxhash64(substring_index(phrase, ' ', 1)) AS w1",
        "xxhash64(substring_index(phrase, ' ', -1)) AS w2",
    )
    blocks = repartition_by_document(with_block_ids, ["block"]).groupBy("block")
    return materialize(blocks.applyInArrow(pack, "block bigint, packed binary"))


def _nearest_by_stripe(blocks: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Return each `phrase`'s top k (`neighbour`, `similarity`) per stripe (partition of blocks)."""
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_groups = max(ceil(n_blocks / _TASK_BLOCKS), min(n_blocks, parallelism))
    query_groups = (
        blocks.withColumn("group", F.col("block") % n_groups)
        .repartitionByRange(n_groups, "group")
        .groupBy("group")
        .agg(F.collect_list("packed").alias("queries"))
    )
    stripes = blocks.coalesce(_STRIPES).withColumn(
        "opens", row_index_in_partition() == 0
    )
    tiles = stripes.crossJoin(query_groups.hint("shuffle_replicate_nl")).selectExpr(
        "group", "IF(opens, queries, NULL) AS queries", "packed"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[int, list[_TopKSearch]] = {}
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            if tile["queries"]:
                searches[tile["group"]] = [
                    _TopKSearch(_VectorBlock.unpack(q), k) for q in tile["queries"]
                ]
            block = _VectorBlock.unpack(tile["packed"])
            for search in searches[tile["group"]]:
                search.add(block)
        for group_searches in searches.values():
            for search in group_searches:
                yield from search.result().to_batches()

    candidates = tiles.mapInArrow(
        search_partition, "phrase string, neighbour string, similarity double"
    )
    with _one_row_per_batch(blocks.sparkSession):
        return materialize(candidates)


@contextmanager
def _one_row_per_batch(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one-row batches; default batches of multi-MB blocks would exhaust memory."""
    original_conf = {name: spark.conf.get(name) for name in _BATCH_SETTINGS}
    try:
        for name in original_conf:
            spark.conf.set(name, "1")
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class _VectorBlock(NamedTuple):
    """Unit vectors: a dense `matrix` for frequent words, plus sparse entries by row and by word.

    An entry's slot is its word's index in `words` and in `starts`, the posting list offsets.
    """

    phrases: pa.Array
    own_words: list[np.ndarray]
    matrix: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    rows_by_word: np.ndarray
    weights_by_word: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table, dense_words: np.ndarray) -> _VectorBlock:
        rows, words, weights = _normalized_entries(vectors)
        is_dense = np.isin(words, dense_words)
        matrix = np.zeros((len(vectors), len(dense_words)))
        matrix[rows[is_dense], np.searchsorted(dense_words, words[is_dense])] = weights[
            is_dense
        ]

        rows = rows[~is_dense]
        weights = weights[~is_dense]
        words, slots = np.unique(words[~is_dense], return_inverse=True)
        order = np.argsort(slots, kind="stable")
        starts = np.searchsorted(slots[order], np.arange(len(words) + 1))
        phrase_fields = vectors["phrase"].combine_chunks(), [
            vectors[column].to_numpy() for column in PAIR
        ]
        return cls(
            *phrase_fields,
            matrix,
            words,
            rows,
            slots,
            weights,
            starts,
            rows[order],
            weights[order],
        )

    @classmethod
    def unpack(cls, packed: bytes) -> _VectorBlock:
        return cls(*pickle.loads(packed))

    def packed(self) -> bytes:
        return pickle.dumps(tuple(self))

    def cosines(self, other: _VectorBlock) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start row, cosine similarities to `other`) for each batch of rows."""
        ends = other.starts[np.searchsorted(other.words, self.words, "right")]
        sizes = ends - other.starts[np.searchsorted(other.words, self.words, "left")]
        ends, sizes = ends[self.slots], sizes[self.slots]
        height = len(self.phrases)
        width = len(other.phrases)
        batch_ids = (
            np.bincount(self.rows, sizes, height) + width
        ).cumsum() // _STEP_PRODUCTS
        batch_starts = np.unique(batch_ids, return_index=True)[1]
        for start, stop in zip(batch_starts, [*batch_starts[1:], height]):
            batch = slice(*np.searchsorted(self.rows, [start, stop]))
            counts = sizes[batch]
            entry_idx = np.repeat(np.arange(len(counts)), counts)
            posting_idx = (ends[batch] - counts.cumsum())[entry_idx] + np.arange(
                len(entry_idx)
            )
            flat_idx = ((self.rows[batch] - start) * width)[
                entry_idx
            ] + other.rows_by_word[posting_idx]
            products = (
                self.weights[batch][entry_idx] * other.weights_by_word[posting_idx]
            )
            cosines = self.matrix[start:stop] @ other.matrix.T
            np.add.at(cosines.reshape(-1), flat_idx, products)
            yield start, cosines


class _TopKSearch:
    """Running top-k neighbours of each query. Ties are broken by phrase in ascending order."""

    def __init__(self, queries: _VectorBlock, k: int):
        self._queries, self._k = queries, k
        self._floors = np.zeros(len(queries.phrases))
        self._found: list[pa.Table] = []

    def add(self, block: _VectorBlock) -> None:
        batches = (
            self._contenders(block, *batch) for batch in self._queries.cosines(block)
        )
        rows, cols, similarities = map(np.concatenate, zip(*batches))
        candidates = {
            "row": rows,
            "neighbour": block.phrases.take(cols),
            "similarity": similarities,
        }
        self._found.append(pa.table(candidates))
        if sum(map(len, self._found)) > 1.5 * self._k * len(self._floors):
            self._found = [self._nearest()]

    def result(self) -> pa.Table:
        nearest = self._nearest()
        return nearest.set_column(
            0, "phrase", self._queries.phrases.take(nearest["row"])
        )

    def _contenders(
        self, block: _VectorBlock, start: int, cosines: np.ndarray
    ) -> list[np.ndarray]:
        """Return row, column and similarity of up to k cells per row meeting its top-k threshold."""
        thresholds = self._floors[start : start + len(cosines)]
        width = cosines.shape[1]

        def find_above_threshold() -> np.ndarray:
            return np.flatnonzero(
                cosines > (thresholds[:, None] - 2 * 10.0**-_DIGITS).clip(min=0)
            )

        def has_shared_word(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
            query_words = [words[start + rows] for words in self._queries.own_words]
            return np.any(
                [q == words[cols] for q in query_words for words in block.own_words],
                axis=0,
            )

        flat_idx = find_above_threshold()
        if len(flat_idx) > 4 * self._k * len(cosines):
            cosines[
                has_shared_word(np.arange(len(cosines))[:, None], np.arange(width))
            ] = 0
            np.maximum(
                thresholds, np.partition(cosines, -self._k)[:, -self._k], out=thresholds
            )
            flat_idx = find_above_threshold()
        rows, cols = np.divmod(flat_idx, width)
        similarities = cosines[rows, cols].round(_DIGITS).clip(max=1)
        selected_idx = np.flatnonzero((similarities > 0) & ~has_shared_word(rows, cols))
        selected_idx = selected_idx[
            np.lexsort((-similarities[selected_idx], rows[selected_idx]))
        ]
        selected_idx = selected_idx[_places(rows[selected_idx]) < self._k]
        return [
            start + rows[selected_idx],
            cols[selected_idx],
            similarities[selected_idx],
        ]

    def _nearest(self) -> pa.Table:
        sort_keys = [
            ("row", "ascending"),
            ("similarity", "descending"),
            ("neighbour", "ascending"),
        ]
        candidates = pa.concat_tables(self._found).combine_chunks().sort_by(sort_keys)
        rows = candidates["row"].to_numpy()
        ranks = _places(rows)
        is_kth = ranks == self._k - 1
        self._floors[rows[is_kth]] = candidates["similarity"].to_numpy()[is_kth]
        return candidates.filter(ranks < self._k)


def _places(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index among equal values in an ascending array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _normalized_entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word hash and normalised weight of every context entry."""
    contexts = block["context"].combine_chunks()
    words, weights = (field.to_numpy() for field in contexts.flatten().flatten())
    rows = contexts.value_parent_indices().to_numpy()
    return rows, words, weights / block["norm"].to_numpy()[rows]
