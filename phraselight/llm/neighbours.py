"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are sorted along several Hilbert curves using range partitioning. Each query is
compared with the vectors in a window around its position on every curve. The top candidates from
all windows are then merged and ranked by exact score.

The required window size depends on the data, so it is calibrated: exact neighbours are computed for
a bounded sample of queries, and the window is sized to reach the target recall on that sample.
Clustered vectors get narrow windows. For unstructured vectors the windows together approach a full
scan, which is slower but preserves recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.llm.hilbert import HilbertCurves, lift, lift_queries
from phraselight.operators.joins import LookupTable
from phraselight.operators.ordering import top_rows, with_running_count
from phraselight.operators.partitioning import repartition_by_document
from phraselight.storage.scratch import materialize

logger = logging.getLogger(__name__)

_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_KEYS_SCHEMA = "id bigint, is_query boolean, curve bigint, key binary"
_POINT_KEY_COLUMNS = ["id", "is_query"]
_MIN_BLOCK_ROWS = 128
_MAX_BLOCK_VALUES = 1 << 22
_SCORE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class SearchOptions:
    """Options that trade search cost against recall.

    Attributes:
        n_curves: number of Hilbert curves. Each costs one shuffled copy of the vectors.
        recall: fraction of the sampled queries' true neighbours that the windows must contain.
        calibration_queries: maximum number of queries searched exactly to size the windows.
        fit_rows: maximum sample size for centring and scaling the projections. All vectors are
            still indexed.
    """

    n_curves: int = 8
    recall: float = 0.95
    calibration_queries: int = 200
    fit_rows: int = 2000


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    options: SearchOptions = SearchOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top k as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the double-precision inner product, and ties go to the smaller id. A query never
    matches the vector with its own id, and matches all others if there are at most k.

    Rows are dropped if their id is null, or their vector is null, empty, zero, has a null or
    non-finite component, or differs from the most common dimension in `vectors`. Rows are
    deduplicated by id, keeping the greatest vector. The result is empty if either input is.
    """
    points, dimension = _prepare_points(vectors, queries, id_column, vector_column)
    items = points.filter("NOT is_query")
    query_sample = _sample(points.filter("is_query"), options.calibration_queries)
    if not dimension or not query_sample.num_rows:
        return local_table(vectors.sparkSession, [], _RESULT_SCHEMA)

    positions = _places(points, k, options)
    radius = _estimate_search_radius(
        positions, _exact_neighbours(items, query_sample, k), options.recall
    )
    logger.info(
        "Searching %d places to each side on %d curves", radius, options.n_curves
    )
    candidates = _search_windows(points, positions, max(radius, k + 1), dimension, k)
    deduplicated = repartition_by_document(candidates, ["query_id"]).distinct()
    ranked = top_rows(deduplicated, [-F.col("score"), "vec_id"], k, ["query_id"])
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _prepare_points(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    """Return the valid rows of both inputs (`id`, `is_query`, `vector`) and their dimension."""
    item_points, query_points = (
        df.select(F.col(id_column).cast("bigint"), F.lit(is_query), vector_column)
        for df, is_query in ((vectors, False), (queries, True))
    )
    is_finite = "forall(vector, x -> abs(x) < double('Infinity'))"
    valid_points = materialize(
        item_points.union(query_points)
        .toDF(*_POINT_KEY_COLUMNS, "vector")
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy(_POINT_KEY_COLUMNS)
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimension", F.size("vector"))
        .withColumn(
            "norm", F.expr("aggregate(vector, 0D, (norm, x) -> hypot(norm, x))")
        )
    )
    dimension_counts = valid_points.filter("NOT is_query").groupBy("dimension").count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
    dimension = most_common.dimension if most_common else 0
    return valid_points.filter(F.col("dimension") == dimension), dimension


def _sample(points: DataFrame, size: int) -> pa.Table:
    """Collect a deterministic sample of at most `size` points, selected by id hash."""
    sample_ids = points.select("id").orderBy(F.xxhash64("id")).limit(size)
    return (
        points.join(F.broadcast(sample_ids), "id")
        .select("id", "vector")
        .toArrow()
        .sort_by("id")
    )


def _contenders(points: DataFrame, k: int) -> DataFrame:
    """Keep all queries and at most k + 1 copies of each distinct vector.

    Identical vectors tie, and ties go to the smaller id, so keeping only the k + 1 smallest ids
    does not change the results. Further duplicates would only force wider windows to span them.
    """
    # Sort by the hash first so that full vectors rarely need to be compared.
    group_keys = {
        "digest": F.xxhash64("vector"),
        "query": F.when(F.col("is_query"), F.col("id")),
    }
    return top_rows(
        points.withColumns(group_keys), ["id"], k + 1, [*group_keys, "vector"]
    )


def _places(points: DataFrame, k: int, options: SearchOptions) -> DataFrame:
    """Compute each candidate's position (`place`) per `curve`, counting preceding non-queries."""
    items = points.filter("NOT is_query")
    max_norm = items.agg(F.max("norm")).first()[0]
    curves = HilbertCurves.fit(
        lift(_to_matrix(_sample(items, options.fit_rows)), max_norm), options.n_curves
    )

    def compute_hilbert_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch)
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            lifted = np.where(
                is_query[:, None], lift_queries(matrix), lift(matrix, max_norm)
            )
            for curve in range(options.n_curves):
                keys = pa.array(curves.keys(lifted, curve), pa.binary())
                columns = [
                    batch["id"],
                    batch["is_query"],
                    np.full(len(keys), curve),
                    keys,
                ]
                yield pa.record_batch(
                    columns, names=[*_POINT_KEY_COLUMNS, "curve", "key"]
                )

    candidates = _contenders(points, k).select(*_POINT_KEY_COLUMNS, "vector")
    keyed = candidates.mapInArrow(compute_hilbert_keys, _KEYS_SCHEMA)
    order = ["curve", "key", *_POINT_KEY_COLUMNS]
    return materialize(
        with_running_count(keyed, order, ~F.col("is_query"), "place").drop("key")
    )


def _exact_neighbours(items: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Compute exact neighbours for a small set of queries in a single scan of all vectors."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_pairs(queries, pa.table(batch), k).to_batches()

    pairs = items.select("id", "vector").mapInArrow(search_batches, _PAIRS_SCHEMA)
    return top_rows(pairs, [-F.col("score"), "vec_id"], k, ["query_id"])


def _estimate_search_radius(
    positions: DataFrame, neighbours: DataFrame, recall: float
) -> int:
    """Return the radius that covers a `recall` fraction of the neighbours on at least one curve."""
    endpoints = neighbours.selectExpr(
        "query_id",
        "vec_id",
        "stack(2, query_id, true, vec_id, false) AS (id, is_query)",
    )
    distances = (
        positions.join(F.broadcast(endpoints), _POINT_KEY_COLUMNS)
        .groupBy("query_id", "vec_id", "curve")
        .agg((F.max("place") - F.min("place")).alias("distance"))
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    return distances.agg(F.ceil(F.percentile("distance", recall))).first()[0] or 0


def _search_windows(
    points: DataFrame, positions: DataFrame, radius: int, dimension: int, k: int
) -> DataFrame:
    """Return each query's top k pairs from every block of positions that its window overlaps.

    A block holds a fixed number of vectors, regardless of duplicates. Blocks with too many queries
    are salted: their vectors are replicated and the queries are distributed across the replicas.
    """
    max_block_rows = max(_MAX_BLOCK_VALUES // dimension, _MIN_BLOCK_ROWS)
    size = min(max(radius // 2, _MIN_BLOCK_ROWS), max_block_rows)
    margin = f"IF(is_query, {radius}, 0)"
    blocks = f"sequence(greatest(place - {margin}, 0) DIV {size}, (place + {margin}) DIV {size})"
    assignments = positions.selectExpr(
        *_POINT_KEY_COLUMNS, "curve", f"explode({blocks}) AS block"
    )
    skewed_blocks = LookupTable.of(
        assignments.filter("is_query")
        .groupBy("curve", "block")
        .agg(F.ceil(F.count("*") / max_block_rows).alias("copies"))
        .filter("copies > 1")
    )
    n_salts = "coalesce(copies, 1)"
    salts = f"IF(is_query, array(pmod(xxhash64(id), {n_salts})), sequence(0L, {n_salts} - 1))"
    blocks_by_point = (
        assignments.join(skewed_blocks.hinted, ["curve", "block"], "left")
        .withColumn("copy", F.explode(F.expr(salts)))
        .groupBy(_POINT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("curve", "block", "copy")).alias("visits"))
    )
    block_rows = points.join(blocks_by_point, _POINT_KEY_COLUMNS).select(
        *_POINT_KEY_COLUMNS, "vector", F.inline("visits")
    )

    def search_block(block: pa.Table) -> pa.Table:
        is_query = block["is_query"]
        return _top_k_pairs(
            block.filter(is_query), block.filter(pc.invert(is_query)), k
        )

    group_keys = ["curve", "block", "copy"]
    return (
        repartition_by_document(block_rows, group_keys)
        .groupBy(group_keys)
        .applyInArrow(search_block, _PAIRS_SCHEMA)
    )


def _top_k_pairs(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's top k items, excluding the item with the query's own id."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and items.num_rows:
        query_ids = queries["id"].to_numpy()
        item_ids = items["id"].to_numpy()
        left = _to_matrix(queries)
        right = _to_matrix(items)
        n_best = min(k + 1, len(right))
        # Matrix product rounding varies by position, so use it only to preselect candidates.
        tolerance = (
            1e-12 * np.abs(left).sum(axis=1, keepdims=True) * np.abs(right).max()
        )
        step = _SCORE_BATCH_SIZE // len(right) + 1
        for start in range(0, len(left), step):
            approx_scores = left[start : start + step] @ right.T
            cutoff = (
                np.partition(approx_scores, -n_best, axis=1)[:, [-n_best]]
                - tolerance[start : start + step]
            )
            rows, columns = np.nonzero(approx_scores >= cutoff)
            is_not_self = query_ids[start + rows] != item_ids[columns]
            rows, columns = start + rows[is_not_self], columns[is_not_self]
            scores = sum(
                left[rows, axis] * right[columns, axis] for axis in range(left.shape[1])
            )
            order = np.lexsort((item_ids[columns], -scores, rows))
            top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
            results.append(
                (query_ids[rows[top_k]], item_ids[columns[top_k]], scores[top_k])
            )
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(batch["vector"]).to_numpy()
    return values.astype(np.float64).reshape(batch.num_rows, -1)
