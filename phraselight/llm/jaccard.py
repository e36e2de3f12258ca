"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

The join is partitioned into *tiles* of bounded size, each processed by one task with `set_join`.
Two passes keep the cost for a group of n duplicates roughly linear rather than quadratic:

1. Assign each set to a tile keyed by one of its rare shingles. This co-locates most duplicates,
   and the resulting edges give provisional connected components.
2. Apply prefix filtering. Similar sets share a prefix shingle, so a missing edge can only occur in
   a posting list that still spans multiple components. Only those lists are joined in full.

The resulting components are the same as those of the full similarity graph.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.llm.batches import lengths_to_offsets
from phraselight.llm.documents import select_id_and_text
from phraselight.llm.set_join import SetIndex, spanning_links
from phraselight.llm.shingles import build_ordered_shingle_sets
from phraselight.operators.graphs import label_components_by_min_node
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.partitioning import repartition_by_document, task_count
from phraselight.storage.scratch import materialize, materialize_and_aggregate

_LINKS_SCHEMA = "a bigint, b bigint, similarity double"

# A set's weight is its shingle count plus this overhead, which also bounds the sets per tile.
_SET_WEIGHT = 50
# In the first pass, replicate one in N sets to a second tile to connect a large group's tiles.
_SETS_PER_REPRESENTATIVE = 8
_MIN_CHUNK_SHINGLES = 10_000
_TILES_PER_CHUNK = 4


@dataclass(frozen=True)
class JoinOptions:
    """Similarity and partitioning options for the Jaccard join.

    Attributes:
        n_words: number of words per shingle.
        percent: minimum Jaccard similarity, as a percentage, for two sets to be linked.
        chunk_shingles: approximate shingles per chunk when splitting one key's sets across tiles,
            capped at the average load per task. Does not affect the resulting groups.
    """

    n_words: int = 5
    percent: int = 75
    chunk_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100 or self.chunk_shingles < 1:
            raise ValueError("Expected positive sizes and a percentage from 1 to 100.")


@dataclass(frozen=True)
class NearDuplicates:
    """The result of the Jaccard join.

    Attributes:
        groups: `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected
            component) for every input row.
        links: edges between ids `a` and `b` with their `similarity`, enough to connect each group.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    options: JoinOptions = JoinOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NearDuplicates:
    """Link documents whose sets of distinct shingles meet the Jaccard similarity threshold.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with
    fewer than `n_words` words yields one shingle; a null or blank text yields none and is never
    linked. Rows with a null id are never linked and get a null component. Rows that share an id
    each have their own set, and all of their edges are attributed to that id.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    weight = F.when(F.size("shingles") > 0, F.size("shingles") + _SET_WEIGHT)
    sets, (total_weight,) = materialize_and_aggregate(
        build_ordered_shingle_sets(texts, options.n_words, options.percent).withColumn(
            "weight", weight
        ),
        [_total_weight(F.col("weight"))],
    )
    nonempty_sets = sets.filter("weight IS NOT NULL")
    weight_per_task = max(
        total_weight // task_count(documents.sparkSession), _MIN_CHUNK_SHINGLES
    )
    options = replace(
        options, chunk_shingles=min(options.chunk_shingles, weight_per_task)
    )

    min_hash_links = materialize(
        _join_tiles(
            _assign_min_hash_tiles(nonempty_sets, total_weight, options), options
        )
    )
    components = _connected_components(min_hash_links)
    prefix_links = materialize(
        _join_tiles(_assign_prefix_tiles(nonempty_sets, components, options), options)
    )
    if not prefix_links.isEmpty():
        components = _connected_components(
            prefix_links.select("a", "b").union(components.rows)
        )

    groups = _with_component(sets, components).withColumnRenamed(
        "component", "component_id"
    )
    return NearDuplicates(
        groups.select("doc_id", "n_shingles", "component_id"),
        min_hash_links.union(prefix_links),
    )


def drop_near_duplicates(
    documents: DataFrame,
    options: JoinOptions = JoinOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with the smallest id in each group, unchanged; see `jaccard_join`.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    groups = jaccard_join(documents, options, id_column, text_column).groups
    duplicate_ids = LookupTable.of(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", F.expr("doc_id = component_id AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    rows = documents.select(F.struct("*"), F.col(id_column).cast("bigint")).toDF(
        "row", "doc_id"
    )
    flagged = rows.join(duplicate_ids.hinted, "doc_id", "left")
    deduplicated = flagged.filter("stays IS NULL").select("row")
    if not duplicate_ids.rows.filter("stays").isEmpty():
        shared_id_rows = flagged.filter("stays").withColumn(
            "text", F.col("row")[text_column]
        )
        deduplicated = deduplicated.union(
            shared_id_rows.dropDuplicates(["doc_id", "text"]).select("row")
        )
    return deduplicated.select("row.*")


def _assign_min_hash_tiles(
    sets: DataFrame, total_weight: int, options: JoinOptions
) -> DataFrame:
    """Assign each set a `tile` by the minimum hash of its rarer half, salting hot keys."""
    n_keys = f"IF(pmod(xxhash64(doc_id), {_SETS_PER_REPRESENTATIVE}) = 0, 2, 1)"
    rarer_half = "slice(shingles, 1, size(shingles) DIV 2 + 1)"
    blocking_keys = F.expr(f"explode(slice(sort_array({rarer_half}), 1, {n_keys}))")
    keyed_sets = sets.withColumn("anchor", blocking_keys)
    n_chunks = _chunk_count(F.col("weight"), options).alias("chunks")
    hot_keys = LookupTable.of(
        keyed_sets.groupBy("anchor").agg(n_chunks).filter("chunks > 1")
    )
    salt = F.expr("pmod(xxhash64(anchor, doc_id), coalesce(chunks, 1))")
    tile = _tile_id(sets, total_weight, options, F.col("anchor"), salt)
    with_chunk_counts = lookup(keyed_sets, hot_keys, ["anchor"])
    return with_chunk_counts.withColumns({"tile": tile, "component": F.col("doc_id")})


def _assign_prefix_tiles(
    sets: DataFrame, components: LookupTable, options: JoinOptions
) -> DataFrame:
    """Assign sets to tiles so that every pair that could still merge components shares a tile.

    Candidates are grouped by dominant component (`home`), and the sets inside and outside it are
    chunked separately. A tile pairs a chunk of outside sets with any other chunk, so the dominant
    component's own chunks are never paired with each other.
    """
    candidates = materialize(_find_candidate_sets(sets, components, options.percent))
    is_non_dominant = F.col("component") != F.col("home")
    weight = F.col("weight")
    chunk_counts = candidates.groupBy("home").agg(
        _chunk_count(F.when(is_non_dominant, weight), options).alias("guest_chunks"),
        _chunk_count(F.when(~is_non_dominant, weight), options).alias("own_chunks"),
    )
    chunk = """IF(component != home,
        pmod(xxhash64(doc_id), guest_chunks), guest_chunks + pmod(xxhash64(doc_id), own_chunks))"""
    paired_chunks = (
        "sequence(0L, guest_chunks + IF(component != home, own_chunks, 0) - 1)"
    )
    replicated, (total_weight,) = materialize_and_aggregate(
        lookup(candidates, LookupTable.of(chunk_counts), ["home"])
        .selectExpr("*", f"{chunk} AS chunk", f"explode({paired_chunks}) AS partner")
        .filter("partner != chunk OR guest_chunks + own_chunks = 1"),
        [_total_weight(weight)],
    )
    chunk_pair = F.sort_array(F.array("chunk", "partner"))
    tiles = F.collect_set(
        _tile_id(sets, total_weight, options, F.col("home"), chunk_pair)
    )
    tile_assignments = LookupTable.of(
        replicated.groupBy("doc_id", "component").agg(tiles.alias("tiles"))
    )
    return sets.join(tile_assignments.hinted, "doc_id").withColumn(
        "tile", F.explode("tiles")
    )


def _find_candidate_sets(
    sets: DataFrame, components: LookupTable, percent: int
) -> DataFrame:
    """Find sets that may match a set from another component in a prefix shingle's posting list.

    A list's `home` is its dominant component, the one with the most postings. Lists with the same
    `home` are merged. A posting is pruned if its size and `reach`, as defined by `SetIndex`, rule
    out every posting it would be compared with.
    """
    min_overlap = f"({percent} * n_shingles + 99) DIV 100"
    prefix = f"slice(shingles, 1, greatest(size(shingles) - {min_overlap} + 1, 0))"
    prefixes = sets.selectExpr(
        "*", "bigint(size(shingles)) AS n_shared", f"{prefix} AS prefix"
    )
    max_match_size = (
        f"(n_shared - position) * {100 + percent} DIV {percent} - n_shingles AS reach"
    )
    postings = (
        _with_component(prefixes, components)
        .selectExpr("*", "posexplode(prefix) AS (position, shingle)")
        .selectExpr(
            "shingle", "doc_id", "component", "n_shingles", "weight", max_match_size
        )
    )
    bounds = (
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    within_bounds = "reach >= least_size AND n_shingles <= most_reach"
    # Break ties consistently, so that posting lists with the same sets tend to get the same `home`.
    component_score = F.expr(
        "shiftleft(n, 20) + pmod(xxhash64(component), shiftleft(1, 20))"
    )
    cross_component_lists = (
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"), *bounds)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_components"),
            F.max_by("component", component_score).alias("home"),
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
        )
        .filter("n_components > 1 AND least_size <= most_reach")
    )
    candidates = lookup(
        postings, LookupTable.of(cross_component_lists), ["shingle"], "inner"
    ).filter(within_bounds)
    candidates = materialize(candidates.select("home", *postings.columns))
    non_dominant_bounds = LookupTable.of(
        candidates.filter("component != home").groupBy("shingle").agg(*bounds)
    )
    return (
        lookup(candidates, non_dominant_bounds, ["shingle"], "inner")
        .filter(f"component != home OR {within_bounds}")
        .select("home", "doc_id", "component", "weight")
        .distinct()
    )


def _join_tiles(tiled_sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Self-join each `tile` and return edges that connect different `component` values."""
    percent = options.percent

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(tile["shingles"]).to_numpy())
        index = SetIndex(
            sizes, offsets, pc.list_flatten(tile["shingles"]).to_numpy(), percent
        )
        links = list(spanning_links(index, tile["component"].to_numpy()))
        a, b, overlap = np.array(links, np.int64).reshape(-1, 3).T
        similarity = overlap / (sizes[a] + sizes[b] - overlap)
        return pa.table({"a": ids[a], "b": ids[b], "similarity": similarity})

    tiles = tiled_sets.select("tile", "doc_id", "component", "n_shingles", "shingles")
    return (
        repartition_by_document(tiles, ["tile"])
        .groupBy("tile")
        .applyInArrow(join_tile, _LINKS_SCHEMA)
    )


def _total_weight(weight: Column) -> Column:
    return F.coalesce(F.sum(weight), F.lit(0)).alias("total")


def _chunk_count(weight: Column, options: JoinOptions) -> Column:
    """Return an aggregate expression for the number of chunks needed to hold the total weight."""
    return F.ceil(_total_weight(weight) / options.chunk_shingles)


def _tile_id(
    sets: DataFrame, total_weight: int, options: JoinOptions, *key: Column
) -> Column:
    """Hash a key to a tile id. Small keys share a tile; the extra comparisons are harmless."""
    n_chunks = max(
        total_weight // options.chunk_shingles, task_count(sets.sparkSession)
    )
    return F.pmod(F.xxhash64(*key), F.lit(_TILES_PER_CHUNK * n_chunks))


def _connected_components(links: DataFrame) -> LookupTable:
    return LookupTable.measure(
        label_components_by_min_node(links).toDF("doc_id", "component")
    )


def _with_component(sets: DataFrame, components: LookupTable) -> DataFrame:
    joined = sets.join(components.hinted, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
