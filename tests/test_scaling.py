"""Tests for the operators that distribute large and skewed data across partitions."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from phraselight.operators import ordering
from phraselight.operators.gram import compute_column_products
from phraselight.operators.graphs import connected_components, page_rank
from phraselight.operators.hash_filter import HashFilter
from phraselight.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable, lookup
from tests.comparing import assert_same_rows


@pytest.fixture
def uneven(spark):
    """Skewed data: a third of the rows share one hot key, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(30_000).selectExpr(key_expr)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, uneven, how):
    lookup_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS value")
    joined = lookup(uneven, LookupTable.of(lookup_df), ["key"], how)
    assert_same_rows(joined, uneven.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("n_rows", [3000, 30], ids=["salted", "prefiltered"])
def test_lookup_matches_join_keys_of_different_types(spark, configure, how, n_rows):
    configure(BROADCAST_LIMIT_SETTING, 10_000)
    df = spark.range(n_rows).selectExpr("int(IF(id % 3 = 0, 0, id)) AS key", "id")
    lookup_df = spark.range(4000).selectExpr("id DIV 2 * 2 AS key", "id AS value")
    joined = lookup(df, LookupTable.of(lookup_df), ["key"], how)
    assert_same_rows(joined, df.join(lookup_df, "key", how).collect())


def test_lookup_salts_rows_with_non_key_columns_without_materializing(spark, at_scale):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined = lookup(df, LookupTable.of(spark.range(4000).toDF("key")), ["key"])
    assert "Range (0, 300000" in joined._jdf.queryExecution().executedPlan().toString()
    assert largest_partition_share(joined) < 0.2


def test_approximate_hash_filter_has_no_false_negatives_and_few_false_positives(
    spark, at_scale
):
    hash_filter = HashFilter.of(
        spark.range(20_000).select(F.xxhash64("id")), at_most=20_000
    )
    df = hash_filter.keep(spark.range(200_000), F.xxhash64("id"))
    true_pos, false_pos = df.agg(
        F.count_if(df.id < 20_000), F.count_if(df.id >= 20_000)
    ).first()
    assert not hash_filter.is_exact and true_pos == 20_000 and false_pos < 2000


def test_salted_lookup_distributes_hot_keys(spark, at_scale, uneven):
    lookup_df = spark.range(4000).selectExpr("id AS key", "id AS value")
    assert largest_partition_share(uneven.join(lookup_df, "key", "left")) > 0.33
    assert (
        largest_partition_share(lookup(uneven, LookupTable.of(lookup_df), ["key"]))
        < 0.2
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 50_000)
    narrow = LookupTable.of(spark.range(100).selectExpr("id", "'x' AS text"))
    wide = LookupTable.of(
        spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    )
    assert narrow.is_small and not wide.is_small
    joined = lookup(spark.range(98, 102), wide, ["id"]).select("id", F.length("text"))
    assert_same_rows(joined, [(98, 1000), (99, 1000), (100, None), (101, None)])


def test_global_ranks_are_ordered_across_partitions(spark, at_scale):
    ranked = ordering.with_rank(spark.range(5000), [-(F.col("id") % 7), "id"])
    sorted_ids = sorted(range(5000), key=lambda row_id: (-(row_id % 7), row_id))
    assert ranked.collect() == [
        (row_id, rank) for rank, row_id in enumerate(sorted_ids, 1)
    ]
    assert largest_partition_share(ranked) < 0.25


def test_group_ranks_span_partitions(spark, at_scale):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 11, 3)) AS g"
    )
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY g ORDER BY id DESC)",
        "count(*) OVER (PARTITION BY g)",
    )
    assert_same_rows(
        ordering.with_group_rank(df, ["g"], [-F.col("id")]), expected.collect()
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_rows_returns_top_k_per_group(spark, k):
    df = spark.range(3000).selectExpr("id", "id % 2 AS g")
    expected = [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * k)]
    assert_same_rows(ordering.top_rows(df, ["id"], k, ["g"]), expected)


def test_running_count_and_lag_span_partitions(spark, at_scale):
    df = spark.range(1000)
    counted = ordering.with_running_count(df, ["id"], F.col("id") % 3 == 0, "n")
    assert_same_rows(
        counted, enumerate(accumulate(int(row_id % 3 == 0) for row_id in range(1000)))
    )
    lagged = ordering.with_previous(df, ["id"], F.col("id"), "previous")
    assert_same_rows(lagged, zip(range(1000), [None, *range(999)]))


def test_with_rank_handles_empty_input(spark):
    assert ordering.with_rank(spark.range(0), ["id"]).collect() == []


def test_connected_components_handles_long_chains(spark):
    names = [f"n{i}" for i in range(600)]
    random.Random(1).shuffle(names)
    edges = [
        *pairwise(names[:500]),
        *pairwise(names[500:599]),
        (names[599], names[599]),
    ]
    components = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    groups = components.groupBy("component").agg(F.collect_set("node")).collect()
    expected = {
        frozenset(names[:500]),
        frozenset(names[500:599]),
        frozenset(names[599:]),
    }
    assert {frozenset(nodes) for _, nodes in groups} == expected


def test_page_rank_matches_power_iteration(spark, at_scale):
    edges = [*((0, leaf, leaf) for leaf in range(1, 300)), (1, 2, 5), (2, 1, 4)]
    adjacency = np.zeros((300, 300))
    for a, b, n in edges:
        adjacency[[a, b], [b, a]] += n
    strengths = adjacency.sum(axis=1)
    scores = np.full(300, 1 / 300)
    for _ in range(3):
        scores = 0.15 / 300 + 0.85 * adjacency @ (scores / strengths)
    ranked = page_rank(spark.createDataFrame(edges, ["a", "b", "n"]), iterations=3)
    assert_same_rows(ranked, zip(range(300), map(int, strengths), scores.tolist()))


def test_column_products_match_gram_matrix(spark):
    matrix = np.random.default_rng(2).choice([0.0, 0.0, 0.0, 1.0, 2.5], size=(3000, 9))
    rows = [(row.nonzero()[0].tolist(), row[row > 0].tolist()) for row in matrix]
    sparse = spark.createDataFrame(
        rows, "columns array<int>, values array<double>"
    ).coalesce(2)
    gram_matrix = matrix.T @ matrix
    expected = [
        (i, j, float(gram_matrix[i, j])) for i in range(9) for j in range(i + 1, 9)
    ]
    assert_same_rows(compute_column_products(sparse, 9), expected)
