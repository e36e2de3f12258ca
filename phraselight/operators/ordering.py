"""Ranks, running totals and lag values without sorting a whole table or group in one task.

A window function processes each group in a single task. These operators range-partition and sort
the rows instead. A row's position is its index within its partition plus the row count of all
preceding partitions, so a group of any size can be distributed across multiple tasks.

`order_by` lists ascending sort keys. It must define a total order, with no ties within a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal
from phraselight.operators.joins import LookupTable
from phraselight.operators.partitioning import row_index_in_partition
from phraselight.storage.scratch import checkpoint

Order = Sequence[Column | str]


def with_rank(df: DataFrame, order_by: Order, output_col: str = "rank") -> DataFrame:
    """Add a 1-based global rank. The result is sorted by that rank."""
    partitioned = _sort_into_partitions(df, order_by)
    (offset,) = _partition_offsets(partitioned, F.count("*"))
    return partitioned.withColumn(output_col, offset + F.col("_row") + 1).drop(
        "_slice", "_row"
    )


def with_group_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, along with the `group_size`."""
    partitioned = _sort_into_partitions(df, [*group_cols, *order_by]).withColumn(
        "_group", F.struct(*group_cols)
    )
    group_window = Window.partitionBy("_group")
    preceding_count = F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")
    group_offsets = (
        partitioned.groupBy("_slice", "_group")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            "_slice",
            "_group",
            (preceding_count - F.col("first_row")).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    rank = F.col("_offset") + F.col("_row") + 1
    joined = partitioned.join(
        LookupTable.of(group_offsets).hinted, ["_slice", "_group"]
    )
    return joined.select(*df.columns, rank.alias("rank"), "group_size")


def top_rows(
    df: DataFrame, order_by: Order, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top k rows, globally or per group, with their `rank`.

    Each task keeps only its local top k before the shuffle. For groups, Spark applies this
    optimization up to a configurable k; above that, ranking falls back to range partitioning.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = (
            with_group_rank(df, group_cols, order_by)
            if group_cols
            else with_rank(df, order_by)
        )
        return ranked.filter(F.col("rank") <= k).select(*df.columns, "rank")
    if not group_cols:
        entries = F.collect_list(
            F.struct(*order_by, F.struct(*df.columns).alias("_row"))
        )
        top_k = (
            df.orderBy(*order_by).limit(k).agg(F.sort_array(entries).alias("entries"))
        )
        return top_k.select(F.posexplode("entries._row")).selectExpr(
            "col.*", "pos + 1L AS rank"
        )
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = df.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def with_running_count(
    df: DataFrame, order_by: Order, condition: Column, output_col: str
) -> DataFrame:
    """Add a running count of rows that satisfy `condition`, including the current row."""
    return with_running_sums(
        df, order_by, {output_col: F.when(condition, 1).otherwise(0)}
    )


def with_running_sums(
    df: DataFrame, order_by: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Add a running sum of each named integer expression, including the current row."""
    partitioned = _sort_into_partitions(df, order_by)
    partition_window = Window.partitionBy("_slice").orderBy("_row")
    sums = [F.sum(value) for value in values.values()]
    offsets = _partition_offsets(partitioned, *sums)
    running_sums = (
        offset + local_sum.over(partition_window)
        for offset, local_sum in zip(offsets, sums)
    )
    return partitioned.withColumns(dict(zip(values, running_sums))).drop(
        "_slice", "_row"
    )


def with_previous(
    df: DataFrame, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the previous row's `value`, like `lag`. It is null for the first row."""
    ranked = with_rank(df, order_by, "_place")
    shifted = ranked.select(
        (F.col("_place") + 1).alias("_place"), value.alias(output_col)
    )
    return ranked.join(shifted, "_place", "left").drop("_place")


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    # Project sort expressions to columns so they are evaluated once per row, not per comparison.
    sort_exprs = {
        f"_key_{i}": key for i, key in enumerate(order_by) if not isinstance(key, str)
    }
    sort_cols = [
        key if isinstance(key, str) else f"_key_{i}" for i, key in enumerate(order_by)
    ]
    position_cols = (
        F.spark_partition_id().alias("_slice"),
        row_index_in_partition().alias("_row"),
    )
    # A sort reads its input twice, once to sample the range bounds, hence the first checkpoint.
    # The second ensures that all downstream consumers see the same partition bounds.
    sorted_df = checkpoint(df).withColumns(sort_exprs).orderBy(*sort_cols)
    return checkpoint(sorted_df.select(*df.columns, *position_cols))


def _partition_offsets(partitioned: DataFrame, *aggregates: Column) -> Iterator[Column]:
    """Yield each aggregate summed over preceding partitions. Collects one row per partition."""
    totals = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_slice").agg(*aggregates).collect()
    }
    for agg_index in range(len(aggregates)):
        ordered_totals = (
            totals[i][agg_index] if i in totals else 0
            for i in range(max(totals, default=0))
        )
        yield F.get(
            array_literal(accumulate(ordered_totals, initial=0), "bigint"),
            F.col("_slice"),
        )
