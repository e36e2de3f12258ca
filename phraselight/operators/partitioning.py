"""Partitioning across tasks and runs. Text processing costs far more per byte than a scan does."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_TASK_BYTES = 64 << 10
_SCAN_SPLIT_BYTES = 4 << 20

TASK_TEXT_SETTING = "spark.phraselight.textBytesPerTask"
_DEFAULT_TASK_TEXT_BYTES = 4 << 20
# A conservative bound on the compression ratio: text is typically only a few times its file size.
_TEXT_PER_FILE_BYTE = 32

SAMPLE_WEIGHT = "_sample_weight"


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one task per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def text_task_count(texts: DataFrame) -> int:
    """Return the number of tasks needed to count words in memory, at least `task_count`.

    Counting needs up to 100 times the size of `text` in memory. With a fixed number of tasks, every
    aggregation and window over a large corpus would spill all its rows.
    """
    spark = texts.sparkSession
    min_tasks = task_count(spark)
    bytes_per_task = int(
        spark.conf.get(TASK_TEXT_SETTING, str(_DEFAULT_TASK_TEXT_BYTES))
    )
    if _estimated_bytes(texts) * _TEXT_PER_FILE_BYTE <= min_tasks * bytes_per_task:
        return min_tasks
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(min_tasks, ceil(text_bytes / bytes_per_task))


def repartition_by_document(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition by the document key columns, into `task_count` partitions by default.

    Downstream aggregations and windows whose keys include these columns need no further shuffle, so
    only the compact raw text is shuffled, not its exploded words. Repeating the same call is free.
    """
    return df.repartition(n_partitions or task_count(df.sparkSession), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input too small to be scanned by every core. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df)
    n_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < cores * _SCAN_SPLIT_BYTES
        else df
    )


def packed(files: DataFrame) -> DataFrame:
    """Coalesce a file scan by actual data size. Spark packs at most 32 small files per partition."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(max(cores, _estimated_bytes(files) // _SCAN_SPLIT_BYTES))


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def weighted_sample(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Draw a small sample in one pass. `SAMPLE_WEIGHT` is the number of rows each one represents.

    Each task keeps its first `rows_per_task` rows and samples later rows with decreasing
    probability, so the sample stays small even though the row count is not known in advance.
    """
    weight = F.floor(row_index_in_partition() / rows_per_task) + 1
    return df.withColumn(SAMPLE_WEIGHT, weight).filter(
        F.rand(0) * F.col(SAMPLE_WEIGHT) < 1
    )


def quantile_cuts(df: DataFrame, value: Column, n_ranges: int) -> list[int]:
    """Return ascending integer bounds that split `df` into at most `n_ranges` of similar size."""
    if n_ranges < 2:
        return []
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    return sorted(set(df.agg(F.percentile_approx(value, quantiles)).first()[0] or []))


def range_conditions(value: Column, bounds: Sequence[int]) -> list[Column]:
    """Return one predicate per range defined by `bounds`. Every value satisfies exactly one."""
    lower_conditions = [F.lit(True), *(value > bound for bound in bounds)]
    upper_conditions = [*(value <= bound for bound in bounds), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_conditions, upper_conditions)]


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on the file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
