"""Joins against tables of data-dependent size, on keys that may be heavily skewed.

A table is broadcast only after its size has been measured. Above the broadcast limit, both sides
are shuffled and hot keys are salted to balance the load across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from phraselight.operators.partitioning import (
    SAMPLE_WEIGHT,
    task_count,
    weighted_sample,
)
from phraselight.storage.scratch import materialize, materialize_and_aggregate

BROADCAST_LIMIT_SETTING = "spark.phraselight.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 << 20

HASH_ROW_BYTES = 40
"""Size in bytes of a broadcast table row holding a single 64-bit hash."""

_ROW_OVERHEAD_BYTES = 48
_SIZE_RATIO_THRESHOLD = 10

# The hot-key threshold and the salt bucket size, as fractions of the average rows per task.
# Buckets are assigned to tasks at random, so they balance only if much smaller than a task.
_HOT_SHARE, _SLICE_SHARE = 1 / 4, 1 / 40
_SAMPLED_ROWS_PER_TASK = 1000


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this in-memory size is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def row_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in a hash table, in bytes."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    variable_bytes_sql = (
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    )
    return " + ".join([f"{fixed_bytes}L", *variable_bytes_sql])


@dataclass(frozen=True)
class LookupTable:
    """Rows to join against, with a measured upper bound on their size in memory."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, folder: str | None = None) -> LookupTable:
        """Materialize the DataFrame and measure its size."""
        materialized, (size,) = materialize_and_aggregate(df, [cls._size(df)], folder)
        return cls(materialized, size)

    @classmethod
    def measure(cls, materialized: DataFrame) -> LookupTable:
        """Measure a DataFrame that is read directly from a stored table."""
        return cls(materialized, materialized.agg(cls._size(materialized)).first()[0])

    @staticmethod
    def _size(df: DataFrame) -> Column:
        return F.expr(f"coalesce(sum({row_bytes_sql(df)}), 0) AS size_bytes")

    def renamed(self, *columns: str) -> LookupTable:
        return LookupTable(self.rows.toDF(*columns), self.size_bytes)

    def commonest(self, count_column: str) -> DataFrame:
        """Broadcast the rows with the highest positive counts, up to half the broadcast limit."""
        count_bucket = F.floor(4 * F.log2(count_column))
        bucket_sizes = (
            self.rows.groupBy(count_bucket).agg(self._size(self.rows)).collect()
        )
        total_bytes = 0
        for bucket, size in sorted(bucket_sizes, reverse=True):
            total_bytes += size
            if not fits_broadcast(self.rows.sparkSession, 2 * total_bytes):
                return F.broadcast(self.rows.filter(count_bucket > bucket))
        return F.broadcast(self.rows)

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.size_bytes)

    @property
    def hinted(self) -> DataFrame:
        """The rows with a broadcast hint if they fit, for plain joins on unskewed keys."""
        return F.broadcast(self.rows) if self.is_small else self.rows


class JoinProbe:
    """The probe side of a join on `join_keys`. Reuse it to join the same rows with several tables.

    If a table is too large to broadcast, each hot key's rows are spread over several tasks, salted
    by a hash of their other columns. The salt is deterministic across task retries, so the rows
    need not be materialized. Hot keys are detected in a `weighted_sample`, which affects only the
    partitioning. If the rows are expensive to compute, apply the same transformations to a sample
    of their source and pass the result as `sample`.
    """

    def __init__(
        self, df: DataFrame, join_keys: Sequence[str], sample: DataFrame | None = None
    ):
        self._rows = df
        self._on = list(join_keys)
        self._sample = sample

    def join(self, table: LookupTable, how: str = "left") -> DataFrame:
        """Join with the table. `how` is 'left', 'inner', 'semi' or 'anti'."""
        if table.is_small:
            return self._rows.join(F.broadcast(table.rows), self._on, how)

        # Cast the keys to common types, since equal values of different types can hash differently.
        key_schema = (
            self._rows.select(self._on).union(table.rows.select(self._on)).schema
        )
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in key_schema)
        )
        hot_keys = F.broadcast(self._hot_keys(key_hash))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            df = df.join(hot_keys, key_hash == F.col("_key"), "left")
            return df.withColumn("_salt", salt).drop("_key", "_slices", "_row")

        n_salts = F.coalesce("_slices", F.lit(1))
        salted_probe = add_salt(self._numbered, F.pmod(F.xxhash64("_row"), n_salts))
        all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
        replicated_table = add_salt(self._needed(table, key_hash), all_salts)
        return salted_probe.join(
            replicated_table.hint("merge"), [*self._on, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self, key_hash: Column) -> DataFrame:
        """Return each hot `_key` with its number of salt buckets in `_slices`.

        There are at most four hot keys per task, regardless of the data.
        """
        weights, total = self._key_weights
        task_share = F.col("_weight") * task_count(weights.sparkSession) / max(total, 1)
        n_salts = F.max(F.ceil(task_share / _SLICE_SHARE)).alias("_slices")
        return (
            weights.filter(task_share >= _HOT_SHARE)
            .groupBy(key_hash.alias("_key"))
            .agg(n_salts)
        )

    def _needed(self, table: LookupTable, key_hash: Column) -> DataFrame:
        """Prefilter the table with a semi join if the probe side is small, to reduce the shuffle."""
        estimated_bytes = int(self._key_weights[1]) * HASH_ROW_BYTES
        if estimated_bytes * _SIZE_RATIO_THRESHOLD < table.size_bytes:
            if fits_broadcast(table.rows.sparkSession, estimated_bytes):
                probe_keys = LookupTable.of(
                    self._rows.select(key_hash.alias("_key")).distinct()
                )
                if probe_keys.is_small:
                    return table.rows.join(
                        probe_keys.hinted, key_hash == F.col("_key"), "semi"
                    )
        return table.rows

    @cached_property
    def _key_weights(self) -> tuple[DataFrame, float]:
        """The estimated row count per sampled key, and the estimated total row count."""
        sample = self._sample or sample_lookup_rows(self._numbered.select(self._on))
        weights = sample.groupBy(self._on).agg(F.sum(SAMPLE_WEIGHT).alias("_weight"))
        materialized, (total,) = materialize_and_aggregate(
            weights, [F.sum("_weight").alias("total")]
        )
        return materialized, total or 0

    @cached_property
    def _numbered(self) -> DataFrame:
        """The rows with a `_row` value that is stable across task retries.

        This is a hash of the deterministic non-key columns, or a materialized ID if there are none.
        """
        non_key_fields = (
            field for field in self._rows.schema if field.name not in self._on
        )
        if hash_columns := [
            field.name
            for field in non_key_fields
            if _is_deterministic_type(field.dataType)
        ]:
            return self._rows.withColumn("_row", F.xxhash64(*hash_columns))
        return materialize(
            self._rows.withColumn("_row", F.monotonically_increasing_id())
        )


def sample_lookup_rows(df: DataFrame) -> DataFrame:
    """Return a `sample` to share across chained lookups, so none recomputes the earlier ones."""
    return weighted_sample(df, _SAMPLED_ROWS_PER_TASK)


def _is_deterministic_type(data_type: DataType) -> bool:
    """Return whether the type is stable across task retries. Float sums and lists may not be."""
    if isinstance(data_type, StructType):
        return all(_is_deterministic_type(field.dataType) for field in data_type)
    return isinstance(
        data_type, (IntegralType, DecimalType, StringType, BinaryType, DateType)
    )


def lookup(
    df: DataFrame,
    table: LookupTable,
    join_keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join the DataFrame with the lookup table; see `JoinProbe`."""
    return JoinProbe(df, join_keys, sample).join(table, how)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose unique key is in `keys`, without shuffling `df` if `keys` is small.

    Without a broadcast hint, Spark starts shuffling `df` before it knows the size of `keys`.
    """
    return df.join(LookupTable.of(keys.distinct()).hinted, keys.columns, "semi")


def with_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of `aggregates`, which is grouped by `keys`, to each row of its group.

    With no keys, `aggregates` is a single row whose values are added as literals.
    """
    if keys:
        return lookup(df, LookupTable.of(aggregates), keys)
    row = aggregates.first()
    return df.withColumns(
        {f.name: F.lit(row[f.name]).cast(f.dataType) for f in aggregates.schema}
    )
