"""Versioned Parquet tables that are updated in batches.

Each batch is written to its own directory and becomes visible only once its commit marker exists.
Partial writes are never read and replayed batches are ignored, which gives restarted jobs and
streams exactly-once semantics. Write cost scales with the batch size, not the table size.

A table supports one writer at a time. Files are never deleted; see `BatchTable.superseded_paths`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phraselight.operators.joins import LookupTable
from phraselight.storage.filesystem import SharedPath

_COMMIT_MARKER = "_COMMITTED"
_BATCH_NAME_PATTERN = re.compile(r"(\d+)-(delta|snapshot|since(\d+))-[0-9a-f]+")
_COMPACTION_THRESHOLD = 8


class _Batch(NamedTuple):
    """A batch covering versions `first` through `version`. For a snapshot, `first` is -1."""

    version: int
    first: int
    path: str

    @property
    def is_snapshot(self) -> bool:
        return self.first < 0


class BatchTable:
    """A table consisting of its latest snapshot plus all deltas appended since.

    When there are more than `compact_after` recent batches of similar size, they are compacted into
    one. Reads therefore open few batches, and a row is rewritten a logarithmic number of times.
    If `by_date` is set, batches are partitioned by that column, which must hold non-null dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int | None = _COMPACTION_THRESHOLD,
        by_date: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._compact_after = compact_after
        self._by_date = by_date

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(
            (batch.version for batch in self._newest_first() if self._committed(batch)),
            -1,
        )

    def exists(self) -> bool:
        return self.version() >= 0

    def read(
        self, version: int | None = None, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). Pass `dates` to prune partitions."""
        return self._content(self._required(version), dates)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows as `version` (default: next). Skip the write if that version was reached."""
        self._commit_once(df, "delta", version)
        if (
            self._compact_after
            and len(active_batches := self._live()) > self._compact_after
        ):
            if (
                len(recent_batches := self._similar_in_size(active_batches))
                > self._compact_after
            ):
                self._rewrite(recent_batches)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with a new snapshot. `version` works as in `append`."""
        self._commit_once(df, "snapshot", version)

    def compact(self) -> None:
        """Compact the table into a single snapshot without changing its version."""
        self._commit(self.read(), "snapshot", self.version())

    def superseded_paths(self) -> list[str]:
        """Return directories the current version does not need, for cleanup by a retention job."""
        active_batches = self._live()
        return [
            batch.path
            for batch in self._newest_first()
            if active_batches
            and batch not in active_batches
            and batch.version <= active_batches[0].version
        ]

    def _combine(self, snapshot: DataFrame | None, deltas: DataFrame) -> DataFrame:
        """Apply the deltas to the snapshot, if any, and return the resulting rows."""
        return self._merge(deltas if snapshot is None else snapshot.unionByName(deltas))

    def _merge(self, deltas: DataFrame) -> DataFrame:
        """Merge several deltas into one equivalent delta."""
        return deltas

    def _content(
        self, batches: Sequence[_Batch], dates: Collection[date] | None = None
    ) -> DataFrame:
        snapshot, deltas = self._sides(batches, dates)
        return snapshot if deltas is None else self._combine(snapshot, deltas)

    def _similar_in_size(self, batches: Sequence[_Batch]) -> list[_Batch]:
        """Take the newest batches while each is at most twice the total size of the newer ones."""
        recent_batches, total_size = [], 0
        for batch in batches:
            size = SharedPath(self.spark, batch.path).size()
            if recent_batches and size > 2 * total_size:
                break
            recent_batches.append(batch)
            total_size += size
        return recent_batches

    def _rewrite(self, batches: Sequence[_Batch]) -> None:
        newest, oldest = batches[0], batches[-1]
        if oldest.is_snapshot:
            self._commit(self._content(batches), "snapshot", newest.version)
        else:
            self._commit(
                self._merge(self._scan(batches)), f"since{oldest.first}", newest.version
            )

    def _commit_once(self, df: DataFrame, batch_type: str, version: int | None) -> None:
        current_version = self.version()
        if version is None or version > current_version:
            self._commit(
                df, batch_type, current_version + 1 if version is None else version
            )

    def _commit(self, df: DataFrame, batch_type: str, version: int) -> None:
        path = f"{self.path}/{version:08d}-{batch_type}-{uuid4().hex}"
        if self._by_date:
            rebalanced_df = df.withColumn("date", F.col(self._by_date)).hint(
                "rebalance", "date"
            )
            rebalanced_df.write.partitionBy("date").parquet(path)
        else:
            df.write.parquet(path)
        SharedPath(self.spark, f"{path}/{_COMMIT_MARKER}").write_text(df.schema.json())

    def _newest_first(self) -> list[_Batch]:
        """List batches by descending version, breaking ties by widest version range first."""
        batches = []
        for match in filter(
            None, map(_BATCH_NAME_PATTERN.fullmatch, self._names(self.path))
        ):
            first_version = -1 if match[2] == "snapshot" else int(match[3] or match[1])
            batches.append(
                _Batch(int(match[1]), first_version, f"{self.path}/{match[0]}")
            )
        return sorted(batches, key=lambda batch: (-batch.version, batch.first))

    def _names(self, folder: str) -> list[str]:
        return SharedPath(self.spark, folder).children()

    def _committed(self, batch: _Batch) -> bool:
        return SharedPath(self.spark, f"{batch.path}/{_COMMIT_MARKER}").exists()

    def _live(self, version: int | None = None) -> list[_Batch]:
        active_batches = []
        for batch in self._newest_first():
            if (version is None or batch.version <= version) and self._committed(batch):
                active_batches.append(batch)
                version = batch.first - 1
        return active_batches

    def _required(self, version: int | None) -> list[_Batch]:
        if active_batches := self._live(version):
            return active_batches
        raise FileNotFoundError(f"No committed data in {self.path}")

    def _sides(
        self, batches: Sequence[_Batch], dates: Collection[date] | None = None
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the (snapshot, deltas) DataFrames. Either is None if it has no batches."""
        return (
            self._scan([batch for batch in batches if batch.is_snapshot], dates),
            self._scan([batch for batch in batches if not batch.is_snapshot], dates),
        )

    def _scan(
        self, batches: Sequence[_Batch], dates: Collection[date] | None = None
    ) -> DataFrame | None:
        if not batches:
            return None
        paths = [batch.path for batch in batches]
        schema_json = SharedPath(self.spark, f"{paths[0]}/{_COMMIT_MARKER}").read_text()
        schema = StructType.fromJson(json.loads(schema_json)) if schema_json else None
        if dates is not None:
            partitions = {f"date={day}" for day in dates}
            paths = [
                f"{p}/{name}"
                for p in paths
                for name in partitions.intersection(self._names(p))
            ]
        return self.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)


class CountTable(BatchTable):
    """A table that sums appended counts per key. Keys whose counts are all 0 are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = _COMPACTION_THRESHOLD,
        by_date: str | None = None,
    ):
        super().__init__(spark, path, compact_after, by_date)
        self.keys = list(keys)

    def _merge(self, deltas: DataFrame) -> DataFrame:
        count_columns = [name for name in deltas.columns if name not in self.keys]
        return (
            deltas.groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .filter(" OR ".join(f"`{name}` != 0" for name in count_columns))
        )


class KeyedTable(BatchTable):
    """A table with one row per non-null key. The latest upsert or delete takes precedence."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = _COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, compact_after)
        self.keys = list(keys)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert the rows in `df` and delete the keys in `deleted`, in a single batch."""
        version = self.version() + 1 if version is None else version
        changes = df.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        super().append(
            changes.withColumn("_version", F.lit(version).cast("bigint")), version
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        self.upsert(df, version)

    def get(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up rows by the keys in `keys_df`. For small key sets, only matches are shuffled."""
        lookup_keys = LookupTable.of(keys_df.select(self.keys).distinct()).hinted
        scans = self._sides(self._required(version))
        snapshot, deltas = (
            df and df.join(lookup_keys, self.keys, "semi") for df in scans
        )
        return snapshot if deltas is None else self._combine(snapshot, deltas)

    def upserted(self, after: int, until: int) -> DataFrame:
        """Return the rows upserted in versions (`after`, `until`], as of `until`.

        Only those deltas are read. Raises ValueError unless every version in the range is still
        stored as an individual upsert.
        """
        deltas = [
            batch
            for batch in self._newest_first()
            if after < batch.first == batch.version <= until and self._committed(batch)
        ]
        if not deltas or len(deltas) != until - after:
            raise ValueError(
                f"{self.path} lacks the changes from version {after} to {until}."
            )
        return self._combine(None, self._scan(deltas))

    def _merge(self, deltas: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*deltas.columns), "_version").alias("_row")
        return deltas.groupBy(*self.keys).agg(latest_row).select("_row.*")

    def _combine(self, snapshot: DataFrame | None, deltas: DataFrame) -> DataFrame:
        upserts = (
            self._merge(deltas).filter(~F.col("_deleted")).drop("_deleted", "_version")
        )
        if snapshot is None:
            return upserts
        changed_keys = LookupTable.measure(deltas.select(*self.keys))
        unchanged_df = snapshot.join(changed_keys.hinted, self.keys, "anti")
        return unchanged_df.select(*snapshot.columns).unionByName(upserts)
