"""A read-only on-disk index from string keys to rows that tasks query without loading it.

Rows are stored in Arrow files, sorted by the 64-bit xxHash of their key. Tasks memory-map the
files, so all workers on a node share one copy in the page cache, and only accessed pages are read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from phraselight.llm.batches import concat_ranges
from phraselight.operators.joins import LookupTable
from phraselight.storage.filesystem import SharedPath
from phraselight.storage.scratch import run_folder

# Matches the seed of Spark's xxhash64 so that Python tasks and SQL compute the same digests.
_SEED = 42


@dataclass(frozen=True)
class IndexLayout:
    """Storage settings for an index.

    Attributes:
        shard_bytes: target size of a shard file. Each is sorted and written by a single task.
        max_bytes: maximum disk space the index may use on each executor.
        digest_bits: digest width in bits. Affects performance only, never results.
    """

    shard_bytes: int = 128 << 20
    max_bytes: int = 32 << 30
    digest_bits: int = 64


@dataclass(frozen=True)
class DigestIndex:
    """An index with one file per non-empty shard, valid for the Spark application's lifetime."""

    files: dict[int, str]
    n_shards: int
    dropped_bits: int

    def get(self, keys: Sequence[str], column: str) -> dict[str, object]:
        """Return the value of `column` for each key found in the index. Call from within a task."""
        hashes = np.fromiter(
            (xxh64_intdigest(key.encode(), _SEED) for key in keys), np.uint64
        )
        digests = hashes.view(np.int64) >> self.dropped_bits
        shards = digests % self.n_shards
        values_by_key = {}
        for shard, filename in self.files.items():
            key_indices = np.flatnonzero(shards == shard)
            if not len(key_indices):
                continue
            with pa.memory_map(SparkFiles.get(filename)) as source:
                rows = pa.ipc.open_file(source).get_batch(0)
                shard_digests = rows["digest"].to_numpy()
                starts = shard_digests.searchsorted(digests[key_indices])
                n_matches = (
                    shard_digests.searchsorted(digests[key_indices], "right") - starts
                )
                hits = rows.select(["key", column]).take(
                    concat_ranges(starts, n_matches)
                )
            # Compare the actual keys to rule out hash collisions.
            expected_keys = pa.array(
                [keys[i] for i in np.repeat(key_indices, n_matches)], hits["key"].type
            )
            hits = hits.filter(pc.equal(hits["key"], expected_keys))
            values_by_key.update(zip(hits["key"].to_pylist(), hits[column].to_pylist()))
        return values_by_key


def build_index(
    entries: LookupTable, layout: IndexLayout = IndexLayout()
) -> DigestIndex:
    """Index rows by their unique string `key` and distribute the shard files to executors."""
    if entries.size_bytes > layout.max_bytes:
        raise ValueError(
            f"An index of {entries.size_bytes} bytes exceeds its `max_bytes`."
        )
    spark = entries.rows.sparkSession
    scratch_uri = SharedPath(spark, run_folder(spark)).uri()
    n_shards = entries.size_bytes // layout.shard_bytes + 1
    dropped_bits = 64 - layout.digest_bits

    def write_shard(shard: pa.Table) -> pa.Table:
        # Use a unique filename per task attempt so that output from a failed attempt is never read.
        filename = f"digests-{uuid4().hex}.arrow"
        filesystem, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", scratch_uri))
        rows = shard.drop_columns("shard").sort_by("digest").combine_chunks()
        with filesystem.open_output_stream(f"{root}/{filename}") as stream:
            with pa.ipc.new_file(stream, rows.schema) as writer:
                writer.write_table(rows)
        return pa.table({"shard": shard["shard"][:1], "name": [filename]})

    files = dict(
        entries.rows.withColumn("digest", F.shiftright(F.xxhash64("key"), dropped_bits))
        .withColumn("shard", F.pmod("digest", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard bigint, name string")
        .collect()
    )
    for filename in files.values():
        spark.sparkContext.addFile(f"{scratch_uri}/{filename}")
    return DigestIndex(files, n_shards, dropped_bits)
