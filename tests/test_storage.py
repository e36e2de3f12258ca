"""Tests for persisted tables, outputs and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from phraselight import LanguageModel, Output, StopList
from phraselight.storage import scratch
from phraselight.storage.filesystem import SharedPath
from phraselight.storage.tables import BatchTable, CountTable, KeyedTable
from tests.comparing import assert_same_rows


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, n bigint").coalesce(
        1
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(rows(spark, a=1), version=0)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            rows(spark, b=2).filter(F.raise_error("disk full").isNull()), version=1
        )
    assert table.version() == 0

    table.append(rows(spark, b=2), version=1)
    table.append(rows(spark, b=99), version=1)
    assert_same_rows(BatchTable(spark, str(tmp_path)).read(), [("a", 1), ("b", 2)])


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        BatchTable(spark, str(tmp_path / "missing")).read()


def test_count_table_sums_deltas_and_drops_zeros_across_compaction(spark, tmp_path):
    table = CountTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.replace(rows(spark, a=1, b=2))
    table.append(rows(spark, a=-1, c=3))
    assert table.superseded_paths() == []
    table.append(rows(spark, c=4))
    assert_same_rows(table.read(), [("b", 2), ("c", 7)])
    assert_same_rows(table.read(version=1), [("b", 2), ("c", 3)])
    assert (table.version(), len(table.superseded_paths())) == (2, 3)


def test_keyed_table_supports_upserts_deletes_and_incremental_reads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(rows(spark, a=1, b=2, c=3, d=4))
    table.upsert(rows(spark, a=10, e=5), deleted=rows(spark, b=0, c=0))
    table.upsert(rows(spark, a=None, c=30))
    expected = [("a", None), ("c", 30), ("d", 4), ("e", 5)]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.upserted(after=1, until=2), [("a", None), ("c", 30)])
    assert_same_rows(table.upserted(after=0, until=1), [("a", 10), ("e", 5)])

    table.replace(rows(spark, z=1))
    assert_same_rows(table.read(), [("z", 1)])
    with pytest.raises(ValueError, match="lacks the changes"):
        table.upserted(after=1, until=3)


def test_output_rejects_existing_path_unless_save_mode_is_set(spark, tmp_path):
    path = str(tmp_path / "scores")
    Output(path, "json").write(rows(spark, a=1))
    with pytest.raises(AnalysisException):
        Output(path, "json").write(rows(spark, b=2))
    assert_same_rows(
        Output(path, "json", "append").write(rows(spark, b=2)), [("a", 1), ("b", 2)]
    )


def test_scratch_path_is_under_shared_folder(spark):
    assert scratch.scratch_path(spark, "x").startswith(scratch.shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_own_tables_and_preserves_existing_model_tables(spark):
    model = LanguageModel.count(
        spark.createDataFrame([("a b a",)], ["text"]), StopList()
    )
    with scratch.scratch_scope(spark):
        scoped_path = str(
            Path(scratch.materialize(rows(spark, a=1)).inputFiles()[0]).parent
        )
        words = model.words.rows
        assert SharedPath(spark, scoped_path).exists()
    assert not SharedPath(spark, scoped_path).exists()
    assert_same_rows(words, [("a", 2), ("b", 1)])


def test_scratch_scope_deletes_own_checkpoints(spark):
    scratch.shared_folder(spark)
    checkpoint_dir = SharedPath(spark, spark.sparkContext.getCheckpointDir())
    before = set(checkpoint_dir.children())
    with scratch.scratch_scope(spark):
        checkpointed_df = scratch.checkpoint(rows(spark, a=1))
        assert set(checkpoint_dir.children()) - before
    assert checkpointed_df.columns and not set(checkpoint_dir.children()) - before


def test_compaction_limits_write_amplification(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_after=3)
    for i in range(24):
        table.append(
            spark.range(5000, numPartitions=1).selectExpr(f"xxhash64(id, {i}) AS n")
        )
    current_df = table.read()
    written_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert current_df.count() == current_df.distinct().count() == 24 * 5000
    assert len(current_df.inputFiles()) < 24 and written_df.count() <= 4 * 24 * 5000
    assert table.read(version=9).count() == 10 * 5000


def test_delta_compaction_keeps_tombstones_without_rewriting_large_snapshot(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "id AS n"))
    for i in range(3):
        table.upsert(rows(spark, a=i), deleted=rows(spark, **{str(i): 0}))
    assert (
        len(list(tmp_path.glob("*-snapshot-*"))) == 1
        and len(table.superseded_paths()) == 3
    )
    keys_df = spark.createDataFrame([("a",), ("0",), ("2",), ("3",)], ["key"])
    assert_same_rows(table.get(keys_df), [("a", 2), ("3", 3)])
