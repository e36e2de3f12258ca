"""Intermediate results in the shared folder named by `spark.checkpoint.dir`.

A result that several steps read is written there once. It then survives the loss of any executor,
and the steps after it start from a short plan.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from phraselight.storage.filesystem import TemporaryFolder

_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
# The innermost scope's directory, followed by its checkpoint directories.
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="phraselight-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession) -> str:
    """Return the application-scoped scratch directory, creating it on first use."""
    context = spark.sparkContext
    if context not in _run_folders:
        parent = shared_folder(spark)
        _run_folders[context] = TemporaryFolder.create(
            spark, parent, "phraselight"
        ).path
    return _run_folders[context]


def scratch_folder(spark: SparkSession) -> str:
    """Return the innermost `scratch_scope` directory, falling back to `run_folder`."""
    folders = _scope.get()
    return folders[0].path if folders else run_folder(spark)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{scratch_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames backed by it must not be used later."""
    folders = [TemporaryFolder.create(spark, scratch_folder(spark), "scope")]
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly write the DataFrame to a scratch Parquet table and read it back."""
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark)}/table-{uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        # Most terms are rare, so dictionary encoding saves too little space to justify the time.
        df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_aggregate(
    df: DataFrame, aggregates: Sequence[Column], folder: str | None = None
) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *aggregates), folder)
    return materialized_df, Row(**observation.get)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike `materialize`, this preserves partitioning and row order."""
    shared_folder(df.sparkSession)
    checkpointed_df, folder = TemporaryFolder.checkpoint(df)
    if folders := _scope.get():
        folders.append(folder)
    return checkpointed_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    original_value = spark.conf.get(_RELEASE_SHUFFLES_SETTING)
    spark.conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES_SETTING, original_value)
