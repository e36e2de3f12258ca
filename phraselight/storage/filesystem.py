"""Minimal file system utilities for any file system that Spark can access."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the percent-encoded URI, including scheme and authority."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def absolute(self) -> str:
        """Return the absolute path without scheme and authority."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically write a new, small text file."""
        temp_path = self._path.suffix(f".{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not write {self._path}")


class TemporaryFolder(SharedPath):
    """A directory created by this run and deleted on JVM exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.path = path
        self._fs.deleteOnExit(self._path)

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named directory under `parent`."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        SharedPath(spark, path).make_folder()
        return cls(spark, path)

    @classmethod
    def checkpoint(cls, df: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
        """Checkpoint the DataFrame and return it with its checkpoint directory."""
        checkpointed_df = df.checkpoint()
        path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df, cls(df.sparkSession, path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
