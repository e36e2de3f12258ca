"""Read folders of UTF-8 text files in batch or streaming mode, and write rows out as files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from phraselight.operators.partitioning import packed
from phraselight.sources.watching import file_stream_reader
from phraselight.storage.filesystem import SharedPath

_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_BLOCK = 256
_COMMA_OUTSIDE_BRACES = r",(?![^{}]*})"

# File systems limit file name length, so longer names are split across nested folders.
_MAX_NAME_LENGTH = 200
_NAME_CONTINUATION_MARKER = "~/~"


@dataclass(frozen=True)
class TextFolder:
    """A text source: a file, a folder read recursively, or a comma-separated list of either.

    Line and file rows have the columns `file_path` (relative to the folder), `folder` (the
    directory part of `file_path`) and `text`. Empty files and hidden files (names starting with
    '.' or '_') produce no rows. A leading byte order mark (BOM) is stripped.

    Attributes:
        path: location of the files, on any file system that Spark can read. A path listed twice
            is read twice. Commas are treated literally if a file or folder with that name exists.
        unpacked: whether the folder was written by `unpack_files`, which escapes the names.
    """

    path: str
    unpacked: bool = False

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read one row per line, in no guaranteed order. Large files are split across tasks."""

        def read_lines(_: int, path: str) -> DataFrame:
            lines = spark.read.text(path, recursiveFileLookup=True)
            return packed(
                lines.select(*self._names(spark, path), F.col("value").alias("text"))
            )

        return self._union(spark, read_lines)

    def blocks(self, spark: SparkSession, by_folder: bool = False) -> DataFrame:
        """Read blocks of consecutive lines as `text`, with `place` as the sort key.

        `place` sorts by path list index, file path and position. This preserves text order without
        loading a large file into a single row. `by_folder` adds each block's `folder`.
        """

        def read_blocks(path_index: int, path: str) -> DataFrame:
            # Within a file split, the generated ids increase in the order the lines are read.
            lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
                "_metadata.file_path AS uri",
                "_metadata.file_block_start AS part",
                "monotonically_increasing_id() AS number",
                "value",
            )
            sorted_lines = F.sort_array(F.collect_list(F.struct("number", "value")))[
                "value"
            ]
            file_path, folder = self._names(spark, path, "uri")
            sort_key = F.struct(
                F.lit(path_index).alias("entry"), file_path, "part", "block"
            )
            return (
                packed(lines)
                .groupBy(
                    "uri", "part", F.expr(f"number DIV {_LINES_PER_BLOCK} AS block")
                )
                .agg(F.array_join(sorted_lines, "\n").alias("text"))
                .select(sort_key.alias("place"), "text", folder)
            )

        blocks = self._union(spark, read_blocks)
        return blocks if by_folder else blocks.drop("folder")

    def files(self, spark: SparkSession) -> DataFrame:
        """Read one row per file."""
        return self._union(spark, lambda _, path: packed(self._whole(spark.read, path)))

    def watch(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream files as they arrive, one row per file."""
        return self._union(
            spark, lambda _, path: self._whole(file_stream_reader(spark, options), path)
        )

    def _union(
        self, spark: SparkSession, read_fn: Callable[[int, str], DataFrame]
    ) -> DataFrame:
        paths = re.split(_COMMA_OUTSIDE_BRACES, self.path)
        may_be_single_path = len(paths) > 1 and not any(
            ":" in path for path in paths[1:]
        )
        if may_be_single_path and SharedPath(spark, self.path).exists():
            paths = [self.path]
        return reduce(
            lambda a, b: a.union(b), (read_fn(*entry) for entry in enumerate(paths))
        )

    def _whole(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        files = reader.text(path, wholetext=True, recursiveFileLookup=True)
        value = F.col("value")
        without_bom = F.substr(value, F.lit(2))
        text = F.when(value.startswith(_BYTE_ORDER_MARK), without_bom).otherwise(value)
        return files.select(*self._names(files.sparkSession, path), text.alias("text"))

    def _names(
        self, spark: SparkSession, path: str, uri_column: str = "_metadata.file_path"
    ) -> list[Column]:
        """Derive the `file_path` and `folder` columns from the file URI in `uri_column`."""
        decoded = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
        absolute_path = F.regexp_replace(decoded, r"^[^/]*(//[^/]*)?", "")
        root_pattern = re.escape(SharedPath(spark, path).absolute().rstrip("/"))
        relative_path = F.regexp_replace(absolute_path, f"^{root_pattern}/", "")
        if self.unpacked:
            escaped = F.replace(relative_path, F.lit(_NAME_CONTINUATION_MARKER))
            file_path, folder = (
                _unescape_name(F.substring_index(escaped, "/", n)) for n in (-1, 1)
            )
        else:
            file_path = relative_path
            folder = F.regexp_extract(relative_path, r"(?s)^(.*)/", 1)
        return [file_path.alias("file_path"), folder.alias("folder")]


def unpack_files(files: DataFrame, path: str) -> TextFolder:
    """Write each (`file_path`, `folder`, `text`) row as a separate file under `path`.

    Tasks write the files directly because Spark's writer cannot set file names. Writes are atomic
    per file, so a stream can read the folder concurrently, and task retries are idempotent. Names
    are escaped to prevent path traversal and hidden files.
    """
    destination = SharedPath(files.sparkSession, path)
    destination.make_folder()
    uri = re.sub(r"^s3[an]:", "s3:", destination.uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            target_paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for folder in set(map(dirname, target_paths)):
                filesystem.create_dir(folder)
            for target_path, content in zip(target_paths, batch["content"]):
                temp_path = f"{dirname(target_path)}/.{uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                filesystem.move(temp_path, target_path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    # The reader strips one leading BOM, so prepend another if the text already starts with one.
    text = F.col("text")
    with_bom = F.concat(F.lit(_BYTE_ORDER_MARK), text)
    content = (
        F.when(text.startswith(_BYTE_ORDER_MARK), with_bom)
        .otherwise(text)
        .cast("binary")
    )
    name = F.concat_ws("/", _escape_name("folder"), _escape_name("file_path"))
    rows = files.select(name.alias("name"), content.alias("content"))
    rows.mapInArrow(write_partition, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()
    return TextFolder(path, unpacked=True)


def _escape_name(name_column: str) -> Column:
    """Percent-encode a name. Only the '.txt' extension is kept, as Spark would decompress '.gz'."""
    encoded = F.replace(F.url_encode(name_column), F.lit("*"), F.lit("%2A"))
    encoded = F.regexp_replace(encoded, r"\.(?!txt$)", "%2E")
    visible = F.regexp_replace(encoded, r"^(?=[._]|$)", "@")
    return F.regexp_replace(
        visible, f".{{{_MAX_NAME_LENGTH}}}", f"$0{_NAME_CONTINUATION_MARKER}"
    )


def _unescape_name(name: Column) -> Column:
    return F.url_decode(F.regexp_replace(name, "^@", ""))
