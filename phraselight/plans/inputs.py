"""Input tables for the plans, each stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

import logging
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.functions.text import or_empty
from phraselight.jobs.backgrounds import Background, DocumentBackground, TextBackground
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import line_rows
from phraselight.sources.documents import project_documents
from phraselight.sources.feed import FEED_SCHEMA
from phraselight.sources.stop_lists import stop_list_from_lines
from phraselight.sources.text_files import TextFolder, unpack_files
from phraselight.storage.filesystem import SharedPath
from phraselight.storage.output import Output
from phraselight.storage.scratch import scratch_path, shared_folder

logger = logging.getLogger(__name__)

SCHEMAS = {
    "crawl_docs": "id bigint, text string, keyword string",
    "crawl_feed": FEED_SCHEMA,
    "text_files": "file_path string, folder string, body string",
    "score_requests": (
        "request_id bigint, fg_text string, bg_kind string, bg_id bigint, bg_folder string, "
        "bg_text string"
    ),
    "phrase_labels": "id bigint, phrase string, rater string, accepted boolean",
    "doc_ratings": "id bigint, rater string, grade int",
    "stop_lines": "line_no bigint, line string",
    "saved_texts": "text_name string, text string",
    "documents": "doc_id bigint, text string, lang string, source string",
}

GENERAL_FOLDER = "general"
INBOX_FOLDER = "inbox"
BASELINE_TEXT = "baseline"
BACKGROUND_DOCUMENT = 1

OUTPUT_DIR_SETTING = "spark.phraselight.outputDir"
"""Config key for the plan output directory, which defaults to one under `spark.checkpoint.dir`."""


class Inputs:
    """Loads the tables in a data directory and converts them to job inputs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    @cached_property
    def documents(self) -> DataFrame:
        """The crawled documents, with columns `id`, `text` and `keyword`."""
        return project_documents(self.table("crawl_docs"))

    def texts(self, *keys: str) -> DataFrame:
        """Select `keys` and `text` from the corpus. A null `keyword` becomes '' for grouping."""
        return self.documents.withColumn("keyword", or_empty("keyword")).select(
            *keys, "text"
        )

    def files(self, *folders: str) -> DataFrame:
        """Return `file_path`, `folder` and `text` of archived files in `folders` (default: all)."""
        files = self.table("text_files").withColumnRenamed("body", "text")
        return files.filter(F.col("folder").isin(*folders)) if folders else files

    def lines(self, *folders: str) -> DataFrame:
        """Return one `text` row per line of the archived files in `folders` (default: all)."""
        return line_rows(self.files(*folders)).select("text")

    def text_folder(self, *folders: str) -> TextFolder:
        """Extract the archived files in `folders` (default: all) to a scratch directory."""
        return unpack_files(self.files(*folders), scratch_path(self.spark, "files"))

    def path_list(self, root: TextFolder, *folders: str) -> TextFolder:
        """Return subfolders of a `text_folder` as a comma-separated path list.

        Folder names are used without escaping. Missing folders are created empty.
        """
        paths = [f"{root.path}/{folder}" for folder in folders]
        for path in paths:
            SharedPath(self.spark, path).make_folder()
        return TextFolder(",".join(paths), root.unpacked)

    @cached_property
    def stop_list(self) -> StopList:
        return stop_list_from_lines(self.table("stop_lines").select("line"))

    def stop_file(self) -> str:
        """Write the `stop_lines` table as text to a scratch path and return that path."""
        path = scratch_path(self.spark, "stop-list")
        self.table("stop_lines").select("line").write.text(path)
        return path

    def baseline(self) -> TextBackground:
        """Return the default text background: the saved baseline, or empty text if missing."""
        baseline_row = (
            self.table("saved_texts")
            .filter(F.col("text_name") == BASELINE_TEXT)
            .first()
        )
        return TextBackground(baseline_row.text if baseline_row else "")

    def background_document(self) -> DocumentBackground:
        """Return the crawled document used as the default background."""
        return DocumentBackground(self.documents, BACKGROUND_DOCUMENT)

    def model(self, texts: DataFrame) -> LanguageModel:
        return LanguageModel.count(texts, self.stop_list)

    def model_of(self, background: Background) -> LanguageModel:
        return self.model(background.segments(self.spark, self.stop_list))

    def general_model(self) -> LanguageModel:
        """Build a language model from the texts in the general folder."""
        return self.model(self.lines(GENERAL_FOLDER))

    def new_path(self, label: str) -> str:
        """Return a unique path for plan output that persists after the session ends."""
        default_dir = f"{shared_folder(self.spark)}/phraselight-output"
        path = f"{self.spark.conf.get(OUTPUT_DIR_SETTING, default_dir)}/{label}-{uuid4().hex}"
        logger.info("Storing %s in %s", label, path)
        return path

    def output(self, label: str) -> Output:
        return Output(self.new_path(label))
