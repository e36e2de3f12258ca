"""Background corpus sources. Phrases that are more frequent in the background score lower."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.functions.stop_list import StopList
from phraselight.operators.counts import KEYWORD_COUNT, top_keywords
from phraselight.sources.documents import filter_by_id
from phraselight.sources.text_files import TextFolder
from phraselight.storage.output import Output

logger = logging.getLogger(__name__)


class Background(Protocol):
    def segments(self, spark: SparkSession, stop_list: StopList) -> DataFrame:
        """Return the background as `text` rows. Phrases never span rows."""


@dataclass(frozen=True)
class TextBackground:
    """Background built from a single string."""

    text: str

    def segments(self, spark: SparkSession, stop_list: StopList) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.lit(self.text).alias("text"))


@dataclass(frozen=True)
class RowsBackground:
    """Background built from all rows of a DataFrame."""

    rows: DataFrame
    text_column: str = "text"

    def segments(self, spark: SparkSession, stop_list: StopList) -> DataFrame:
        return self.rows.select(F.col(self.text_column).alias("text"))


@dataclass(frozen=True)
class DocumentBackground:
    """Background built from one document in an (`id`, `text`) table. Empty if the id is unknown."""

    documents: DataFrame
    id: int

    def segments(self, spark: SparkSession, stop_list: StopList) -> DataFrame:
        return filter_by_id(self.documents, self.id).select("text")


@dataclass(frozen=True)
class FolderBackground:
    """Background built from the lines of all files in a folder."""

    folder: TextFolder

    def segments(self, spark: SparkSession, stop_list: StopList) -> DataFrame:
        return self.folder.lines(spark).select("text")


@dataclass(frozen=True)
class KeywordBackground:
    """Background built by concatenating a corpus's most frequent words in rank order.

    Each pair of adjacent keywords is a bigram with a count of one. The keywords are logged and, if
    `report` is set, written to it with the columns `word`, `n` and `rank`.
    """

    documents: DataFrame
    count: int = KEYWORD_COUNT
    report: Output | None = None

    def segments(self, spark: SparkSession, stop_list: StopList) -> DataFrame:
        keywords = top_keywords(self.documents.select("text"), stop_list, self.count)
        rows = sorted(keywords.collect(), key=lambda keyword: keyword["rank"])
        text = " ".join(keyword.word for keyword in rows)
        logger.info("Keywords: %s", text)
        if self.report:
            self.report.write(local_table(spark, rows, keywords.schema))
        return TextBackground(text).segments(spark, stop_list)
