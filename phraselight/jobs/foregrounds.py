"""Foreground corpus sources, which provide the text to score."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.measures import ranking_order
from phraselight.functions.text import phrase, tokens
from phraselight.operators.document_scores import score_documents
from phraselight.operators.gluing import build_concatenated_passages
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import is_phrase, line_rows, sliding_windows
from phraselight.operators.ordering import with_rank
from phraselight.operators.phrase_scores import score_concatenated_text
from phraselight.options import ScoringOptions
from phraselight.sources.text_files import TextFolder
from phraselight.storage.scratch import materialize

SINGLE_ID = 0
"""Placeholder id for a foreground that does not come from a table."""


class Foreground(Protocol):
    def segments(self, spark: SparkSession) -> DataFrame:
        """Return the foreground as `text` rows. Phrases never span rows."""

    def score(
        self, spark: SparkSession, background: LanguageModel, options: ScoringOptions
    ) -> DataFrame:
        """Score the foreground, returning an identifier column, `n_phrases` and `score`."""


@dataclass(frozen=True)
class TableForeground:
    """Foreground that scores each row separately. Results include a `rank`, ordered best first."""

    documents: DataFrame
    id_column: str = "id"
    text_column: str = "text"

    def segments(self, spark: SparkSession) -> DataFrame:
        return self.documents.select(F.col(self.text_column).alias("text"))

    def score(
        self, spark: SparkSession, background: LanguageModel, options: ScoringOptions
    ) -> DataFrame:
        texts = self.documents.select(self.id_column, self.text_column).toDF(
            "id", "text"
        )
        scores = score_documents(texts, background, options).select(
            "id", "n_phrases", "score"
        )
        return with_rank(scores, ranking_order("score", "id")).withColumnRenamed(
            "id", self.id_column
        )


@dataclass(frozen=True)
class FolderForeground:
    """Foreground that scores all files in a folder, or a list of paths, as one document."""

    folder: TextFolder

    def segments(self, spark: SparkSession) -> DataFrame:
        return self.folder.lines(spark).select("text")

    def score(
        self, spark: SparkSession, background: LanguageModel, options: ScoringOptions
    ) -> DataFrame:
        score = _score_blocks(
            materialize(self.folder.blocks(spark)), background, options
        )
        return score.select(_single_id(), "n_phrases", "score")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the tokenized scoring input as `id`, `part` and space-separated `tokens`.

        There is one 'segment' row per line, used for counting bigrams, and one 'gap' row per
        distinct pair of adjacent tokens in the concatenated files, used for matching phrases. Both
        tokens of a gap are truncated to the length of the longest token in any line.
        """
        lines = materialize(self.segments(spark).select(tokens("text").alias("tokens")))
        max_length = (
            lines.agg(F.max(F.array_max(F.transform("tokens", F.length)))).first()[0]
            or 0
        )
        passages = build_concatenated_passages(
            materialize(self.folder.blocks(spark)), longest=max_length
        )
        tokenized = passages.select(F.split("text", " ").alias("words"))
        pairs = sliding_windows(tokenized).filter(is_phrase())
        truncated_pair = phrase(
            F.right("w1", F.lit(max_length)), F.left("w2", F.lit(max_length))
        )
        segments = lines.select(
            _single_id(), F.lit("segment"), F.array_join("tokens", " ")
        )
        gaps = pairs.select(_single_id(), F.lit("gap"), truncated_pair).distinct()
        return segments.union(gaps).toDF("id", "part", "tokens")


@dataclass(frozen=True)
class EachFolderForeground:
    """Foreground that scores each folder under a root as one document, keyed by `folder`.

    Folders with no lines produce no rows when read, so they only appear in the result if they are
    listed in the single-column DataFrame `expected`.
    """

    root: TextFolder
    expected: DataFrame | None = None

    def segments(self, spark: SparkSession) -> DataFrame:
        return self.root.lines(spark).select("text")

    def score(
        self, spark: SparkSession, background: LanguageModel, options: ScoringOptions
    ) -> DataFrame:
        blocks = materialize(self.root.blocks(spark, by_folder=True))
        folders = blocks.select("folder")
        if self.expected is not None:
            folders = folders.union(self.expected)
        scores = _score_blocks(blocks, background, options)
        return folders.distinct().join(scores, "folder", "left").fillna(0)


@dataclass(frozen=True)
class TextForeground:
    """Foreground that scores a single string."""

    text: str

    def segments(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.lit(self.text).alias("text"))

    def score(
        self, spark: SparkSession, background: LanguageModel, options: ScoringOptions
    ) -> DataFrame:
        document = self.segments(spark).select(_single_id(), "text")
        return score_documents(document, background, options).select(
            "id", "n_phrases", "score"
        )


def _score_blocks(
    blocks: DataFrame, background: LanguageModel, options: ScoringOptions
) -> DataFrame:
    """Score materialized blocks, reusing them for counting and matching to read files only once."""
    lines = line_rows(blocks.drop("place")).drop("line_no")
    model = LanguageModel.count(lines, background.stop_list)
    return score_concatenated_text(blocks, model, background, options)


def _single_id() -> Column:
    return F.lit(SINGLE_ID).cast("bigint").alias("id")
