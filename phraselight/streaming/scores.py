"""Streaming jobs that score incoming texts against a fixed background model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.measures import ranking_order
from phraselight.jobs.maintenance import filter_newer_fetches
from phraselight.operators.document_scores import score_documents
from phraselight.operators.model import LanguageModel
from phraselight.operators.ordering import top_rows
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions
from phraselight.storage.tables import BatchTable, KeyedTable
from phraselight.streaming.base import StreamJob


class _ScoringJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        background: LanguageModel,
        options: ScoringOptions = DEFAULT_OPTIONS,
        **settings: object,
    ):
        super().__init__(spark, path, **background.settings(options), **settings)
        self.result_table = BatchTable(spark, f"{path}/result")
        self._background = background
        self._options = options

    def _score(self, texts: DataFrame, as_files: bool = False) -> DataFrame:
        scores = score_documents(texts, self._background, self._options, as_files)
        return scores.drop("phraseness", "informativeness")


class FetchScores(_ScoringJob):
    """Appends the score of each fetch in the crawl feed exactly once."""

    result_schema = "fetch_id bigint, id bigint, n_phrases bigint, score double"

    def process(self, batch_df: DataFrame, version: int) -> None:
        texts = self.first_arrivals(batch_df, version).select("fetch_id", "id", "text")
        self.result_table.append(self._score(texts), version)


class FileScores(_ScoringJob):
    """Appends the score of each file in a `TextFolder.watch` stream exactly once."""

    result_schema = "file_path string, n_phrases bigint, score double"

    def process(self, batch_df: DataFrame, version: int) -> None:
        texts = batch_df.select("file_path", "text")
        self.result_table.append(self._score(texts, as_files=True), version)


class LiveRanking(_ScoringJob):
    """Maintains the top `size` documents in the crawl feed, each scored by its latest fetch.

    Scores are stored for all documents, since any of them can move up when another is updated or
    deleted. Only fetches newer than the stored one are scored, then merged into the previous
    ranking. A full re-rank is needed only when a ranked document drops out or is deleted and no
    updated document replaces it.
    """

    result_schema = "id bigint, fetch_id bigint, score double, rank bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        background: LanguageModel,
        size: int = 100,
        options: ScoringOptions = DEFAULT_OPTIONS,
    ):
        super().__init__(spark, path, background, options, size=size)
        self._documents = KeyedTable(spark, f"{path}/documents", ["id"])
        self._size = size

    def process(self, batch_df: DataFrame, version: int) -> None:
        fetches = batch_df.select("id", "fetch_id", "fetched_at", "gone", "text")
        self._documents.upsert(
            self._score(filter_newer_fetches(fetches, self._documents)), version
        )
        ranking = top_rows(
            self._contenders(version), ranking_order("score", "id"), self._size
        )
        self.result_table.replace(ranking, version)

    def _contenders(self, version: int) -> DataFrame:
        """Return a candidate set of active documents guaranteed to include the top `size`."""
        updates = self._documents.upserted(version - 1, version)
        if version == 0:
            return _filter_active_documents(updates)
        prev_ranking = self.result_table.read(version - 1)
        candidates = (
            prev_ranking.drop("rank")
            .join(updates, "id", "anti")
            .union(_filter_active_documents(updates))
        )
        # If the previous ranking was full, no unchanged document outside it outranks its last row.
        score, key = ranking_order("score", "id")
        cutoff = (
            prev_ranking.filter(F.col("rank") == self._size).select(score, key).first()
        )
        if cutoff is None:
            return candidates
        qualifying = candidates.filter(
            (score < cutoff[0]) | (score == cutoff[0]) & (key <= cutoff[1])
        )
        return (
            candidates
            if qualifying.count() >= self._size
            else _filter_active_documents(self._documents.read())
        )


def _filter_active_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(~F.col("gone")).select("id", "fetch_id", "score")
