"""Resumable corpus scoring with checkpointed progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.functions.stop_list import StopList
from phraselight.jobs.backgrounds import Background
from phraselight.operators.counts import link_counts
from phraselight.operators.document_scores import score_documents
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import word_arrays
from phraselight.operators.partitioning import quantile_cuts, range_conditions, spread
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions
from phraselight.storage.scratch import scratch_scope
from phraselight.storage.tables import BatchTable

_PLAN_SCHEMA = "cuts array<bigint>, stop_list string, options string"


class ResumableScoring:
    """Scores documents one id range at a time, committing each range as it completes.

    The first run persists the ranges, stop list, options and background counts under `path`.
    A restart uses the stored values regardless of its arguments and resumes from the first
    uncommitted range. The range filters are pushed down to the scan, so a table clustered by id is
    read only once in total.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._plan = BatchTable(spark, f"{path}/plan")
        self._background = BatchTable(spark, f"{path}/background")
        self._scores = BatchTable(spark, f"{path}/scores", compact_after=None)

    def run(
        self,
        documents: DataFrame,
        background: Background,
        stop_list: StopList,
        parts: int = 16,
        stop_after: int | None = None,
        options: ScoringOptions = DEFAULT_OPTIONS,
    ) -> bool:
        """Score up to `stop_after` pending ranges and return whether all ranges are complete."""
        if not self._plan.exists():
            boundaries = quantile_cuts(documents, F.col("id"), parts)
            plan = (boundaries, stop_list.to_json(), options.to_json())
            self._plan.replace(local_table(self._spark, [plan], _PLAN_SCHEMA))
        plan = self._plan.read().first()
        ranges = range_conditions(F.col("id"), plan.cuts)
        pending_parts = range(self._scores.version() + 1, len(ranges))[:stop_after]
        if pending_parts:
            model = self._model(background, StopList.from_json(plan.stop_list))
            for part in pending_parts:
                with scratch_scope(self._spark):
                    texts = documents.filter(ranges[part]).select("id", "text")
                    scores = score_documents(
                        texts, model, ScoringOptions.from_json(plan.options)
                    )
                    self._scores.append(
                        scores.select("id", "n_phrases", "score"), version=part
                    )
        return self._scores.version() + 1 == len(ranges)

    def scores(self) -> DataFrame:
        """Return `id`, `n_phrases` and `score` for the documents scored so far."""
        return self._scores.read()

    def _model(self, background: Background, stop_list: StopList) -> LanguageModel:
        if not self._background.exists():
            segments = spread(background.segments(self._spark, stop_list))
            self._background.replace(link_counts(word_arrays(segments, stop_list)))
        return LanguageModel.from_links(
            self._background.read(), [], stop_list, is_stored=True
        )
