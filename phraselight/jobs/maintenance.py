"""Incremental updates of the document table, bigram counts and scores from the crawler feed.

The feed is merged into a `DocumentStore`. Derived tables track the last store version they
processed and refresh from the documents changed since then. Every step is therefore idempotent and
can resume after a crash, and the text of unchanged documents is never reprocessed. A derived table
raises an error if its stop list, background or options differ from those it was created with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.operators.counts import pair_counts
from phraselight.operators.document_scores import score_documents
from phraselight.operators.joins import filter_by_keys
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import PAIR, pair_rows
from phraselight.operators.partitioning import spread
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions
from phraselight.sources.feed import fetch_order, latest_fetches, rejection_reason
from phraselight.storage.scratch import materialize, scratch_scope
from phraselight.storage.settings import save_or_validate_settings
from phraselight.storage.tables import CountTable, KeyedTable


def filter_newer_fetches(feed: DataFrame, target: KeyedTable) -> DataFrame:
    """Return each document's latest fetch, unless `target` already has it or a later one."""
    latest = latest_fetches(feed)
    if not target.exists():
        return latest
    existing = target.get(feed).filter(F.col("fetch_id").isNotNull())
    existing = existing.select(
        F.col("id").alias("known_id"), fetch_order().alias("known_order")
    )
    is_outdated = (F.col("id") == F.col("known_id")) & (
        fetch_order() <= F.col("known_order")
    )
    return latest.join(existing, is_outdated, "anti")


class DocumentStore:
    """Versioned store of the current state of every crawled document.

    Deleted documents keep a tombstone row so that a late-arriving older fetch cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._states = KeyedTable(spark, f"{path}/documents", ["id"])
        self._rejected = KeyedTable(spark, f"{path}/rejected", ["fetch_id"])

    def version(self) -> int:
        return self._states.version()

    def initialize(self, documents: DataFrame) -> None:
        """Load the initial `id`, `text` and `keyword` rows. No-op if already initialized."""
        fetch_defaults = {
            "fetch_id": F.lit(None).cast("bigint"),
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
            "gone": F.lit(False),
        }
        initial_states = documents.select("id", "text", "keyword").withColumns(
            fetch_defaults
        )
        self._states.replace(initial_states, version=0)

    def merge(self, feed: DataFrame) -> None:
        """Apply the feed's inserts, updates and deletes, and quarantine invalid rows."""
        rejected = (
            feed.withColumn("reason", rejection_reason())
            .dropna(subset="reason")
            .distinct()
        )
        if self._rejected.exists():
            rejected = rejected.join(self._rejected.read(), "fetch_id", "anti")
        newer_fetches = filter_newer_fetches(feed, self._states)
        states = newer_fetches.select(
            "id", "text", "keyword", "fetch_id", "fetched_at", "gone"
        )
        with scratch_scope(self._spark):
            for table, df in ((self._rejected, rejected), (self._states, states)):
                updates = materialize(df)
                if not table.exists() or not updates.isEmpty():
                    table.upsert(updates)

    def documents(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted documents as of `version`, which defaults to the latest.

        The columns are `id`, `text`, `keyword` and the source `fetch_id`.
        """
        active = self._states.read(version).filter(~F.col("gone"))
        return active.select("id", "text", "keyword", "fetch_id")

    def rejected(self) -> DataFrame:
        """Return the quarantined feed rows with their rejection `reason`."""
        return self._rejected.read()

    def changes(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and new (`id`, `text`) rows of documents changed between two versions."""
        changed = self._states.upserted(from_version, to_version)
        old = filter_by_keys(self.documents(from_version), changed.select("id"))
        return old.select("id", "text"), changed.filter(~F.col("gone")).select(
            "id", "text"
        )


class CorpusPairCounts:
    """Incrementally maintained count `n` of every bigram (`w1`, `w2`) in a `DocumentStore`."""

    def __init__(self, spark: SparkSession, path: str, stop_list: StopList):
        save_or_validate_settings(spark, path, {"stop_list": stop_list.to_json()})
        self.table = CountTable(spark, path, PAIR)
        self._stop_list = stop_list

    def refresh(self, store: DocumentStore) -> None:
        """Compute full counts on the first run; afterwards append deltas for changed documents."""
        table_version = self.table.version()
        store_version = store.version()
        if table_version < 0:
            texts = spread(store.documents(store_version).select("text"))
            self.table.replace(pair_counts(texts, self._stop_list), store_version)
        elif table_version < store_version:
            old, new = store.changes(table_version, store_version)
            signed = old.select("text", F.lit(-1).alias("sign")).union(
                new.select("text", F.lit(1))
            )
            deltas = (
                pair_rows(signed, self._stop_list)
                .groupBy(*PAIR)
                .agg(F.sum("sign").alias("n"))
            )
            self.table.append(deltas.filter(F.col("n") != 0), store_version)


class CorpusScores:
    """`n_phrases` and `score` of every document in a `DocumentStore` against a fixed background."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        background: LanguageModel,
        options: ScoringOptions = DEFAULT_OPTIONS,
    ):
        save_or_validate_settings(spark, path, background.settings(options))
        self.table = KeyedTable(spark, path, ["id"])
        self._background = background
        self._options = options

    def refresh(self, store: DocumentStore) -> None:
        """Score all documents on the first run; afterwards rescore or delete the changed ones."""
        table_version = self.table.version()
        store_version = store.version()
        with scratch_scope(self.table.spark):
            if table_version < 0:
                self.table.replace(
                    self._score(store.documents(store_version)), store_version
                )
            elif table_version < store_version:
                old, new = store.changes(table_version, store_version)
                self.table.upsert(
                    self._score(new), store_version, deleted=old.join(new, "id", "anti")
                )

    def _score(self, documents: DataFrame) -> DataFrame:
        scores = score_documents(
            documents.select("id", "text"), self._background, self._options
        )
        return scores.select("id", "n_phrases", "score")
