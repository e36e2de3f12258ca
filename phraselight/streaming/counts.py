"""Streaming jobs that count terms in the crawl feed and report keywords and notable phrases.

Each micro-batch adds its counts to a stored table. Results are then recomputed only for the
days, weeks or phrases affected by the batch.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.measures import frequency_order
from phraselight.functions.stop_list import StopList
from phraselight.functions.text import phrase
from phraselight.operators import counts, ngrams
from phraselight.operators.joins import lookup, filter_by_keys
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import PAIR
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import spread
from phraselight.operators.phrase_scores import top_phrases
from phraselight.sources.feed import fetch_order, usable_fetches
from phraselight.storage.scratch import materialize
from phraselight.storage.tables import BatchTable, CountTable, KeyedTable
from phraselight.streaming.base import StreamJob, collect_distinct_dates

_WEEK = timedelta(days=7)


class RunningPairCounts(StreamJob):
    """Maintains each word pair's total count (`n`) and the fetches containing it (`n_fetches`)."""

    result_schema = "w1 string, w2 string, n bigint, n_fetches bigint"

    def __init__(self, spark: SparkSession, path: str, stop_list: StopList):
        super().__init__(spark, path, stop_list=stop_list.to_json())
        self.result_table = CountTable(spark, f"{path}/result", PAIR)
        self._stop_list = stop_list

    def process(self, batch_df: DataFrame, version: int) -> None:
        texts = spread(self.first_arrivals(batch_df, version).select("text"))
        frequencies = counts.document_frequencies(
            counts.phrase_arrays(texts, self._stop_list)
        )
        pair_counts = frequencies.select(
            F.substring_index("term", " ", 1).alias("w1"),
            F.substring_index("term", " ", -1).alias("w2"),
            "n",
            F.col("n_docs").alias("n_fetches"),
        )
        self.result_table.append(pair_counts, version)


class DailyKeywords(StreamJob):
    """Maintains each day's most frequent words, routing undated and late fetches to `set_aside`.

    Lateness is the delay between a fetch's `fetched_at` and `received_at`. Unlike a watermark,
    this does not depend on micro-batch boundaries.
    """

    result_schema = "fetch_day date, word string, n bigint, rank bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_list: StopList,
        size: int = counts.KEYWORD_COUNT,
        max_delay: timedelta = timedelta(hours=48),
    ):
        super().__init__(
            spark,
            path,
            stop_list=stop_list.to_json(),
            size=size,
            max_delay=str(max_delay),
        )
        self.result_table = KeyedTable(spark, f"{path}/result", ["fetch_day", "rank"])
        self.set_aside = BatchTable(spark, f"{path}/set_aside")
        self._counts = CountTable(
            spark, f"{path}/counts", ["fetch_day", "word"], by_date="fetch_day"
        )
        self._stop_list = stop_list
        self._size = size
        self._max_delay = max_delay

    def process(self, batch_df: DataFrame, version: int) -> None:
        is_late = F.col("received_at") - F.col("fetched_at") > F.lit(self._max_delay)
        reject_reason = F.when(F.isnull("fetched_at"), "undated").when(is_late, "late")
        fetches = self.first_arrivals(batch_df, version).withColumn(
            "reason", reject_reason
        )
        self.set_aside.append(fetches.filter(F.isnotnull("reason")), version)

        fetch_day = F.to_date("fetched_at").alias("fetch_day")
        texts = fetches.filter(F.isnull("reason")).select(fetch_day, "text")
        self._counts.append(counts.word_counts(spread(texts), self._stop_list), version)
        daily_counts = self._counts.read(
            dates=collect_distinct_dates(texts.select("fetch_day"))
        )
        top_words = top_rows(
            daily_counts, frequency_order("n", "word"), self._size, ["fetch_day"]
        )
        self.result_table.upsert(top_words, version)


class NewPhrases(StreamJob):
    """Flags phrases absent from a corpus once they occur in `min_docs` distinct fetched documents.

    Processing a fetch is idempotent, so the feed needs no deduplication. Each batch adds only
    previously unseen (phrase, document) combinations to the running totals per phrase.
    """

    result_schema = (
        "phrase string, n_docs bigint, first_fetch_id bigint, first_day date"
    )

    def __init__(
        self, spark: SparkSession, path: str, corpus: LanguageModel, min_docs: int = 2
    ):
        super().__init__(spark, path, **corpus.settings(), min_docs=min_docs)
        self.result_table = KeyedTable(spark, f"{path}/result", ["phrase"])
        self._totals = KeyedTable(spark, f"{path}/totals", ["phrase"])
        self._sightings = BatchTable(spark, f"{path}/sightings")
        self._corpus = corpus
        self._min_docs = min_docs

    def process(self, batch_df: DataFrame, version: int) -> None:
        earliest = F.min("earliest").alias("earliest")
        fetches = usable_fetches(batch_df).filter(~F.col("gone"))
        texts = fetches.select("id", fetch_order().alias("earliest"), "text")
        pairs = ngrams.pair_rows(spread(texts), self._corpus.stop_list)
        new_pairs = lookup(pairs, self._corpus.phrases.table, PAIR, "anti")
        phrase_docs = materialize(
            new_pairs.groupBy(phrase(*PAIR).alias("phrase"), "id").agg(earliest)
        )
        new_phrase_docs = phrase_docs.select("phrase", "id")
        base_counts = phrase_docs.select("phrase", F.lit(0).alias("n_docs"), "earliest")
        if version > 0:
            seen = filter_by_keys(
                self._sightings.read(version - 1), phrase_docs.select("id")
            )
            new_phrase_docs = materialize(
                new_phrase_docs.join(seen, new_phrase_docs.columns, "anti")
            )
            base_counts = base_counts.unionByName(
                self._totals.get(phrase_docs, version - 1)
            )
        self._sightings.append(new_phrase_docs, version)
        doc_counts = base_counts.union(
            new_phrase_docs.select("phrase", F.lit(1), F.lit(None))
        )
        totals = doc_counts.groupBy("phrase").agg(
            F.sum("n_docs").alias("n_docs"), earliest
        )
        self._totals.upsert(totals, version)

        flagged_phrases = (
            self._totals.upserted(version - 1, version)
            .filter(F.col("n_docs") >= self._min_docs)
            .select(
                "phrase",
                "n_docs",
                F.col("earliest.fetch_id").alias("first_fetch_id"),
                F.to_date("earliest.fetched_at").alias("first_day"),
            )
        )
        self.result_table.upsert(flagged_phrases, version)


class TrendingPhrases(StreamJob):
    """Maintains each week's top phrases, scored against the previous week.

    Each week is the background for the next, so a late fetch causes both to be recomputed.
    """

    result_schema = "week_start date, phrase string, score double, rank bigint"

    def __init__(
        self, spark: SparkSession, path: str, stop_list: StopList, size: int = 20
    ):
        super().__init__(spark, path, stop_list=stop_list.to_json(), size=size)
        self.result_table = KeyedTable(spark, f"{path}/result", ["week_start", "rank"])
        self._links = CountTable(
            spark, f"{path}/counts", ["week_start", *PAIR], by_date="week_start"
        )
        self._stop_list = stop_list
        self._size = size

    def process(self, batch_df: DataFrame, version: int) -> None:
        week_start = F.trunc(F.to_date("fetched_at"), "week").alias("week_start")
        texts = (
            self.first_arrivals(batch_df, version).select(week_start, "text").dropna()
        )
        word_arrays = ngrams.word_arrays(spread(texts), self._stop_list)
        self._links.append(counts.link_counts(word_arrays), version)
        self._renew(collect_distinct_dates(texts.select("week_start")), version)

    def _renew(self, updated_weeks: set[date], version: int) -> None:
        affected_weeks = updated_weeks | {week + _WEEK for week in updated_weeks}
        weeks_to_read = affected_weeks | {week - _WEEK for week in affected_weeks}
        week_col = F.col("week_start")
        links = materialize(self._links.read(dates=weeks_to_read))
        shifted_links = links.withColumn("week_start", F.date_add(week_col, _WEEK.days))
        foreground, background = (
            LanguageModel.from_links(
                df.filter(week_col.isin(affected_weeks)),
                ["week_start"],
                self._stop_list,
                is_stored=True,
            )
            for df in (links, shifted_links)
        )
        ranking = top_phrases(foreground, background, self._size)
        self.result_table.upsert(
            ranking.select("week_start", "phrase", "score", "rank"), version
        )
