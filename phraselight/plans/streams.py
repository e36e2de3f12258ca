"""Backfills that run the streaming jobs over archived input and return their final results.

The archive is replayed in a few batches. The stream starts after each batch lands and stops once it
has caught up, as it would under a scheduler, so each subsequent run restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.operators.partitioning import quantile_cuts, range_conditions
from phraselight.plans.inputs import INBOX_FOLDER, Inputs
from phraselight.sources.feed import split_into_batches, read_feed_stream
from phraselight.sources.text_files import unpack_files
from phraselight.storage.scratch import scratch_path
from phraselight.streaming.base import StreamJob
from phraselight.streaming.counts import (
    DailyKeywords,
    NewPhrases,
    RunningPairCounts,
    TrendingPhrases,
)
from phraselight.streaming.scores import FetchScores, FileScores, LiveRanking

_DELIVERIES = 2


def stream_score_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming fetch against the general folder."""
    inputs = Inputs(spark, data_dir)
    job = FetchScores(spark, inputs.new_path("stream"), inputs.general_model())
    return _replay_feed(inputs, job)


def stream_live_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 100 documents as the crawler inserts, updates and deletes documents."""
    inputs = Inputs(spark, data_dir)
    background = inputs.model_of(inputs.baseline())
    return _replay_feed(
        inputs, LiveRanking(spark, inputs.new_path("stream"), background)
    )


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder and score each new file against a crawled document."""
    inputs = Inputs(spark, data_dir)
    background = inputs.model_of(inputs.background_document())
    job = FileScores(spark, inputs.new_path("stream"), background)
    files = inputs.files(INBOX_FOLDER)
    inbox_path = scratch_path(spark, "inbox")
    split_key = F.hash("file_path")
    for condition in range_conditions(
        split_key, quantile_cuts(files, split_key, _DELIVERIES)
    ):
        job.catch_up(unpack_files(files.filter(condition), inbox_path).watch(spark))
    return job.result()


def stream_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running bigram counts across all fetches."""
    inputs = Inputs(spark, data_dir)
    job = RunningPairCounts(spark, inputs.new_path("stream"), inputs.stop_list)
    return _replay_feed(inputs, job)


def stream_daily_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 words per day, excluding fetches that arrive over two days late."""
    inputs = Inputs(spark, data_dir)
    return _replay_feed(
        inputs, DailyKeywords(spark, inputs.new_path("stream"), inputs.stop_list)
    )


def stream_new_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag phrases absent from the stored corpus once they appear in two fetched documents."""
    inputs = Inputs(spark, data_dir)
    job = NewPhrases(spark, inputs.new_path("stream"), inputs.model(inputs.texts()))
    return _replay_feed(inputs, job)


def stream_trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 trending phrases per week."""
    inputs = Inputs(spark, data_dir)
    return _replay_feed(
        inputs, TrendingPhrases(spark, inputs.new_path("stream"), inputs.stop_list)
    )


def _replay_feed(inputs: Inputs, job: StreamJob) -> DataFrame:
    landing_path = scratch_path(inputs.spark, "feed")
    for batch in split_into_batches(inputs.table("crawl_feed"), _DELIVERIES):
        batch.write.mode("append").parquet(landing_path)
        job.catch_up(read_feed_stream(inputs.spark, landing_path))
    return job.result()
