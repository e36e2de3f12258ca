"""The crawler's change feed: fetches that insert, update or delete (`gone`) a document.

Fetches can arrive late, out of order and more than once. Rows sharing a `fetch_id` are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.operators.partitioning import quantile_cuts, range_conditions
from phraselight.sources.watching import file_stream_reader

FEED_SCHEMA = (
    "fetch_id bigint, id bigint, text string, keyword string, gone boolean, "
    "fetched_at timestamp_ntz, received_at timestamp_ntz"
)


def read_feed_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream fetches from the Parquet files in the crawler's landing folder."""
    return file_stream_reader(spark, options).schema(FEED_SCHEMA).parquet(path)


def split_into_batches(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split an archived feed into roughly `num_batches` batches in arrival order for replay."""
    received_at = F.unix_micros(F.col("received_at").cast("timestamp"))
    for condition in range_conditions(
        received_at, quantile_cuts(feed, received_at, num_batches)
    ):
        yield feed.filter(condition)


def fetch_order() -> Column:
    """Return the sort key for fetches: `fetched_at`, with `fetch_id` as the tiebreaker."""
    return F.struct("fetched_at", "fetch_id")


def rejection_reason() -> Column:
    """Return the reason a fetch cannot be applied to a document, or null if it is valid."""
    return F.when(F.col("id").isNull(), "missing_id").when(
        F.col("fetched_at").isNull(), "missing_fetched_at"
    )


def usable_fetches(feed: DataFrame) -> DataFrame:
    """Drop fetches with a null `id` or `fetched_at`."""
    return feed.dropna(subset=["id", "fetched_at"])


def latest_fetches(feed: DataFrame) -> DataFrame:
    """Return the latest valid fetch for each document, using map-side partial aggregation."""
    latest = F.max_by(F.struct(*feed.drop("id").columns), fetch_order())
    return (
        usable_fetches(feed)
        .groupBy("id")
        .agg(latest.alias("fetch"))
        .select("id", "fetch.*")
    )
