"""Synthetic fetch records for crawler feed tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from phraselight.sources.feed import FEED_SCHEMA

MONDAY = datetime(2024, 3, 4, 12)


def fetch(
    fetch_id: int,
    doc_id: int | None,
    text: str | None,
    day: int | None = 0,
    gone: bool = False,
    delay: timedelta = timedelta(minutes=1),
) -> tuple:
    """Build a feed row fetched `day` days after MONDAY. The fetch time is null if `day` is None."""
    fetched_at = None if day is None else MONDAY + timedelta(days=day)
    return (
        fetch_id,
        doc_id,
        text,
        "term",
        gone,
        fetched_at,
        (fetched_at or MONDAY) + delay,
    )


def feed(spark: SparkSession, *fetches: tuple) -> DataFrame:
    return spark.createDataFrame(list(fetches), FEED_SCHEMA).coalesce(1)
