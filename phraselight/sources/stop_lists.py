"""Readers for stop word lists."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList, StopMatch
from phraselight.functions.text import split_at_whitespace

MAX_STOP_WORDS = 100_000


def parse_stop_words(lines: DataFrame) -> DataFrame:
    """Split a single-column DataFrame of lines into distinct `word` rows, without normalization."""
    return _explode_entries(lines).distinct()


def stop_list_from_lines(
    lines: DataFrame, match: StopMatch = StopMatch.SUBSTRING
) -> StopList:
    """Collect a single-column DataFrame of lines into a stop list.

    The size is capped because stop lists are embedded in query plans.
    """
    entries = _explode_entries(lines).limit(MAX_STOP_WORDS + 1).collect()
    if len(entries) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list can have at most {MAX_STOP_WORDS} entries.")
    return StopList.of((entry.word for entry in entries), match)


def read_stop_list(
    spark: SparkSession, path: str, match: StopMatch = StopMatch.SUBSTRING
) -> StopList:
    """Read a UTF-8 text file with any number of stop words on each line."""
    return stop_list_from_lines(spark.read.text(path), match)


def bundled_stop_list(
    language: str, match: StopMatch = StopMatch.SUBSTRING
) -> StopList:
    """Load Spark's default stop words for a language, e.g. 'german'. Requires an active session."""
    return StopList.of(StopWordsRemover.loadDefaultStopWords(language), match)


def _explode_entries(lines: DataFrame) -> DataFrame:
    return lines.toDF("line").select(
        F.explode(split_at_whitespace("line")).alias("word")
    )
