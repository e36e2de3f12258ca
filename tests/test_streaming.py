"""Tests for streaming jobs with late data, duplicates and failures before the batch commit."""

import os
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from phraselight import LanguageModel, Match, ScoringOptions, StopList, TextFolder
from phraselight.sources.feed import read_feed_stream
from phraselight.storage.settings import SettingsMismatchError
from phraselight.streaming.counts import (
    DailyKeywords,
    NewPhrases,
    RunningPairCounts,
    TrendingPhrases,
)
from phraselight.streaming.scores import FetchScores, FileScores, LiveRanking
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.feeds import feed, fetch

STOPS = StopList.of("und")
BACKGROUND = "red fox und old dog old dog"


@pytest.fixture(scope="module")
def background(spark):
    return LanguageModel.count(spark.createDataFrame([(BACKGROUND,)], ["text"]), STOPS)


def crash_and_restart(job, stream):
    """Fail after writing the tables but before Spark commits the batch, then replay it."""
    original_process = job.process

    def process_then_fail(batch, version):
        original_process(batch, version)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "process", process_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(stream)
    job.catch_up(stream)


def run(job, batch1, batch2):
    landing = f"{job.path}/landing"
    feed(job.spark, *batch1).write.parquet(landing)
    job.catch_up(read_feed_stream(job.spark, landing))
    feed(job.spark, *batch2).write.mode("append").parquet(landing)
    crash_and_restart(job, read_feed_stream(job.spark, landing))
    assert (
        job.result().dtypes == job.spark.createDataFrame([], job.result_schema).dtypes
    )
    return job.result()


def score(text):
    return brute_force.document_score(brute_force.matches([text], [BACKGROUND], STOPS))


def test_each_fetch_is_scored_once(spark, background, tmp_path):
    batch1 = [fetch(1, 7, "red fox"), fetch(2, 7, "error page", gone=True)]
    batch2 = [fetch(1, 7, "red fox"), fetch(3, None, None, day=None)]
    result = run(FetchScores(spark, str(tmp_path), background), batch1, batch2)
    assert_same_rows(result, [(1, 7, *score("red fox")), (3, None, 0, 0.0)])


def test_live_ranking_refills_after_delete_and_ignores_stale_fetches(
    spark, background, tmp_path
):
    batch1 = [
        fetch(1, 1, "new cat", day=3),
        fetch(2, 2, "red fox", day=3),
        fetch(3, 3, "Red Fox"),
    ]
    batch1.append(fetch(4, 4, None, day=3, gone=True))
    batch2 = [
        fetch(5, 1, None, day=4, gone=True),
        fetch(6, 2, "older"),
        fetch(7, 4, "new cat"),
    ]
    result = run(LiveRanking(spark, str(tmp_path), background, size=2), batch1, batch2)
    assert_same_rows(result, [(2, 2, score("red fox")[1], 1), (3, 3, 0.0, 2)])


def test_each_new_file_is_scored_once(spark, background, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = FileScores(spark, str(tmp_path), background)
    stream = TextFolder(str(inbox)).watch(spark)
    job.catch_up(stream)
    assert job.result().isEmpty()

    contents = {"A 1.txt": "Red\n fox", "b.txt": "old dog\rnew cat"}
    (inbox / "A 1.txt").write_text(contents["A 1.txt"])
    job.catch_up(stream)
    (inbox / "b.txt").write_text(contents["b.txt"])
    crash_and_restart(job, stream)

    options = ScoringOptions(match=Match.NORMALIZED)
    matches = {
        name: brute_force.matches(
            brute_force.lines(content), [BACKGROUND], STOPS, options
        )
        for name, content in contents.items()
    }
    assert_same_rows(
        job.result(), [(n, *brute_force.document_score(m)) for n, m in matches.items()]
    )


def test_running_counts_deduplicate_fetches(spark, tmp_path):
    batch1 = [fetch(1, 1, "ha ha ha")]
    batch2 = [
        fetch(1, 1, "ha ha ha"),
        fetch(2, 1, "ha ha ho"),
        fetch(3, 1, "ha ha", gone=True),
    ]
    result = run(RunningPairCounts(spark, str(tmp_path), STOPS), batch1, batch2)
    assert_same_rows(result, [("ha", "ha", 3, 2), ("ha", "ho", 1, 1)])


def test_daily_keywords_quarantine_late_and_undated_fetches(spark, tmp_path):
    job = DailyKeywords(spark, str(tmp_path), STOPS, size=1)
    late_fetch = fetch(3, 1, "owl " * 9, delay=timedelta(hours=48, seconds=1))
    batch1 = [fetch(1, 1, "fox fox dog"), fetch(2, 1, "cat", day=9), late_fetch]
    fetch_at_cutoff = fetch(4, 1, "dog dog", delay=timedelta(hours=48))
    batch2 = [late_fetch, fetch_at_cutoff, fetch(5, 1, "x", day=None)]
    expected = [(date(2024, 3, 4), "dog", 3, 1), (date(2024, 3, 13), "cat", 1, 1)]
    assert_same_rows(run(job, batch1, batch2), expected)
    reasons = job.set_aside.read().select("fetch_id", "reason")
    assert_same_rows(reasons, [(3, "late"), (5, "undated")])


def test_new_phrase_requires_two_distinct_documents(spark, background, tmp_path):
    batch1 = [fetch(1, 1, "new cat und red fox und one off", day=5)]
    batch2 = [fetch(2, 2, "New cat und red fox", day=1), fetch(3, 1, "one off", day=6)]
    result = run(NewPhrases(spark, str(tmp_path), background), batch1, batch2)
    assert_same_rows(result, [("new cat", 2, 2, date(2024, 3, 5))])


def test_late_fetch_updates_its_week_and_following_week(spark, tmp_path):
    batch1 = [fetch(1, 1, "old dog"), fetch(2, 1, "new cat und red fox", day=7)]
    batch2 = [fetch(3, 1, "new cat und new cat", day=6)]
    result = run(TrendingPhrases(spark, str(tmp_path), STOPS, size=1), batch1, batch2)
    week1_texts = ["old dog", "new cat und new cat"]
    week1_top = brute_force.phrase_scores(week1_texts, [], STOPS)["new cat"]
    week2_top = brute_force.phrase_scores(["new cat und red fox"], week1_texts, STOPS)[
        "red fox"
    ]
    assert_same_rows(
        result,
        [
            (date(2024, 3, 4), "new cat", week1_top.score, 1),
            (date(2024, 3, 11), "red fox", week2_top.score, 1),
        ],
    )


def test_files_with_old_modification_times_are_processed_once(
    spark, background, tmp_path
):
    inbox = tmp_path / "inbox"
    landing = tmp_path / "landing"
    inbox.mkdir()
    scores_job = FileScores(spark, f"{tmp_path}/files", background)
    counts_job = RunningPairCounts(spark, f"{tmp_path}/counts", STOPS)
    for i, age in enumerate([timedelta(0), timedelta(days=31), None]):
        if age is not None:
            existing_files = set(landing.glob("part-*"))
            (inbox / f"{i}.txt").write_text("red fox")
            feed(spark, fetch(i, 1, "red fox")).write.mode("append").parquet(
                str(landing)
            )
            for path in {inbox / f"{i}.txt", *landing.glob("part-*")} - existing_files:
                os.utime(path, (0, time.time() - age.total_seconds()))
        scores_job.catch_up(TextFolder(str(inbox)).watch(spark))
        counts_job.catch_up(read_feed_stream(spark, str(landing)))
    assert_same_rows(scores_job.result().select("file_path"), [("0.txt",), ("1.txt",)])
    assert_same_rows(counts_job.result(), [("red", "fox", 2, 2)])


@pytest.mark.parametrize("kind", [DailyKeywords, TrendingPhrases])
def test_unaffected_date_partitions_are_pruned(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path), STOPS, size=1)
    job.process(feed(spark, *(fetch(day, 1, "old dog", day) for day in (0, 28, 56))), 0)
    unaffected_files = list(tmp_path.glob("*/*/date=2024-04-01/part-*"))
    for path in unaffected_files:
        path.write_bytes(b"corrupted for the test")
    job.process(feed(spark, fetch(0, 1, "old dog"), fetch(99, 1, "new cat", day=56)), 1)
    assert len(unaffected_files) == 2 and job.result().count() == 3


def test_new_document_is_ranked_without_full_scan(
    spark, background, tmp_path, monkeypatch
):
    job = LiveRanking(spark, str(tmp_path), background, size=1)
    job.process(feed(spark, fetch(1, 1, "new cat"), fetch(2, 2, "Red Fox")), 0)
    monkeypatch.setattr(job._documents, "read", None)
    job.process(feed(spark, fetch(3, 3, "red fox")), 1)
    assert score("red fox") > score("new cat")
    assert_same_rows(job.result().select("id", "rank"), [(3, 1)])


def test_restart_with_different_settings_is_rejected(spark, background, tmp_path):
    def build_model(text, stop_list=STOPS):
        return LanguageModel.count(
            spark.createDataFrame([(text,)], ["text"]), stop_list
        )

    FetchScores(spark, str(tmp_path), background)
    FetchScores(spark, str(tmp_path), build_model(BACKGROUND), ScoringOptions(1, 1))
    mismatched_args = {
        "options": (background, ScoringOptions(info_weight=5)),
        "background": (build_model("red fox"),),
        "stop_list": (build_model(BACKGROUND, StopList.of("und oder")),),
    }
    for setting, args in mismatched_args.items():
        with pytest.raises(SettingsMismatchError, match=f": {setting}.$"):
            FetchScores(spark, str(tmp_path), *args)
