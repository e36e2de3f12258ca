"""Tests for the persisted output and rerun behaviour of the batch jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phraselight import (
    KeywordBackground,
    LanguageModel,
    Output,
    ScoringOptions,
    StopList,
    StopMatch,
    TableForeground,
    TextBackground,
    TextForeground,
    run_scoring,
)
from phraselight.jobs.maintenance import CorpusPairCounts, CorpusScores, DocumentStore
from phraselight.jobs.model_store import ModelStore
from phraselight.jobs.phrase_index import PhraseIndex
from phraselight.jobs.requests import BackgroundSources, run_requests
from phraselight.jobs.resumable import ResumableScoring
from phraselight.plans.inputs import SCHEMAS
from phraselight.storage.settings import SettingsMismatchError
from phraselight.storage.tables import KeyedTable
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.feeds import feed, fetch

STOPS = StopList.of("und")
BACKGROUND = "red fox und old dog old dog"


def score(text, background=BACKGROUND):
    return brute_force.document_score(brute_force.matches([text], [background], STOPS))


def documents(spark, texts):
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMAS["crawl_docs"]).coalesce(1)


def list_files(directory):
    return sorted(directory.rglob("*"))


def test_writes_sorted_ranking_and_keyword_report(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(
        spark, {doc_id: "red fox " * doc_id + "red old dog" for doc_id in range(60)}
    )
    background = KeywordBackground(
        docs_df, 2, report=Output(str(tmp_path / "keywords"))
    )
    run_scoring(
        spark,
        background,
        TableForeground(docs_df),
        STOPS,
        Output(str(tmp_path / "ranking")),
    )

    part_files = sorted((tmp_path / "ranking").glob("part-*"))
    ranks = [
        rank for path in part_files for rank in pq.read_table(path)["rank"].to_pylist()
    ]
    assert len(part_files) > 1 and ranks == list(range(1, 61))
    assert pq.read_table(tmp_path / "keywords")["word"].to_pylist() == ["red", "fox"]


def test_rerun_scores_only_newly_valid_requests(spark, tmp_path):
    batch = [
        (1, "red fox", "text", 5, None, BACKGROUND),
        (1, "red fox", "text", 5, None, BACKGROUND),
        (2, "old dog", "document", 6, None, None),
        (3, "old dog", "FILES", None, "empty", None),
        (4, "old dog", "files", None, "empty", None),
        (5, "old dog", "document", 5, None, None),
    ]
    requests = spark.createDataFrame(batch, SCHEMAS["score_requests"])
    files = spark.createDataFrame([("empty", "")], ["folder", "text"])
    quarantine = KeyedTable(spark, str(tmp_path / "quarantine"), ["request_id"])

    def run_job(texts):
        sources = BackgroundSources(documents(spark, texts), files)
        results = run_requests(
            requests, sources, STOPS, str(tmp_path / "scores"), quarantine.path
        )
        return results, dict(quarantine.read().select("request_id", "reason").collect())

    _, reasons = run_job({5: BACKGROUND})
    assert reasons == {2: "no_background", 3: "bad_kind"}
    results, reasons = run_job({5: "changed since", 6: "old dog"})
    assert reasons == {3: "bad_kind"}
    assert_same_rows(
        results,
        [
            (1, "ok", *score("red fox")),
            (2, "ok", *score("old dog", "old dog")),
            (3, "bad_kind", None, None),
            (4, "ok", *score("old dog", "")),
            (5, "ok", *score("old dog")),
        ],
    )


def test_failed_run_resumes_without_reprocessing_completed_documents(spark, tmp_path):
    texts = {doc_id: "red fox " * doc_id for doc_id in range(1, 10)}
    docs_df = documents(spark, texts)

    def run_job(df, background, **kwargs):
        job = ResumableScoring(spark, str(tmp_path))
        return (
            job.run(df, TextBackground(background), STOPS, parts=3, **kwargs),
            job.scores(),
        )

    is_finished, scores = run_job(docs_df, BACKGROUND, stop_after=1)
    completed_ids = [row.id for row in scores.collect()]
    assert not is_finished and 0 < len(completed_ids) < len(texts)

    def inject_read_errors(ids):
        error_expr = F.raise_error("unreadable").cast("string")
        return docs_df.withColumn(
            "text", F.when(docs_df.id.isin(ids), error_expr).otherwise(docs_df.text)
        )

    with pytest.raises(Exception, match="unreadable"):
        run_job(inject_read_errors([9]), "not the stored background")
    is_finished, scores = run_job(
        inject_read_errors(completed_ids), "not the stored background"
    )
    assert is_finished
    assert_same_rows(scores, [(doc_id, *score(text)) for doc_id, text in texts.items()])

    files_before = list_files(tmp_path)
    run_job(docs_df, BACKGROUND)
    assert list_files(tmp_path) == files_before


def test_resumed_run_reuses_original_scoring_options(spark, tmp_path):
    job = ResumableScoring(spark, str(tmp_path))
    options = ScoringOptions(info_weight=5)
    args = (
        documents(spark, dict.fromkeys(range(4), "new cat")),
        TextBackground(BACKGROUND),
        STOPS,
    )
    assert not job.run(*args, parts=2, stop_after=1, options=options) and job.run(*args)
    expected_matches = brute_force.matches(["new cat"], [BACKGROUND], STOPS, options)
    assert_same_rows(
        job.scores().drop("id"), [brute_force.document_score(expected_matches)] * 4
    )


def test_change_feed_updates_documents_counts_and_scores(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"))
    store.initialize(documents(spark, {1: "red fox", 2: "old dog", 3: "old dog runs"}))
    background = LanguageModel.count(
        TextBackground(BACKGROUND).segments(spark, STOPS), STOPS
    )
    counts = CorpusPairCounts(spark, str(tmp_path / "counts"), STOPS)
    scores = CorpusScores(spark, str(tmp_path / "scores"), background)

    def merge_and_refresh(*batches):
        for batch in batches:
            store.merge(feed(spark, *batch))
        counts.refresh(store)
        scores.refresh(store)

    first_batch = [
        fetch(10, 1, None, day=5, gone=True),
        fetch(11, 2, "loses the tie", day=5),
        fetch(12, 2, "new cat", day=5),
        fetch(13, None, "no id"),
        fetch(13, None, "no id"),
    ]
    second_batch = [
        fetch(20, 1, "too old to revive", day=4),
        fetch(21, 4, "new cat new cat"),
        fetch(22, 3, "no time", day=None),
    ]
    merge_and_refresh()
    merge_and_refresh(first_batch, second_batch)

    texts = {2: "new cat", 3: "old dog runs", 4: "new cat new cat"}
    assert_same_rows(store.documents().select("id", "text"), texts.items())
    reasons = store.rejected().select("fetch_id", "reason")
    assert_same_rows(reasons, [(13, "missing_id"), (22, "missing_fetched_at")])
    expected_counts = brute_force.count(texts.values(), STOPS)[1]
    assert_same_rows(
        counts.table.read(),
        [(*bigram.split(), n) for bigram, n in expected_counts.items()],
    )
    assert_same_rows(
        scores.table.read(), [(doc_id, *score(text)) for doc_id, text in texts.items()]
    )

    files_before = list_files(tmp_path)
    merge_and_refresh(second_batch + first_batch)
    assert list_files(tmp_path) == files_before

    with pytest.raises(SettingsMismatchError):
        CorpusPairCounts(spark, counts.table.path, StopList())
    with pytest.raises(SettingsMismatchError):
        CorpusScores(
            spark, scores.table.path, background, ScoringOptions(info_weight=5)
        )


def test_resaving_model_overwrites_only_its_folder(spark, tmp_path):
    def save_models(rows, stop_list):
        files = spark.createDataFrame(rows, ["folder", "text"])
        ModelStore(spark, str(tmp_path)).save(files, stop_list)

    save_models(
        [("a/b", "red fox\nold dog"), ("", "old dog"), ("007", "red fox red fox")],
        STOPS,
    )
    exact_stop_list = StopList.of("fox", StopMatch.EXACT)
    save_models([("007", "fox"), ("007", "")], exact_stop_list)

    store = ModelStore(spark, str(tmp_path))
    assert_same_rows(
        store.totals(),
        [("a/b", 1, 4, 4, 2, 2), ("", 1, 2, 2, 1, 1), ("007", 2, 0, 0, 0, 0)],
    )
    empty_model = store.load("007")
    assert (
        empty_model.stop_list == exact_stop_list and empty_model.phrases.rows.isEmpty()
    )
    assert_same_rows(
        store.load("a/b").phrases.rows, [("red", "fox", 1), ("old", "dog", 1)]
    )
    scores = run_scoring(spark, store.load(""), TextForeground("bold dogs"), STOPS)
    assert_same_rows(scores, [(0, *score("bold dogs", "old dog"))])
    with pytest.raises(KeyError):
        store.load("unknown")
    with pytest.raises(SettingsMismatchError):
        store.load("007", STOPS)


def test_index_lookup_reads_one_shard(spark, tmp_path):
    index = PhraseIndex(spark, str(tmp_path / "index"))
    index.build(
        documents(spark, {1: "und Red fox, red fox", 2: "red fox", 3: None}), STOPS
    )
    postings = index.postings("red fox")
    assert_same_rows(postings, [("red fox", 1, 2, 2, 2), ("red fox", 2, 1, 1, 2)])
    scan = postings._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numFiles").value()
        == 1
        < len(index.postings().inputFiles())
    )
