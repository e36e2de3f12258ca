"""Maintenance jobs that persist and update models, scores and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.jobs.backgrounds import RowsBackground
from phraselight.jobs.maintenance import CorpusPairCounts, CorpusScores, DocumentStore
from phraselight.jobs.model_store import ModelStore
from phraselight.jobs.resumable import ResumableScoring
from phraselight.operators.ngrams import PAIR
from phraselight.operators.phrase_scores import align_counts
from phraselight.plans.inputs import Inputs


def save_background_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one background model per folder and return each model's totals."""
    inputs = Inputs(spark, data_dir)
    store = ModelStore(spark, inputs.new_path("models"))
    store.save(inputs.files(), inputs.stop_list)
    return store.totals()


def resume_corpus_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus against all text files, stopping partway and resuming in a second run."""
    inputs = Inputs(spark, data_dir)
    path = inputs.new_path("resumable")
    run_args = (inputs.documents, RowsBackground(inputs.lines()), inputs.stop_list)
    ResumableScoring(spark, path).run(*run_args, parts=2, stop_after=1)
    resumed_job = ResumableScoring(spark, path)
    resumed_job.run(*run_args)
    return resumed_job.scores()


def merge_crawl_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawl feed into the document table and return the updated table."""
    inputs = Inputs(spark, data_dir)
    store = _document_store(inputs)
    store.merge(inputs.table("crawl_feed"))
    return store.documents()


def update_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the corpus's stored bigram counts from the feed and return those that changed."""
    inputs = Inputs(spark, data_dir)
    store = _document_store(inputs)
    counts = CorpusPairCounts(spark, inputs.new_path("pair-counts"), inputs.stop_list)
    counts.refresh(store)
    previous_counts = counts.table.read()
    store.merge(inputs.table("crawl_feed"))
    counts.refresh(store)
    aligned = align_counts(previous_counts, counts.table.read()).toDF(
        *PAIR, "n_before", "n_after"
    )
    return aligned.filter(F.col("n_before") != F.col("n_after"))


def upsert_changed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the documents affected by the feed and return the updated scores table."""
    inputs = Inputs(spark, data_dir)
    store = _document_store(inputs)
    scores = CorpusScores(spark, inputs.new_path("scores"), inputs.general_model())
    scores.refresh(store)
    store.merge(inputs.table("crawl_feed"))
    scores.refresh(store)
    return scores.table.read()


def _document_store(inputs: Inputs) -> DocumentStore:
    store = DocumentStore(inputs.spark, inputs.new_path("documents"))
    store.initialize(inputs.documents)
    return store
