"""Tests that the task count scales with input text size. All test data is synthetic."""

import pytest

from phraselight import StopList
from phraselight.analysis.rewriting import best_sentences
from phraselight.operators.model import LanguageModel
from phraselight.operators.partitioning import (
    TASK_TEXT_SETTING,
    task_count,
    text_task_count,
)
from phraselight.plans.inputs import Inputs
from tests.comparing import assert_same_rows
from tests.shuffling import count_shuffled_rows


def test_task_count_scales_with_text_size(spark, configure):
    configure(TASK_TEXT_SETTING, 1000)
    min_tasks = task_count(spark)
    for n_rows, expected in [
        (0, min_tasks),
        (1, min_tasks),
        (30 * min_tasks, 3 * min_tasks),
    ]:
        texts = spark.range(n_rows).selectExpr("id", "repeat('ä', 50) AS text")
        assert text_task_count(texts) == expected
    assert (
        text_task_count(spark.range(10_000).selectExpr("string(NULL) AS text"))
        == min_tasks
    )


@pytest.mark.parametrize("job", [best_sentences])
def test_bigrams_stay_colocated_with_document_when_task_count_increases(
    spark, configure, job
):
    texts = [
        (n, " ".join(f"w{n + k}" for k in range(30)) + ". w1 w2") for n in range(40)
    ]
    documents = spark.createDataFrame(texts, ["id", "text"])
    background = LanguageModel.count(documents.select("text"), StopList())
    expected = job(documents, background).collect()

    configure(TASK_TEXT_SETTING, 2000 // task_count(spark))
    actual = job(documents, background)
    assert count_shuffled_rows(actual, "id") <= 3 * len(texts)
    assert actual.rdd.getNumPartitions() > task_count(spark)
    assert_same_rows(actual, expected)


def test_summaries_shuffle_each_text_once(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    texts = inputs.texts("id")
    assert (
        count_shuffled_rows(best_sentences(texts, inputs.general_model()), "id")
        == texts.count()
    )
