"""Tests for smoothing over a vocabulary too large to broadcast. All texts are synthetic."""

import pytest

from phraselight import StopList
from phraselight.operators.document_scores import document_totals, score_documents
from phraselight.operators.joins import BROADCAST_LIMIT_SETTING
from phraselight.operators.model import LanguageModel
from phraselight.options import ScoringOptions, Vocabulary
from tests.comparing import assert_same_rows
from tests.shuffling import count_shuffled_rows


@pytest.mark.parametrize(
    ("job", "keys"),
    [(score_documents, []), (score_documents, ["site"]), (document_totals, [])],
)
def test_common_words_are_aggregated_before_shuffle(spark, configure, job, keys):
    common_text = " ".join(f"c{n}z" for n in range(50))
    corpus_rows = [("a", common_text)] * 9 + [
        ("a", " ".join(f"r{n}z" for n in range(600))),
        ("b", "c1z x"),
    ]
    corpus_df = spark.createDataFrame(corpus_rows, ["site", "text"]).select(
        *keys, "text"
    )
    document_rows = [
        (n, "a", f"{common_text} r{n}z und new{n} new{n}") for n in range(40)
    ]
    document_rows += [
        (40, "a", None),
        (41, None, "c1z r1z"),
        (42, "b", "c1z c2z x"),
        (None, "a", "r7z"),
    ]
    documents_df = spark.createDataFrame(document_rows, ["id", "site", "text"])
    stop_list = StopList.of("und")
    options = ScoringOptions(vocabulary=Vocabulary.WORDS)
    expected = job(
        documents_df, LanguageModel.count(corpus_df, stop_list), options
    ).collect()

    configure(BROADCAST_LIMIT_SETTING, 30_000)
    background = LanguageModel.count(corpus_df, stop_list)
    assert not background.words.table.is_small
    actual_df = job(documents_df, background, options)
    assert count_shuffled_rows(actual_df, "id") < 12 * len(document_rows)
    assert_same_rows(actual_df, expected)
