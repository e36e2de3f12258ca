"""Tests for phrase similarity search across many blocks. All test data is synthetic."""

from phraselight import StopList
from phraselight.analysis import similarity
from tests.comparing import assert_same_rows
from tests.shuffling import count_shuffled_rows


def test_blocked_search_limits_shuffled_rows_and_breaks_ties_by_phrase(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_BLOCK_PHRASES", 20)
    text_expr = "format_string('a%d b%d und c%d', id % 800, id % 800, id % 100) AS text"
    texts = spark.range(4000).selectExpr(text_expr)
    actual = similarity.find_similar_phrases(texts, StopList.of("und"), neighbours=2)
    assert count_shuffled_rows(actual, "phrase") <= 800 * 10

    phrases = [f"a{n} b{n}" for n in range(800)]
    expected = [
        (phrase, neighbour, 1.0, rank)
        for n, phrase in enumerate(phrases)
        for rank, neighbour in enumerate(
            sorted(set(phrases[n % 100 :: 100]) - {phrase})[:2], 1
        )
    ]
    assert_same_rows(actual, expected)
