"""Tests for tokenization, line splitting, stop word filtering and the rows derived from them."""

import pytest
from pyspark.sql import functions as F

from phraselight import StopList, StopMatch
from phraselight.functions import text
from phraselight.functions.measures import round_significant
from phraselight.operators import counts, ngrams
from tests.comparing import assert_same_rows

TOKENS = {
    "Knie-Gelenk, z.B. 1.200!": ["kniegelenk", "zb", "1200"],
    "„Große“ Ärzte.[1]": ["große", "ärzte1"],
    "snake_case a/b": ["snakecase", "ab"],
    "a – b": ["a", "b"],
    "40° → $5 | a+b": ["40°", "→", "$5", "|", "a+b"],
    "  a \t b\x0bc\fd\r\n": ["a", "b", "c", "d"],
    "a\xa0b": ["a\xa0b"],
    "ΟΔΟΣ İ": ["οδος", "i̇"],
    " ... ": [],
    "": [],
    None: [],
}


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_tokenizes_text(spark):
    assert evaluate_expression(spark, text.tokens("text"), TOKENS) == TOKENS


def test_normalize_does_not_trim_and_is_idempotent(spark):
    normalized = evaluate_expression(spark, text.normalize("text"), TOKENS)
    assert normalized["  a \t b\x0bc\fd\r\n"] == " a b c d "
    assert normalized[None] == ""
    assert (
        evaluate_expression(spark, text.normalize(text.normalize("text")), TOKENS)
        == normalized
    )


def test_lines_split_on_cr_and_lf_only(spark):
    expected = {
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "a\n\n": ["a", ""],
        "a\n\r": ["a", ""],
        "\r\n": [""],
        "a\x0bb c\x85": ["a\x0bb c\x85"],
        "": [],
    }
    assert evaluate_expression(spark, text.lines("text"), expected) == expected


@pytest.mark.parametrize(
    ("match", "dropped"),
    [
        (StopMatch.SUBSTRING, {"dort", "ort", "o", "it's", "a\\b", "${x}", "xyxy"}),
        (StopMatch.EXACT, {"dort", "it's", "a\\b", "${x}"}),
    ],
)
def test_stop_word_match_modes(spark, match, dropped):
    stop_list = StopList.of([" dort\tUND", "", "it's a\\b ${x}", "xy" * 5000], match)
    words = ["dort", "ort", "o", "und", "dorthin", "tu", "it's", "a\\b", "${x}", "xyxy"]
    is_dropped = evaluate_expression(spark, stop_list.drops("text"), words)
    assert {word for word in words if is_dropped[word]} == dropped


def test_bigrams_do_not_span_stop_words(spark):
    rows = [(1, "Knie und Gelenk.\nGelenk gelenk"), (2, None)]
    texts_df = spark.createDataFrame(rows, ["id", "text"])
    bigrams_df = ngrams.pair_rows(texts_df, StopList.of("und"))
    assert_same_rows(
        bigrams_df, [(1, 3, "gelenk", "gelenk"), (1, 4, "gelenk", "gelenk")]
    )


def test_keywords_break_ties_by_code_point_and_concatenate_in_rank_order(spark):
    rows = [("knie knie knie gelenk",), ("gelenk fraktur und arthrose",)]
    keywords_df = counts.top_keywords(
        spark.createDataFrame(rows, ["text"]), StopList.of("und"), k=3
    )
    assert_same_rows(
        keywords_df, [("knie", 3, 1), ("gelenk", 2, 2), ("arthrose", 1, 3)]
    )
    assert_same_rows(counts.keyword_texts(keywords_df), [("knie gelenk arthrose",)])


def test_rounds_to_significant_digits(spark):
    values = [0.0, 0.1 + 0.2, -1.23456789449e-7, 9.9999999996, 123456789012.0, 3e-200]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    for value, rounded in df.select(F.col("x"), round_significant("x")).collect():
        assert rounded == pytest.approx(float(f"{value:.8e}"), rel=1e-15, abs=0)
