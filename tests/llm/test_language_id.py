"""Tests for language identification against a reference naive Bayes model and held-out data."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phraselight.llm import plans
from phraselight.llm.language_id import LanguageIdentifier, NgramHasher
from tests.comparing import assert_same_rows
from tests.llm.helpers import documents, table, add_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("the cat, THE hat", "en"),
    ("that", "en"),
    ("die Größe der", "de"),
    ("語の本", "ja"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    training_df = table(
        spark, [*TRAINING_ROWS, ("zzz", None), (None, "de")], LABELLED_SCHEMA
    )
    return LanguageIdentifier.fit(
        add_conflicting_columns(training_df, "count cell n"), NgramHasher(bits=22)
    )


def count_ngrams(text):
    normalized = (
        "   "
        + "".join(char.lower() if char.isalpha() else " " for char in text)
        + "   "
    )
    ngrams = (
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_probabilities_match_unhashed_naive_bayes(spark, identifier):
    counts = {language: Counter() for language in ("de", "en", "ja")}
    for text, language in TRAINING_ROWS:
        counts[language] += count_ngrams(text)
    vocabulary = set().union(*counts.values())

    def predict(text):
        joint = {"de": 2 / 5, "en": 2 / 5, "ja": 1 / 5}
        for language, ngram_counts in counts.items():
            denominator = ngram_counts.total() + 0.1 * len(vocabulary)
            known_ngrams = (
                ngram for ngram in count_ngrams(text).elements() if ngram in vocabulary
            )
            joint[language] *= math.prod(
                (ngram_counts[ngram] + 0.1) / denominator for ngram in known_ngrams
            )
        return max(joint, key=joint.get), max(joint.values()) / sum(joint.values())

    texts = ["e", "Er", "he, d", "zzz", "本", "g!t"]
    for row in identifier.identify(documents(spark, enumerate(texts))).collect():
        language, score = predict(texts[row.doc_id])
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-5))


def test_handles_edge_case_rows(spark, identifier):
    german_with_english_prefix = "the cat " * 100_000 + "die größe " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "that"),
        (5, german_with_english_prefix),
    ]
    rows += [(6, "der")] * 2
    docs_df = add_conflicting_columns(
        documents(spark, rows), "score lang_pred found row"
    )
    predictions = identifier.identify(docs_df).collect()
    languages = ["und", "und", "und", "en", "de", "de", "de"]
    assert_same_rows(
        [row[:2] for row in predictions], zip((doc_id for doc_id, _ in rows), languages)
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    identified_df = identifier.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns
    assert_same_rows(
        identified_df.select("doc_id", "score"),
        [(doc_id, "old score") for doc_id in (None, 5, 6, 6)],
    )


def test_handles_ties_and_missing_labels(spark, identifier):
    single_doc_df = documents(spark, [(1, "abc")])
    tied_model = LanguageIdentifier.fit(
        table(spark, [("abc", "y"), ("abc", "x")], LABELLED_SCHEMA)
    )
    assert_same_rows(tied_model.identify(single_doc_df), [(1, "x", 0.5)])
    assert (
        tied_model.keep_identified(single_doc_df).collect() == single_doc_df.collect()
    )
    assert tied_model.keep_identified(single_doc_df, min_score=0.6).collect() == []
    assert_same_rows(
        LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA)).identify(
            single_doc_df
        ),
        [(1, "und", 0.0)],
    )
    assert identifier.identify(documents(spark, [])).collect() == []


def test_drops_unknown_scripts_but_keeps_mixed_script_texts(spark, data_root):
    corpus_df = plans.read_table(spark, f"{data_root}/sf0.01", "documents")
    model = LanguageIdentifier.fit(corpus_df)
    prose = corpus_df.filter("n_chars > 500").orderBy("doc_id").first().text[:200]
    russian = "Сегодня в городе весь день шёл сильный дождь. " * 10
    rejected_texts = [
        russian,
        "今日は一日中強い雨が降っていたので家で本を読みました。",
        f"{russian} http",
    ]
    accepted_texts = [
        prose,
        prose + russian,
        prose + " 12," * 50_000,
        "qzkx vjwp bgfy " * 100,
        "да",
    ]
    docs_df = documents(spark, enumerate(rejected_texts + accepted_texts))
    assert all(
        row.lang_pred in model.languages for row in model.identify(docs_df).collect()
    )
    identified_df = model.keep_identified(docs_df, min_score=0.25)
    assert_same_rows(identified_df.select("text"), [(text,) for text in accepted_texts])
    assert model.keep_identified(corpus_df).count() == corpus_df.count()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="More than 256 languages"):
        LanguageIdentifier.fit(
            spark.range(300).select(F.lit("a"), "id").toDF("text", "lang")
        )


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(
        plans.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = plans.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
