"""Tests for the ML models, evaluated on held-out data or synthetic corpora with known structure."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from phraselight import StopList
from phraselight.analysis.similarity import find_similar_phrases
from phraselight.learning.keywords import predict_missing_keywords
from phraselight.learning.relevance import grade_corpus
from phraselight.learning.score_weights import ScoreWeights, fit_score_weights
from phraselight.learning.topics import topic_shares
from phraselight.plans.inputs import SCHEMAS, Inputs
from tests.comparing import assert_same_rows

STOPS = StopList.of("und")
JUDGED_SCHEMA = (
    "phraseness double, informativeness double, n_verdicts bigint, n_accepted bigint"
)


@pytest.fixture(scope="module")
def two_topics(spark):
    """Synthetic documents: even ids use phrases from topic 'sea', odd ids from topic 'sky'."""
    rng = random.Random(2)

    def generate_text(topic):
        return " und ".join(
            f"{topic}{n}a {topic}{n}b" for n in rng.choices(range(12), k=15)
        )

    rows = [
        (doc_id, generate_text("sky" if doc_id % 2 else "sea")) for doc_id in range(200)
    ]
    return spark.createDataFrame(
        [*rows, (200, None), (201, "und")], "id bigint, text string"
    )


def test_constant_feature_gets_zero_weight(spark):
    labeled_df = spark.createDataFrame(
        [(0.1, 1.0, 3, 0), (0.1, 2.0, 3, 3)], JUDGED_SCHEMA
    )
    weights = fit_score_weights(labeled_df)
    assert weights.phrase_weight == 0 and weights.info_weight > 0
    assert weights.scoring_options().info_weight == pytest.approx(
        weights.info_weight / 0.5
    )
    assert ScoreWeights(*weights.to_table(spark).first()) == weights


@pytest.mark.parametrize(
    ("rows", "n_examples"), [([], 0), ([(0.1, 1.0, 2, 2), (0.3, 0.0, 1, 1)], 3)]
)
def test_weights_are_null_without_both_classes(spark, rows, n_examples):
    weights = fit_score_weights(spark.createDataFrame(rows, JUDGED_SCHEMA))
    assert weights.to_table(spark).first()[:4] == (n_examples, None, None, None)


def test_keyword_predictions_beat_majority_class_baseline(spark, data_root, tmp_path):
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    predictions = predict_missing_keywords(
        inputs.documents, inputs.stop_list, str(tmp_path)
    ).collect()
    labels = {
        row.id: (row.keyword or "").lower().strip(" ")
        for row in inputs.documents.collect()
    }
    train_counts = Counter(
        label for doc_id, label in labels.items() if label and doc_id % 5
    )
    assert len(predictions) + train_counts.total() == len(labels)
    assert {row.predicted for row in predictions} <= set(train_counts)

    hits = sum(row.predicted == row.label for row in predictions)
    baseline_hits = sum(
        row.label == train_counts.most_common(1)[0][0] for row in predictions
    )
    assert hits >= 1.5 * baseline_hits
    n = sum(row.label is not None for row in predictions)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), [(n, hits / n, baseline_hits / n)]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(1, "red fox", " Fox "), (2, "red fox", "fox"), (3, "old dog", "dog")]
    rows += [
        (5, "red fox", "secret"),
        (10, "red fox", "secret"),
        (15, "red fox", "secret"),
    ]
    documents = spark.createDataFrame([*rows, (4, None, " ")], SCHEMAS["crawl_docs"])
    predictions = predict_missing_keywords(documents, STOPS, f"{tmp_path}/some")
    assert_same_rows(
        predictions.drop("label"), [(doc_id, "fox") for doc_id in (4, 5, 10, 15)]
    )
    untrained = predict_missing_keywords(
        documents.where("id = 5"), STOPS, f"{tmp_path}/none"
    )
    assert_same_rows(untrained, [(5, "secret", None)])


def test_grade_predictions_beat_training_mean_baseline(spark, data_root, tmp_path):
    inputs = Inputs(spark, f"{data_root}/sf0.1")
    ratings = inputs.table("doc_ratings")
    grades = grade_corpus(inputs.documents, ratings, inputs.stop_list, str(tmp_path))
    pdf = grades.join(inputs.documents, "id").toPandas()
    train, test = (pdf[pdf.role == role] for role in ("train", "test"))
    mse = ((test.predicted_grade - test.mean_grade) ** 2).mean()
    baseline_mse = ((train.mean_grade.mean() - test.mean_grade) ** 2).mean()
    assert len(pdf) == inputs.documents.count() and mse <= 0.9 * baseline_mse
    assert pdf.predicted_grade.between(
        train.mean_grade.min(), train.mean_grade.max()
    ).all()
    assert (pdf.groupby("text").predicted_grade.nunique() == 1).all()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), [(len(test), mse, baseline_mse)]
    )


@pytest.mark.parametrize(
    ("training", "predicted"), [([], None), ([(1, "r1", 2), (2, "r1", 2)], 2.0)]
)
def test_held_out_grades_do_not_leak_into_training(
    spark, two_topics, tmp_path, training, predicted
):
    rows = [*training, (5, "r1", 0), (7, "r1", None), (999, "r1", 3)]
    ratings = spark.createDataFrame(rows, SCHEMAS["doc_ratings"])
    graded = grade_corpus(two_topics, ratings, STOPS, str(tmp_path))
    grades = {row.id: row for row in graded.collect()}
    assert (grades[5].role, grades[7].role, len(grades)) == ("test", "unrated", 202)
    assert {row.predicted_grade for row in grades.values()} == {predicted}


def test_topic_model_recovers_ground_truth_topics(two_topics):
    shares = defaultdict(list)
    for row in topic_shares(two_topics, STOPS, n_topics=2).collect():
        shares[row.id].append((row.share, row.topic_phrases))
    assert [
        sum(s for s, _ in shares[doc_id]) for doc_id in range(202)
    ] == pytest.approx([1] * 202)
    for doc_id in range(200):
        share, phrases = max(shares[doc_id])
        assert share > 0.8 and ("sea" if doc_id % 2 else "sky") not in phrases


def test_corpus_without_phrases_has_one_topic(two_topics):
    shares = topic_shares(two_topics.where(F.col("id") >= 200), STOPS)
    assert_same_rows(shares, [(200, 1, 1.0, ""), (201, 1, 1.0, "")])


def test_similar_phrases_are_ranked_by_context_cosine_similarity(two_topics):
    contexts = defaultdict(Counter)
    for row in two_topics.where("id < 200").collect():
        tokens = row.text.split()
        for start in range(0, len(tokens), 3):
            context = tokens[max(start - 5, 0) : start] + tokens[start + 2 : start + 7]
            contexts[" ".join(tokens[start : start + 2])].update(
                t for t in context if t != "und"
            )
    phrases = sorted(contexts)
    words = sorted(set().union(*contexts.values()))
    counts = np.array(
        [[contexts[phrase][word] for word in words] for phrase in phrases]
    )
    lifts = counts * counts.sum() / np.outer(counts.sum(axis=1), counts.sum(axis=0))
    vectors = np.log(np.maximum(lifts, 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    expected = [
        (phrase, phrases[neighbour_idx], float(cosines[neighbour_idx]), rank)
        for phrase, cosines in zip(phrases, vectors @ vectors.T)
        for rank, neighbour_idx in enumerate(np.argsort(-cosines)[1:4], 1)
    ]
    assert all(phrase[:3] == neighbour[:3] for phrase, neighbour, _, _ in expected)
    assert_same_rows(find_similar_phrases(two_topics, STOPS, neighbours=3), expected)


def test_blocked_similarity_of_long_context_vectors_matches_brute_force(spark):
    """Use 2,100 synthetic phrases, each with about 80 shared context words and one unique word."""
    n_phrases, n_shared = 2100, 600
    word_ids = np.random.default_rng(5).integers(n_shared, size=(n_phrases, 11, 8))
    word_ids[:, 0, 0] = n_shared + np.arange(n_phrases)
    phrases = [f"a{n // 2} b{n}" for n in range(n_phrases)]
    texts = [
        (
            " und ".join(
                [
                    *(f"c{w}" for w in context[:4]),
                    phrase,
                    *(f"c{w}" for w in context[4:]),
                ]
            ),
        )
        for phrase, occurrences in zip(phrases, word_ids)
        for context in occurrences
    ]
    counts = np.array(
        [np.bincount(row.ravel(), minlength=n_shared + n_phrases) for row in word_ids]
    )
    lifts = counts * counts.sum() / np.outer(counts.sum(axis=1), counts.sum(axis=0))
    vectors = np.log(np.maximum(lifts, 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first_words = np.arange(n_phrases) // 2
    similarities = np.where(
        np.equal.outer(first_words, first_words), 0, vectors @ vectors.T
    )

    expected = [
        (phrase, phrases[neighbour_idx], float(cosines[neighbour_idx]), rank)
        for phrase, cosines in zip(phrases, similarities)
        for rank, neighbour_idx in enumerate(np.argsort(-cosines)[:10], 1)
    ]
    actual = find_similar_phrases(
        spark.createDataFrame(texts, "text string"), STOPS, width=8
    )
    assert_same_rows(actual, expected)


def test_similarity_search_covers_all_frequent_phrases(spark):
    """Use 5,000 paired phrases, with one context word per pair and another common to all."""
    text_expr = "format_string('all und a%d b%d und c%d', id % 5000, id % 5000, id % 5000 DIV 2) AS text"
    isolated_df = spark.createDataFrame(
        [("no context",)] * 5 + [("too rare",)] * 4, ["text"]
    )
    actual = find_similar_phrases(
        spark.range(25_000).selectExpr(text_expr).union(isolated_df),
        STOPS,
        neighbours=1,
    )
    expected = [(f"a{n} b{n}", f"a{n ^ 1} b{n ^ 1}") for n in range(5000)] + [
        ("no context", None)
    ]
    assert_same_rows(actual.select("phrase", "neighbour"), expected)


def test_topic_model_does_not_truncate_vocabulary(spark):
    """Documents drawn only from a topic's 4,000 rare words must still be assigned to that topic."""
    rng = random.Random(3)

    def generate_text(doc_id):
        topic = "sky" if doc_id % 2 else "sea"
        common_words = [f"{topic}a", f"{topic}b"] * 3 * (doc_id >= 200)
        return " und ".join(
            common_words + [f"{topic}{n}" for n in rng.sample(range(4000), 40)]
        )

    documents = spark.createDataFrame(
        [(i, generate_text(i)) for i in range(1500)], ["id", "text"]
    )
    topic_rows = (
        topic_shares(documents, STOPS, n_topics=2)
        .where("topic = 1 AND share > 0.8")
        .collect()
    )
    assert len(topic_rows) == 750 and len({row.id % 2 for row in topic_rows}) == 1
