"""Tests for substring matching of known bigrams. All test data is synthetic."""

from phraselight import LanguageModel, StopList
from phraselight.operators.matching import candidate_pairs


def test_candidate_pairs_include_known_bigrams_with_few_false_positives(spark):
    pairs = {("a" * length, "b" * length) for length in range(1, 31)}
    segments = spark.createDataFrame([(" ".join(pair),) for pair in pairs], ["text"])
    known_phrases = LanguageModel.count(segments, StopList()).phrases
    texts = spark.createDataFrame([(f"{'a' * 40} {'b' * 40}",)], ["text"])
    candidates = set(
        map(tuple, candidate_pairs(texts, known_phrases, StopList()).collect())
    )
    assert pairs <= candidates and len(candidates) < 2 * len(pairs)
