"""Tests for scoring documents with per-document language models."""

import random
from dataclasses import replace

import pytest

from phraselight import (
    LanguageModel,
    Match,
    ScoringOptions,
    StopList,
    StopMatch,
    Vocabulary,
)
from phraselight.operators.document_scores import (
    score_against_own_backgrounds,
    score_documents,
    score_under_every_match,
)
from phraselight.operators.matching import with_search_buckets
from phraselight.plans.inputs import Inputs
from tests import brute_force
from tests.brute_force import document_score, matches, random_text
from tests.comparing import assert_same_rows

STOPS = StopList.of("cc bcb")
RNG = random.Random(7)
TEXTS = [None, "", " ", "?!", "cc c", "ab"]
TEXTS += [random_text(RNG, RNG.randint(2, 50)) for _ in range(80)]
TEXTS += [random_text(RNG, n_words) for n_words in (400, 900, 5000)]
BACKGROUND = [random_text(RNG, 60) for _ in range(10)]
OPTIONS = {
    "default": ScoringOptions(),
    "normalized": ScoringOptions(
        match=Match.NORMALIZED, phrase_weight=0.5, info_weight=3
    ),
    "tokens": ScoringOptions(match=Match.TOKENS),
    "word-vocabulary": ScoringOptions(vocabulary=Vocabulary.WORDS),
}
parametrize_options = pytest.mark.parametrize("options", OPTIONS.values(), ids=OPTIONS)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")


def model(spark, texts, stop_list=STOPS):
    return LanguageModel.count(documents(spark, texts).select("text"), stop_list)


def assert_scores(scores, expected_matches):
    expected = [
        (doc_id, *document_score(phrases))
        for doc_id, phrases in enumerate(expected_matches)
    ]
    assert_same_rows(scores.select("id", "n_phrases", "score"), expected)


def test_scores_match_known_values(spark):
    expected = {
        "akute arthrose und akute arthrose im knie gelenk": (2, 1.141087048),
        "Akute Arthrose und akute Arthrose im Knie Gelenk": (0, 0.0),
        "halboffene frakturen": (2, 0.889365234),
        "und im der": (0, 0.0),
        "akute, arthrose": (0, 0.0),
        "": (0, 0.0),
        "knie gelenk": (1, 1.264746657),
    }
    stop_list = StopList.of("und im der")
    background = model(
        spark, ["knie gelenk und offene fraktur der knie gelenk"], stop_list
    )
    scores = sorted(score_documents(documents(spark, expected), background).collect())
    assert [(row.n_phrases, round(row.score, 9)) for row in scores] == list(
        expected.values()
    )


def test_scores_all_match_modes(spark):
    scores = score_under_every_match(documents(spark, TEXTS), model(spark, BACKGROUND))
    expected = [
        (i, mode.value, *document_score(matches([text], BACKGROUND, STOPS, options)))
        for mode, options in ((mode, ScoringOptions(match=mode)) for mode in Match)
        for i, text in enumerate(TEXTS)
    ]
    assert_same_rows(scores.select("id", "match_mode", "n_phrases", "score"), expected)


def test_exact_stop_word_matching_does_not_filter_affixes(spark):
    stop_list = StopList.of("aab ba", StopMatch.EXACT)
    scores = score_documents(
        documents(spark, TEXTS), model(spark, BACKGROUND, stop_list)
    )
    assert_scores(scores, (matches([text], BACKGROUND, stop_list) for text in TEXTS))


def test_file_mode_builds_bigrams_per_line_and_matches_across_lines(spark):
    scores = score_documents(
        documents(spark, TEXTS), model(spark, BACKGROUND), as_files=True
    )
    options = ScoringOptions(match=Match.NORMALIZED)
    files = map(brute_force.lines, TEXTS)
    assert_scores(
        scores, (matches(lines, BACKGROUND, STOPS, options) for lines in files)
    )


@pytest.mark.parametrize("vocabulary", Vocabulary)
def test_leave_one_out_scoring(spark, vocabulary):
    texts = [*TEXTS[:30], TEXTS[29]]
    options = ScoringOptions(vocabulary=vocabulary)
    corpus = model(spark, texts)
    scores = score_documents(
        documents(spark, texts), corpus, replace(options, leave_out=True)
    )
    backgrounds = (texts[:i] + texts[i + 1 :] for i in range(len(texts)))
    assert_scores(
        scores,
        (
            matches([text], background, STOPS, options)
            for text, background in zip(texts, backgrounds)
        ),
    )


@parametrize_options
def test_scores_against_per_row_backgrounds(spark, options):
    pairs = [*zip(TEXTS, reversed(TEXTS)), (TEXTS[20], TEXTS[20]), (None, None)]
    docs_df = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(pairs)], ["id", "text", "bg_text"]
    )
    scores = score_against_own_backgrounds(docs_df, STOPS, options)
    assert_scores(
        scores, (matches([text], [bg_text], STOPS, options) for text, bg_text in pairs)
    )


def test_keyed_backgrounds_too_large_to_broadcast(spark, at_scale):
    backgrounds = {"hot": BACKGROUND[:7], "cold": BACKGROUND[7:]}
    segments = [(key, text) for key, texts in backgrounds.items() for text in texts]
    models = LanguageModel.count(
        spark.createDataFrame(segments, ["key", "text"]), STOPS
    )
    keys = ["hot", "hot", "hot", "cold", "unknown", None]
    rows = [(i, keys[i % len(keys)], text) for i, text in enumerate(TEXTS)]
    scores = score_documents(spark.createDataFrame(rows, ["id", "key", "text"]), models)
    assert_scores(
        scores,
        (matches([text], backgrounds.get(key, []), STOPS) for _, key, text in rows),
    )


@pytest.mark.parametrize("as_files", [False, True])
def test_handles_control_characters_and_unicode_edge_cases(spark, as_files):
    # Synthetic, deliberately garbled test text.
    alphabet = "aaabbb     \t\n\r\x00\x01\x0b\x1c\x85\u2028\ufeff\u0301ΣσςİiẞǅÄ𝐀$|\\'.*"
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in (*range(0, 300, 10), 4000, 9000)
    ]
    background = ["".join(rng.choices(alphabet, k=6000))]
    scores = score_documents(
        documents(spark, texts), model(spark, background), as_files=as_files
    )
    options = ScoringOptions(match=Match.NORMALIZED if as_files else Match.RAW)
    segments_per_doc = (
        brute_force.lines(text) if as_files else [text] for text in texts
    )
    assert_scores(
        scores,
        (
            matches(segments, background, STOPS, options)
            for segments in segments_per_doc
        ),
    )


def test_large_text_and_long_tokens_are_matched_without_truncation(spark):
    long_token = "x" * 30_000
    text = " ".join(f"w{i}z" for i in range(120_000)) + f" y{long_token} {long_token}y"
    background = model(
        spark, [f"{long_token} {long_token}", "119998z w119999", "w7z w9z"]
    )
    (row,) = score_documents(documents(spark, [text]), background).collect()
    assert row.n_phrases == 120_001 + 2


def test_words_with_shared_prefix_and_suffix_match_in_linear_time(spark):
    text = " ".join(f"art{i}neu" for i in range(200_000))
    docs_df = documents(spark, [text])
    bucketed_df = with_search_buckets(
        docs_df.selectExpr("text", "text AS searched"), "searched", ["text"]
    )
    assert (
        bucketed_df.selectExpr("array_max(transform(shelves, s -> length(s)))").first()[
            0
        ]
        < 2000
    )
    assert score_documents(docs_df, model(spark, [])).first().n_phrases == 199_999


def test_scores_with_skewed_word_boundary_keys_match_brute_force(spark):
    rng = random.Random(12)
    templates = ["art{}neu"] * 4 + ["Aart{}neu", "xart{}neu", "art{}neu,", "art{}neue"]
    similar_words = (
        rng.choice(templates).format(rng.randrange(40)) for _ in range(3000)
    )
    nested_words = ", ".join("a" * size for size in range(1, 13)) + " " + "a" * 12
    text = f"{' '.join(similar_words)} {nested_words} {TEXTS[-2]}"
    scores = score_documents(documents(spark, [text]), model(spark, BACKGROUND))
    assert_scores(scores, [matches([text], BACKGROUND, STOPS)])


def test_informativeness_is_exactly_zero_when_terms_cancel(spark):
    texts = [" ".join(f"w{i}" for i in range(size)) for size in range(2, 60)]
    scores = score_documents(documents(spark, texts), model(spark, []))
    assert {row.informativeness for row in scores.collect()} == {0.0}


@pytest.mark.parametrize("keys", [(), ("keyword",)])
@pytest.mark.parametrize("score", [score_documents, score_under_every_match])
def test_only_raw_text_is_shuffled_when_background_is_small(
    spark, awkward_dir, score, keys
):
    inputs = Inputs(spark, awkward_dir)
    scores = score(inputs.texts("id", *keys), inputs.model(inputs.texts(*keys)))
    scores.collect()
    plan = (
        scores._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    nodes = [line.lstrip(" :+-") for line in plan.splitlines()]
    assert sum(node.startswith("Exchange hashpartitioning(id") for node in nodes) == 1
    assert not any(
        name in plan for name in ("Python", "Cartesian", "NestedLoop", "Sort")
    )
