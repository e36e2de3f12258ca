"""Tests for scoring pooled foregrounds and matching phrases across concatenated files."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from phraselight import (
    EachFolderForeground,
    FolderBackground,
    FolderForeground,
    LanguageModel,
    Match,
    ScoringOptions,
    StopList,
    TextFolder,
    Vocabulary,
    run_scoring,
)
from phraselight.operators.gluing import build_concatenated_passages
from phraselight.operators.ngrams import line_rows
from phraselight.operators.phrase_scores import (
    score_all_phrases,
    score_foreground_phrases,
    score_concatenated_text,
    top_phrases,
)
from tests import brute_force
from tests.brute_force import PhraseScore, random_text
from tests.comparing import assert_same_rows

STOPS = StopList.of("cc bcb")
RNG = random.Random(11)
FOREGROUND = [None, "", *(random_text(RNG, 40) for _ in range(12))]
BACKGROUND = [random_text(RNG, 60) for _ in range(10)]


def model(spark, texts):
    return LanguageModel.count(
        spark.createDataFrame([(t,) for t in texts], "text string"), STOPS
    )


def create_blocks_df(spark, contents):
    rows = [(f"{i:04}.txt", content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows[::-1], "place string, text string")


def split_randomly(text, n_split_points, seed):
    offsets = sorted(random.Random(seed).choices(range(len(text)), k=n_split_points))
    return [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]


@pytest.mark.parametrize("vocabulary", Vocabulary)
def test_score_all_phrases_matches_brute_force(spark, vocabulary):
    options = ScoringOptions(2, 3, vocabulary)
    scored = score_all_phrases(
        model(spark, FOREGROUND), model(spark, BACKGROUND), options
    )
    expected = brute_force.phrase_scores(FOREGROUND, BACKGROUND, STOPS, options)
    assert_same_rows(
        scored.select("phrase", *PhraseScore._fields),
        [(phrase, *score) for phrase, score in expected.items()],
    )
    assert_same_rows(scored.agg(F.sum("p_fg"), F.sum("p_bg")), [(1.0, 1.0)])


def test_leave_one_group_out_scores_match_brute_force(spark, at_scale):
    rows = [("abbc"[i % 4], text) for i, text in enumerate(FOREGROUND)]
    groups = LanguageModel.count(spark.createDataFrame(rows, ["group", "text"]), STOPS)
    scored = score_foreground_phrases(
        groups, groups.pooled(), ScoringOptions(leave_out=True)
    )
    expected = [
        (group, phrase, *score)
        for group in "abc"
        for phrase, score in brute_force.phrase_scores(
            [text for key, text in rows if key == group],
            [text for key, text in rows if key != group],
            STOPS,
        ).items()
        if score.fg_count
    ]
    assert_same_rows(scored.select("group", "phrase", *PhraseScore._fields), expected)


@pytest.mark.parametrize("weights", [(1, 1), (-1, 2)])
def test_top_phrases_match_top_k_of_full_ranking(spark, weights):
    rng = random.Random(5)
    texts = {
        "large": random_text(rng, 6000),
        "small": random_text(rng, 60),
        "tiny": "ab ba",
    }
    options = ScoringOptions(*weights)
    df = spark.createDataFrame(list(texts.items()), ["group", "text"])
    groups = LanguageModel.count(df, STOPS)
    expected = []
    for group, text in texts.items():
        scores = brute_force.phrase_scores([text], BACKGROUND, STOPS, options)
        ranked = sorted(
            (-float(f"{s.score:.8e}"), pair) for pair, s in scores.items() if s.fg_count
        )
        expected += [
            (group, phrase, rank) for rank, (_, phrase) in enumerate(ranked[:7], 1)
        ]
    actual = top_phrases(groups, model(spark, BACKGROUND), 7, options)
    assert_same_rows(actual.select("group", "phrase", "rank"), expected)


@pytest.mark.parametrize("normalized", [True, False])
def test_passage_bigrams_match_concatenated_text(spark, at_scale, normalized):
    rng = random.Random(3)
    separators = [" ", " ", " ", "  ", "\t", " - ", " . , ", "\n", "Σ ", "Σ"]
    text = "".join(f"W{i}a{rng.choice(separators)}" for i in range(400))
    contents = split_randomly(text[:1500], 600, seed=1) + split_randomly(
        text[1500:], 40, seed=2
    )

    def extract_bigrams(tokens):
        return {pair for pair in pairwise(tokens) if all(pair)}

    full_text = text.replace("\n", "")
    expected = extract_bigrams(
        brute_force.tokens(full_text) if normalized else full_text.split(" ")
    )
    passages = build_concatenated_passages(
        create_blocks_df(spark, contents), normalized
    ).collect()
    assert (
        set().union(*(extract_bigrams(row.text.split(" ")) for row in passages))
        == expected
    )


@pytest.mark.parametrize("match", Match)
def test_folder_score_matches_concatenated_text_score(spark, match):
    contents = split_randomly(random_text(random.Random(4), 600), 150, seed=5)
    files = create_blocks_df(spark, contents)
    options = ScoringOptions(match=match)
    foreground = LanguageModel.count(line_rows(files).select("text"), STOPS)
    score = score_concatenated_text(
        files, foreground, model(spark, BACKGROUND), options
    )
    lines = [line for content in contents for line in brute_force.lines(content)]
    matches = brute_force.matches(lines, BACKGROUND, STOPS, options)
    assert_same_rows(score, [brute_force.document_score(matches)])


def test_empty_folder_scores_zero(spark):
    empty = model(spark, [])
    assert_same_rows(
        score_concatenated_text(create_blocks_df(spark, []), empty, empty), [(0, 0.0)]
    )


def expected_folder_score(contents, background):
    lines = [line for content in contents for line in brute_force.lines(content)]
    options = ScoringOptions(match=Match.NORMALIZED)
    return brute_force.document_score(
        brute_force.matches(lines, background, STOPS, options)
    )


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(content.encode())


def test_files_with_one_word_per_line_are_scored_in_single_read(
    spark, tmp_path, monkeypatch
):
    contents = [
        "first ",
        *("\n".join(f"w{i}x{j}" for j in range(300)) for i in range(10)),
        " last",
    ]
    write_files(
        tmp_path, {f"{i:02}.txt": content for i, content in enumerate(contents)}
    )
    background = ["first w0x0w0x1", "x298w9x299 last", "w5x5 last"]
    calls, read = [], type(spark.read).text
    monkeypatch.setattr(
        type(spark.read), "text", lambda *a, **k: calls.append(a) or read(*a, **k)
    )
    foreground = FolderForeground(TextFolder(str(tmp_path)))
    score = run_scoring(spark, model(spark, background), foreground, STOPS)
    assert_same_rows(score, [(0, 2, expected_folder_score(contents, background)[1])])
    assert len(calls) == 1 and not any(
        name.endswith(".txt") for name in score.inputFiles()
    )


def test_max_passage_length_is_independent_of_folder_size(spark):
    def get_max_passage_length(n_blocks):
        blocks = spark.range(n_blocks).selectExpr(
            "id AS place", "IF(id < 50, 'abc', '-.-') AS text"
        )
        blocks = blocks.union(spark.range(-n_blocks, 0).selectExpr("id", "'word'"))
        return (
            build_concatenated_passages(blocks, longest=20)
            .agg(F.max(F.length("text")))
            .first()[0]
        )

    assert get_max_passage_length(100) == get_max_passage_length(20_000) < 60


def test_text_folder_accepts_comma_separated_paths(spark, tmp_path):
    contents = {"a/1.txt": "ne fraktur", "a/2.txt": "en halb", "b.txt": "offe"}
    write_files(tmp_path, contents | {"c,d/e.txt": "offene fraktur"})
    foreground = FolderForeground(
        TextFolder(f"{tmp_path}/b.txt,{tmp_path}/a,{tmp_path}/a/1.txt")
    )
    score = run_scoring(
        spark, FolderBackground(TextFolder(f"{tmp_path}/c,d")), foreground, STOPS
    )
    expected = expected_folder_score(
        ["offe", "ne fraktur", "en halb", "ne fraktur"], ["offene fraktur"]
    )
    assert_same_rows(score, [(0, *expected)])
    assert_same_rows(
        foreground.describe(spark),
        [
            (0, "segment", line)
            for line in ("offe", "ne fraktur", "en halb", "ne fraktur")
        ]
        + [
            (0, "gap", gap)
            for gap in ("offene fraktur", "akturen halbne", "halbne fraktur")
        ],
    )


def test_each_folder_is_concatenated_independently(spark, tmp_path):
    contents = split_randomly(random_text(random.Random(6), 200), 29, seed=7)
    write_files(
        tmp_path, {f"f{n // 10}/{n % 10}.txt": text for n, text in enumerate(contents)}
    )
    foreground = EachFolderForeground(TextFolder(str(tmp_path)))
    scores = run_scoring(spark, model(spark, BACKGROUND), foreground, STOPS)
    expected = [
        (f"f{n}", *expected_folder_score(contents[10 * n :][:10], BACKGROUND))
        for n in range(3)
    ]
    assert_same_rows(scores, expected)
