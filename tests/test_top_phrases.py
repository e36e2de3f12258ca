"""Tests for selecting the top-k phrases without scoring every phrase. All texts are synthetic."""

import random

from phraselight import LanguageModel, ScoringOptions, StopList
from phraselight.functions.measures import ranking_order
from phraselight.operators.ordering import top_rows
from phraselight.operators.phrase_scores import score_foreground_phrases, top_phrases
from tests.comparing import assert_same_rows
from tests.shuffling import count_shuffled_rows


def test_top_phrases_prunes_candidates_before_shuffle(spark, at_scale):
    rng = random.Random(4)
    rows = [(g, " ".join(f"w{rng.randrange(900)}" for _ in range(4000))) for g in "ab"]
    rows += [
        (g, f"{g}{n} x{n}") for g in "ab" for n in range(8) for _ in range(20 + n // 2)
    ]
    # This group's top phrase is less frequent than 900 others whose words occur independently.
    rows += [("c", f"u{i} u{j}") for i in range(30) for j in range(30)] * 6
    rows += [("c", "fixed expression")] * 5 + [("d", "only pair")]
    foreground = LanguageModel.count(
        spark.createDataFrame(rows, ["group", "text"]), StopList()
    )
    background = foreground.pooled()
    options = ScoringOptions(leave_out=True)

    actual_df = top_phrases(foreground, background, 3, options)
    assert count_shuffled_rows(actual_df, "fg_count") < 5000
    scored_df = score_foreground_phrases(foreground, background, options)
    expected_df = top_rows(
        scored_df, ranking_order("score", "phrase"), 3, ["group"]
    ).select(actual_df.columns)
    assert_same_rows(actual_df, expected_df.collect())
    assert ("fixed expression", 1) in {
        (row.phrase, row["rank"]) for row in actual_df.collect()
    }
