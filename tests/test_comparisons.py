"""Tests for finding the closest folder with a large vocabulary. All texts are synthetic."""

from math import log

from phraselight import StopList
from phraselight.analysis.comparisons import find_closest_folders
from phraselight.operators.joins import BROADCAST_LIMIT_SETTING
from phraselight.operators.partitioning import TASK_TEXT_SETTING
from tests.comparing import assert_same_rows
from tests.shuffling import count_shuffled_rows


def test_common_words_are_not_shuffled_for_each_folder(spark, configure):
    common_words = " ".join(f"c{n}" for n in range(20))
    folder_texts = [
        " ".join([common_words, *(f"r{f}x{n}" for n in range(100))]) for f in range(6)
    ]
    folders = "abcdef"
    files = spark.createDataFrame(
        list(zip(folders, folder_texts)), "folder string, text string"
    )
    texts = [(n, f"{common_words} r{n % 6}x{n} unknown") for n in range(50)] + [
        (50, None),
        (51, "r2x1"),
    ]
    documents = spark.createDataFrame(texts, ["id", "text"])
    expected = find_closest_folders(documents, files, StopList()).collect()
    assert [row.folder for row in sorted(expected)[:50]] == [
        folders[n % 6] for n in range(50)
    ]

    configure(BROADCAST_LIMIT_SETTING, 20_000)
    result_df = find_closest_folders(documents, files, StopList())
    assert count_shuffled_rows(result_df, "id") < 10 * len(texts)
    assert_same_rows(result_df, expected)


def test_out_of_vocabulary_words_are_not_shuffled(spark, configure):
    file_rows = [
        (folder, " ".join(f"{folder}{n}" for n in range(300))) for folder in "ab"
    ]
    files = spark.createDataFrame(file_rows, "folder string, text string")
    unknown_words = " ".join(f"u{n}" for n in range(40))
    texts = [(n, f"{'ab'[n % 2]}{n} {unknown_words}") for n in range(50)]
    documents = spark.createDataFrame(texts, ["id", "text"])
    configure(BROADCAST_LIMIT_SETTING, 20_000)
    configure(TASK_TEXT_SETTING, 500)

    result_df = find_closest_folders(documents, files, StopList())
    assert count_shuffled_rows(result_df, "id") < 10 * len(texts)
    assert_same_rows(result_df, [(n, "ab"[n % 2], 1, log(900 / 2)) for n in range(50)])
