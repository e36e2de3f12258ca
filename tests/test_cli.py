"""Tests for the command-line interface."""

import pytest

from phraselight import Match, ScoringOptions, StopList
from phraselight.cli import main
from phraselight.plans.inputs import OUTPUT_DIR_SETTING
from tests import brute_force
from tests.comparing import assert_same_rows


def test_scores_table_against_background_document(spark, tmp_path):
    texts = {4: "red fox und old dog", 9: "bold dogs bark"}
    rows = [(doc_id, text, "term") for doc_id, text in texts.items()]
    spark.createDataFrame(rows, "nr int, body string, term string").write.parquet(
        f"{tmp_path}/in"
    )
    (tmp_path / "stops.txt").write_text("und\n")
    main(
        f"score --documents {tmp_path}/in --columns nr body term --background-id 4 "
        f"--foreground-table --stop-list {tmp_path}/stops.txt --info-weight 2 --match normalized "
        f"--output {tmp_path}/out --format json".split()
    )
    stop_list = StopList.of("und")
    options = ScoringOptions(info_weight=2, match=Match.NORMALIZED)
    matches_by_id = {
        doc_id: brute_force.matches([text], [texts[4]], stop_list, options)
        for doc_id, text in texts.items()
    }
    assert_same_rows(
        spark.read.json(f"{tmp_path}/out").select("id", "n_phrases", "score"),
        [
            (doc_id, *brute_force.document_score(phrases))
            for doc_id, phrases in matches_by_id.items()
        ],
    )


def test_prints_phrases_for_inline_text(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("Offene Fraktur")
    args = [
        "--background-folder",
        str(tmp_path),
        "--foreground-text",
        "Knie und akute Arthrose",
    ]
    main(["score", "--phrases", *args])
    stdout = capsys.readouterr().out
    assert (
        "akute arthrose" in stdout
        and "offene fraktur" in stdout
        and "knie" not in stdout
    )


def test_reports_error_when_required_table_is_missing(capsys):
    with pytest.raises(SystemExit):
        main(["score", "--background-keywords", "--foreground-text", "x"])
    assert "--documents or --jdbc" in capsys.readouterr().err


def test_lists_and_runs_plans(spark, data_root, configure, tmp_path, capsys):
    main(["plans"])
    assert "derive_stop_lists" in capsys.readouterr().out

    configure(OUTPUT_DIR_SETTING, tmp_path)
    main(
        [
            "run",
            "derive_stop_lists",
            f"{data_root}/sf0.001",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    german_rows = (
        spark.read.parquet(f"{tmp_path}/result")
        .filter("lang = 'de'")
        .orderBy("rank")
        .collect()
    )
    (stop_list_path,) = tmp_path.glob("stop-lists-*/lang=de/*.txt")
    assert stop_list_path.read_text(encoding="utf-8").splitlines() == [
        row.token for row in german_rows
    ]
