"""Tests for data sources: text folders, stop lists and database tables."""

import pytest

from phraselight import TextFolder, bundled_stop_list, read_stop_list
from phraselight.sources import stop_lists
from phraselight.sources.documents import DocumentColumns, filter_by_id
from phraselight.sources.text_files import unpack_files
from tests.comparing import assert_same_rows


def test_text_folder_reads_by_file_and_by_line(spark, tmp_path):
    root = tmp_path / "my texts+1"
    (root / "deep").mkdir(parents=True)
    (root / "deep" / "Ä b%20.txt").write_bytes("﻿eins\r\nzwei\rdrei".encode())
    (root / "top.txt").write_text("vier\n")
    (root / ".hidden").write_text("no")
    folder = TextFolder(str(root))
    assert_same_rows(
        folder.files(spark),
        [("deep/Ä b%20.txt", "deep", "eins\r\nzwei\rdrei"), ("top.txt", "", "vier\n")],
    )
    assert {row.text for row in folder.lines(spark).collect()} == {
        "eins",
        "zwei",
        "drei",
        "vier",
    }


def test_blocks_preserve_order_of_files_split_across_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    lines = {name: [f"{name}{i}" for i in range(3000)] for name in ("B", "a")}
    for name, content in lines.items():
        (tmp_path / f"{name}.txt").write_bytes("\r\n".join(content).encode())
    blocks = sorted(TextFolder(str(tmp_path)).blocks(spark).collect())
    assert max(len(block.text) for block in blocks) < 2000
    assert (
        "\n".join(block.text for block in blocks).split("\n") == lines["B"] + lines["a"]
    )


def test_unpack_files_round_trips_unsafe_file_names(spark, tmp_path):
    files = [
        ("inbox/A b+c.txt", "inbox", "eins"),
        ("../../outside.txt", "..", "zwei"),
        ("_hidden.txt", "_private", "﻿drei"),
        (".txt", "", "vier"),
        ("a=b/c:d*[1]%41.gz", "a=b", "fünf 😀"),
        ("lang/" + "ü" * 150, "x" * 200, "sechs"),
    ]
    files_df = spark.createDataFrame(files, ["file_path", "folder", "text"])
    unpack_files(files_df, str(tmp_path / "un packed"))
    folder = unpack_files(files_df, str(tmp_path / "un packed"))
    assert_same_rows(folder.files(spark), files)
    assert_same_rows(folder.lines(spark), files)
    assert [path.name for path in tmp_path.iterdir()] == ["un packed"]


def test_stop_lists_load_entries_and_enforce_size_limit(spark, tmp_path, monkeypatch):
    path = tmp_path / "stops.txt"
    path.write_text("und\n\n für  UND\nund\tz.b.\r\n", encoding="utf-8")
    assert read_stop_list(spark, str(path)).entries == ("UND", "für", "und", "z.b.")
    assert "und" in bundled_stop_list("german").entries
    monkeypatch.setattr(stop_lists, "MAX_STOP_WORDS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        read_stop_list(spark, str(path))


PAGES = [
    (-(2**63), None, None),
    (2**63 - 1, "Größe\r\n😀 " * 20_000, " Mixed "),
    *((doc_id, "same", "") for doc_id in range(400)),
]
