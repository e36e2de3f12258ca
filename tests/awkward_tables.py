"""Sample tables extended with edge cases: nulls, duplicates, ties and unusual text."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from phraselight.plans.inputs import SCHEMAS
from tests.feeds import fetch

LARGE_ID = 2**40
BOILERPLATE_TEXT = "eins zwei drei vier fünf sechs sieben acht neun zehn"

# All of these rows are synthetic test data.
EDGE_CASE_ROWS = {
    "crawl_docs": [
        (-5, None, None),
        (LARGE_ID, "", ""),
        (LARGE_ID + 1, " ?! – ", "Mixed Case "),
        (
            LARGE_ID + 2,
            "halboffene frakturen\r\nha ha ha\x0bHa\xa0ha 😀 ｚ",
            "mixed case",
        ),
        (LARGE_ID + 3, "x" * 3000 + " " + "y" * 3000, None),
        *((LARGE_ID + 10 + i, BOILERPLATE_TEXT, "banner") for i in range(6)),
    ],
    "crawl_feed": [
        *[fetch(LARGE_ID, LARGE_ID + 2, "ganz neue worte", day=3)] * 2,
        fetch(LARGE_ID + 1, LARGE_ID + 2, "ganz neue zeilen", day=3),
        fetch(LARGE_ID + 2, LARGE_ID + 2, None, day=1, delay=timedelta(days=50)),
        fetch(LARGE_ID + 3, None, "ganz neue worte"),
        fetch(LARGE_ID + 4, 1, "ganz neue worte", day=None),
        fetch(LARGE_ID + 5, LARGE_ID + 10, None, gone=True),
        fetch(LARGE_ID + 6, LARGE_ID + 99, "not found", gone=True),
        fetch(LARGE_ID + 7, LARGE_ID + 99, "Ganz neue Worte", day=90),
    ],
    "text_files": [
        ("general/Zz 1.txt", "general", "offene fraktur\rha ha\r\n\r\n"),
        ("inbox/zz 1.txt", "inbox", "eine halboff"),
        ("inbox/zz 2.txt", "inbox", ""),
        ("inbox/zz 3.txt", "inbox", "ene\n"),
        ("inbox/zz 4.txt", "inbox", " - "),
        ("inbox/zz 5.txt", "inbox", "Frak\ntur"),
        ("vacant/a.txt", "vacant", ""),
    ],
    "score_requests": [
        *[(LARGE_ID, "halboffene frakturen", "files", 1, "general", "x")] * 2,
        (LARGE_ID + 1, None, "keywords", None, None, None),
        (LARGE_ID + 2, "ha ha", "document", -5, None, None),
        (LARGE_ID + 3, "ha ha", "document", None, "general", None),
        (LARGE_ID + 4, "ha ha", "files", None, "vacant", None),
        (LARGE_ID + 5, "ha ha", "files", None, "General", None),
        (LARGE_ID + 6, "ha ha", "text", None, None, "ha ha"),
        (LARGE_ID + 7, "ha ha", "text", None, None, None),
    ],
    "phrase_labels": [
        *[(LARGE_ID + 2, "ha ha", "r1", True)] * 2,
        (LARGE_ID + 2, "ha ha", "r2", False),
        (LARGE_ID + 2, None, "r2", True),
        (LARGE_ID + 10, "eins zwei", "r1", None),
    ],
    "doc_ratings": [
        *[(LARGE_ID, "r1", 3)] * 2,
        (LARGE_ID, "r1", 0),
        (-5, "r1", None),
        (-6, "r1", 1),
    ],
    "documents": [
        (LARGE_ID, None, None, None),
        (LARGE_ID + 1, "ha ha", None, "src0"),
        (-1, BOILERPLATE_TEXT, "de", None),
    ],
}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
