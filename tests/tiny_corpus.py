"""A synthetic corpus small enough to compute each plan's expected output in plain Python."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from phraselight import StopList
from tests.feeds import fetch

RNG = random.Random(21)
STOP_LINES = ["und dort", "der"]
STOPS = StopList.of(STOP_LINES)
_WORDS = "knie gelenk offene halboffene fraktur frakturen akute Akute Knie und ort er rot".split()
_BOILERPLATE_TEXT = "eins zwei drei vier fünf sechs sieben acht neun"


def _random_text(num_words, words=_WORDS):
    separators = [" "] * 9 + [". ", "! ", ", ", "\n"]
    return "".join(RNG.choice(words) + RNG.choice(separators) for _ in range(num_words))


_TEXTS = [_random_text(RNG.randint(2, 40)) for _ in range(30)] + [
    None,
    "",
    "und",
    "nur hier",
]
_TEXTS += [
    f"{_random_text(3)}{_BOILERPLATE_TEXT} und ha ha ha ha und {_random_text(3)}"
    for _ in range(5)
]
DOCUMENTS = dict(enumerate(_TEXTS, 1))
KEYWORDS = {doc_id: RNG.choice(["a", "a", "B", "", None]) for doc_id in DOCUMENTS}
FOLDERS = {
    name: [_random_text(25) for _ in range(3)]
    for name in ("general", "inbox", "topic_01")
}
SAVED_TEXTS = {
    "baseline": _random_text(60),
    "brief": "akute fraktur und eins zwei",
    "draft": "",
}
FEED = [
    fetch(
        key,
        RNG.choice([1, 2, 99, None]),
        _random_text(9),
        RNG.choice([0, 1, 2, None]),
        key % 7 == 0,
    )
    for key in range(30)
]
LABELS = [
    (
        RNG.randint(1, 31),
        " ".join(RNG.choices(_WORDS, k=2)),
        "r",
        RNG.choice([True, False, None]),
    )
    for _ in range(900)
]
RATINGS = [
    (RNG.randint(1, 45), RNG.choice("rs"), RNG.choice([0, 3, None])) for _ in range(60)
]
_MANY_WORDS = [f"w{index}" for index in range(75)]
MULTILINGUAL = [
    (
        doc_id,
        _random_text(150, _MANY_WORDS),
        RNG.choice(["de", None]),
        RNG.choice(["x", "y", None]),
    )
    for doc_id in range(20)
]

TABLES = {
    "crawl_docs": [
        (doc_id, text, KEYWORDS[doc_id]) for doc_id, text in DOCUMENTS.items()
    ],
    "crawl_feed": FEED + FEED[:5],
    "text_files": [
        (f"{name}/{index}.txt", name, body)
        for name, bodies in FOLDERS.items()
        for index, body in enumerate(bodies)
    ],
    "score_requests": [
        (
            request_id,
            _random_text(12),
            kind,
            1 + request_id % 2,
            "inbox",
            _random_text(12),
        )
        for request_id, kind in enumerate(
            ["keywords", "document", "files", "text", "other"] * 2
        )
    ],
    "phrase_labels": LABELS,
    "doc_ratings": RATINGS,
    "stop_lines": list(enumerate(STOP_LINES, 1)),
    "saved_texts": list(SAVED_TEXTS.items()),
    "documents": MULTILINGUAL,
}


def write_tiny_tables(sample_dir: str, output_dir: Path) -> None:
    for name, rows in TABLES.items():
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
