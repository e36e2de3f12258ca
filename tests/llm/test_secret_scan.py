"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from phraselight.llm import plans
from phraselight.llm.secret_scan import find_secrets, redact_secrets
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    assert_no_python_or_cross_join,
    documents,
    add_conflicting_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP" * 3
FAKE_SECRET_KEY = "MadeUp0/" * 5
HEX_DIGITS = "0123456789abcdef"

HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(8)
    fragments = [
        "token=",
        "Api_Key' : \"",
        "secret:",
        "ſecret=",
        "AKIA",
        "A1B2C3D",
        "abcdef01",
    ]
    fragments += ["user=", " ", "\n\n", "😀", "ä", "x" * 700]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    docs_df = documents(spark, enumerate(texts))
    spans_by_id = dict(find_secrets(docs_df).collect())
    redacted_by_id = dict(redact_secrets(docs_df, "#").collect())
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span)
            for span in spans_by_id[doc_id]
            if span.kind in HIGH_CONFIDENCE_RULES
        ] == find_high_confidence_spans(text)
        secret_offsets = {
            offset
            for span in spans_by_id[doc_id]
            for offset in range(span.start, span.end)
        }
        masked = "".join(
            "#" if offset in secret_offsets else char
            for offset, char in enumerate(text)
        )
        assert redacted_by_id[doc_id] == re.sub("#+", "#", masked)
    assert {span.kind for spans in spans_by_id.values() for span in spans} > set(
        HIGH_CONFIDENCE_RULES
    )


def test_low_confidence_matches_require_related_match_in_same_scope(spark, at_scale):
    url = "db://bob:pw1@db.example/x"
    expected = {
        "user=bob at https://a.example": [],
        f"pwd=hunter2 {FAKE_SECRET_KEY}": [],
        "user=bob\npwd=hunter2": [("user", "user=bob"), ("password", "pwd=hunter2")],
        "user=bob\n \npwd=hunter2": [],
        "user=bob\n[other]\npwd=hunter2": [],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": [
            ("key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"{FAKE_ACCESS_KEY_ID} {'a-long-name-' * 4}": [("access", FAKE_ACCESS_KEY_ID)],
        f"see {url}": [("endpoint", url), ("password", "bob:pw1")],
        f"host: a.test token={FAKE_SECRET_KEY}": [
            ("endpoint", "host: a.test"),
            ("assign", f"token={FAKE_SECRET_KEY}"),
        ],
        f"https://a.example {HEX_DIGITS}": [("hex", HEX_DIGITS)],
    }
    texts = list(expected)
    secrets_df = find_secrets(documents(spark, enumerate(texts)))
    for doc_id, spans in secrets_df.collect():
        assert [
            (kind, texts[doc_id][start:end]) for kind, start, end in spans
        ] == expected[texts[doc_id]]
    assert_no_python_or_cross_join(secrets_df)


def test_related_matches_are_linked_at_any_distance_within_scope(spark):
    # Fake credential block for this test.
    block = f"SecretAccessKey: {FAKE_SECRET_KEY}\nSessionToken: {'MadeUp1' * 100}\nAccessKeyId: {FAKE_ACCESS_KEY_ID}"
    filler = "\na line of notes" * 5000
    expected = {
        block: "SecretAccessKey: #\nSession#\nAccess#",
        f"{FAKE_ACCESS_KEY_ID}{filler} {FAKE_SECRET_KEY}": f"#{filler} #",
        f"{FAKE_ACCESS_KEY_ID}{filler}\n\n{FAKE_SECRET_KEY}": f"#{filler}\n\n{FAKE_SECRET_KEY}",
    }
    redacted_df = redact_secrets(documents(spark, enumerate(expected)), "#")
    assert_same_rows(redacted_df, enumerate(expected.values()))


def test_handles_null_empty_duplicate_and_large_documents(spark):
    dense_text = f"user=bob pwd=hunter2 {HEX_DIGITS} ü" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, HEX_DIGITS),
        (None, "x"),
        (5, HEX_DIGITS),
        (5, HEX_DIGITS),
        (5, "y"),
        (6, dense_text),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row spans covered document redacted"
    )
    counts_df = find_secrets(docs_df).selectExpr("doc_id", "size(spans)")
    assert_same_rows(
        counts_df, zip((doc_id for doc_id, _ in rows), [0, 0, 1, 0, 1, 1, 0, 60_000])
    )
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    redactions = {HEX_DIGITS: "#", dense_text: "# # # ü" * 20_000}
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, redactions.get(text, text)) for doc_id, text in rows],
    )


def test_redaction_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_document_secrets_counts_and_hashes_high_confidence_spans(spark, data_root):
    def summarize_spans(text):
        spans = find_high_confidence_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    rows = plans.read_table(spark, f"{data_root}/sf0.01", "documents").collect()
    result_df = plans.document_secrets(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        result_df, [(row.doc_id, *summarize_spans(row.text)) for row in rows]
    )
