"""Tests for license detection and inheritance from parent directories. All files are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from phraselight.llm import licenses
from phraselight.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from phraselight.llm.licenses import UNKNOWN, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    assert_no_python_or_cross_join,
    table,
    add_conflicting_columns,
)
from tests.shuffling import count_shuffled_rows

FILES = "doc_id bigint, path string, text string"
LICENSE_TEXTS = {
    name: text for name, text in sorted(TEMPLATES, key=lambda pair: len(pair[1]))
}


def format_as_comment(text):
    words = text.split()
    return "".join(
        f" * {' '.join(words[i : i + 9])}\n" for i in range(0, len(words), 9)
    )


def test_detects_licenses_in_headers_and_notices(spark):
    copyright_notice = "Copyright 2031 Example Ltd. All rights reserved.\n"
    expected = {
        **{
            f"/*\n{copyright_notice}{format_as_comment(text)} */\n\nint x;": name
            for name, text in LICENSE_TEXTS.items()
        },
        "Prose. " * 100_000 + "\nReleased under the MIT License.": "MIT",
        "Text. It is licensed under the GNU General Public License, version 2. More.": "GPL-2.0",
        "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": "CC-BY-NC-4.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        copyright_notice: ALL_RIGHTS_RESERVED,
        "You need permission and a driving license. The table is reserved.": None,
        "The pub is licensed under the local act.": None,
        "": None,
        None: None,
    }
    files_df = table(
        spark, [(i, f"{i}.c", text) for i, text in enumerate(expected)], FILES
    )
    result_df = scan_licenses(files_df)
    assert_same_rows(
        result_df.select("doc_id", "license"), enumerate(expected.values())
    )
    assert_no_python_or_cross_join(result_df)


def test_inherits_from_nearest_license_file(spark, at_scale):
    tree = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT", False, "LICENSE"),
        ("a.txt", None, "MIT", True, "LICENSE"),
        ("a.txt", None, "MIT", True, "LICENSE"),
        ("a.txt", "Licensed under the ISC License.", "ISC", False, "a.txt"),
        ("license.py", "print(1)", "MIT", True, "LICENSE"),
        ("lib/LICENSE-MIT", LICENSE_TEXTS["MIT"], "MIT", False, "lib/LICENSE-MIT"),
        (
            "lib/licence.md",
            LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            False,
            "lib/licence.md",
        ),
        ("./lib//deep/er/b.txt", "", "Apache-2.0", True, "lib/licence.md"),
        ("library/c.txt", "x", "MIT", True, "LICENSE"),
        ("lib/odd/COPYING", "Ask us first.", UNKNOWN, False, "lib/odd/COPYING"),
        ("lib/odd/d.txt", "x", UNKNOWN, True, "lib/odd/COPYING"),
        (None, "x", None, False, None),
    ]
    files_df = table(spark, [(None, path, text) for path, text, *_ in tree], FILES)
    result_df = scan_licenses(
        add_conflicting_columns(files_df, "license directory own file")
    )
    assert_same_rows(
        result_df.drop("doc_id", "similarity"), [(row[0], *row[2:]) for row in tree]
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": "license to copy and to sell",
        "B": "license to read",
        None: "x",
        "C": None,
    }
    text = "a license to copy to copy"

    def count_terms(passage):
        return Counter([*passage.split(), *pairwise(passage.split())])

    def vectorize(passage):
        doc_freqs = Counter(
            term for name in "AB" for term in count_terms(templates[name])
        )
        idf = {term: 1 + math.log(3 / (1 + n)) for term, n in doc_freqs.items()}
        weights = {
            t: (1 + math.log(n)) * idf.get(t, 1)
            for t, n in count_terms(passage).items()
        }
        return Counter(
            {t: w / math.hypot(*weights.values()) for t, w in weights.items()}
        )

    cosine = sum(
        weight * vectorize(templates["A"])[term]
        for term, weight in vectorize(text).items()
    )
    templates_df = table(spark, templates.items(), "license string, text string")
    result_df = scan_licenses(
        table(spark, [(1, "f", text)], FILES), templates_df, min_similarity=0.1
    )
    assert_same_rows(
        result_df.select("license", "similarity"), [("A", round(cosine, 9))]
    )


def find_best_licenses(passages, templates, min_similarity):
    """Yield the best (license, similarity) for each passage by scoring every template."""

    def count_terms(text):
        words = re.findall(r"[^\W_]+(?:\.[0-9]+)?", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freqs = Counter(
        t for _, t in {(name, t) for name, text in templates for t in count_terms(text)}
    )
    idf = {
        t: 1 + math.log((1 + len(dict(templates))) / (1 + n))
        for t, n in doc_freqs.items()
    }

    def vectorize(text):
        weights = {
            t: (1 + math.log(n)) * idf.get(t, 1) for t, n in count_terms(text).items()
        }
        return {t: w / math.hypot(*weights.values()) for t, w in weights.items()}

    template_vectors = [(name, vectorize(text)) for name, text in templates]
    for passage_vector in map(vectorize, passages):
        scores = [
            (n, round(sum(w * v.get(t, 0) for t, w in passage_vector.items()), 9))
            for n, v in template_vectors
        ]
        yield min(
            (score for score in scores if score[1] >= min_similarity),
            key=lambda score: (score[0] == ALL_RIGHTS_RESERVED, -score[1], score[0]),
            default=(None, None),
        )


@pytest.mark.parametrize(
    "templates, least",
    [
        (TEMPLATES, 0.7),
        ([("A", "Frei für jeden Zweck"), ("B", "Nur für Übungen 1.5 privat")], 0.3),
    ],
)
def test_detects_all_passages_meeting_similarity_threshold(spark, templates, least):
    texts = [
        "Available under CC BY-SA 4.0.",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "(c) 2020 Jane Doe, CC BY-NC 4.0",
        "Distributed under the GPLv3.",
        "ÜBUNGEN 1.5privat",
    ]
    rng = random.Random(5)
    for _, text in rng.choices(templates, k=600):
        words = text.replace(". ", " ").split()
        sampled_words = [
            word for word in words[rng.randrange(len(words)) :] if rng.random() < 0.9
        ]
        texts.append(rng.choice([" ", " * "]).join(sampled_words))
    expected = [
        (doc_id, *best)
        for doc_id, best in enumerate(find_best_licenses(texts, templates, least))
    ]
    assert 100 < sum(name is not None for _, name, _ in expected) < len(texts)

    files_df = table(
        spark, [(doc_id, "f", text) for doc_id, text in enumerate(texts)], FILES
    )
    result_df = scan_licenses(
        files_df, table(spark, templates, "license string, text string"), least
    )
    assert_same_rows(result_df.select("doc_id", "license", "similarity"), expected)


def test_handles_empty_input(spark):
    assert scan_licenses(table(spark, [], FILES)).collect() == []


def test_shuffles_passages_once_and_deduplicates_shared_header(spark, monkeypatch):
    header = "Released under the MIT License."
    rows = [
        (n, f"src/{n}.py", f"{header}\n\nPart {n} has the MIT License too")
        for n in range(200)
    ]
    original_term_frequencies = licenses._term_frequencies
    shuffled_row_counts = []

    def spy_term_frequencies(df):
        if "passage" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df, "text"))
        return original_term_frequencies(df)

    monkeypatch.setattr(licenses, "_term_frequencies", spy_term_frequencies)
    result_df = scan_licenses(table(spark, rows, FILES))
    assert_same_rows(
        result_df.select("doc_id", "license"), [(n, "MIT") for n in range(200)]
    )
    # The header yields two passages: a paragraph with the trailing period and a sentence without.
    assert shuffled_row_counts == [200 + 2]
