"""End-to-end pipeline tests on a synthetic corpus of known cases. The credential in it is fake."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from phraselight.llm.plans import tokenizer_file
from phraselight.llm.tokenizing import TOKEN
from tests.comparing import assert_same_rows
from tests.llm.helpers import (
    replace_random_words,
    table,
    add_conflicting_columns,
    words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(10)
ARTICLE, ITEM = words(RNG, 200), words(RNG, 30)
LONG_TEXT = " ".join(words(RNG, 50_000))
TEXTS = [
    (1, " ".join(ARTICLE)),
    (2, " ".join(ARTICLE)),
    (3, " ".join(replace_random_words(RNG, ARTICLE, 2))),
    (4, "see " + " ".join(replace_random_words(RNG, ITEM, 2))),
    (5, "the token=MadeUpMadeUp1 leaked"),
    (6, None),
    (7, ""),
    (8, "123 ?!"),
    (9, "a repeated row"),
    (9, "a repeated row"),
    (10, LONG_TEXT),
]
ROWS = [(doc_id, text, "en", "web", -1) for doc_id, text in TEXTS] + [
    (None, "no id", None, None, None)
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = add_conflicting_columns(
        table(spark, ROWS, DOCUMENTS_SCHEMA), "row score spans length ids"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, " ".join(ITEM))], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_each_stage_and_preserves_schema(spark, data_dir, monkeypatch):
    inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, data_dir).orderBy("piece").collect()

    expected_ids = (
        [1, 2, 3, 4, 5, 9, 9, 10],
        [1, 4, 5, 9, 10],
        [1, 5, 9, 10],
        [1, 5, 9, 10],
    )
    for docs_df, doc_ids in zip(inputs[1:], expected_ids, strict=True):
        assert docs_df.dtypes == inputs[0].dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in [*doc_ids, None]]
        )
    assert_same_rows(
        inputs[-1].filter("n_chars > 0").select("doc_id", "n_chars"), [(5, 21)]
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {**dict(TEXTS), 5: "the [REDACTED] leaked", None: "no id"}
    assert {piece.doc_id for piece in pieces} == {*expected_ids[-1], None}
    for doc_id in [*expected_ids[-1], None]:
        token_ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == doc_id), TOKEN
        ).tolist()
        assert token_ids == [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert (
        stage(
            spark, spark.createDataFrame([], DOCUMENTS_SCHEMA).limit(0), data_dir
        ).collect()
        == []
    )


def test_language_filter_passes_through_unlabelled_corpus(spark, data_dir):
    unlabelled_df = table(spark, ROWS[-1:], DOCUMENTS_SCHEMA)
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, data_dir), ROWS[-1:]
    )
