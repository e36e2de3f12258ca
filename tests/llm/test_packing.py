"""Tests for tokenization, packing plans and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from phraselight.llm import plans, tokenizing
from phraselight.llm.packing import assemble_sequences, pack_pieces
from phraselight.llm.patterns import fit_repeats, enumerate_full_patterns, plan_patterns
from phraselight.llm.tokenizing import TOKEN, Encoder, token_pieces
from tests.comparing import assert_same_rows
from tests.llm.helpers import documents, table, add_conflicting_columns

# Synthetic, deliberately garbled test text.
ALPHABET = [
    *"aaAAéb'st..,      \t\n\r\x0b\x0c\x1c\x85\xa0\u2028\u0301ΣςİßJ\u030c1.,😀語\x00"
]
ALPHABET.append("<|endoftext|>")
RANDOM_TEXTS = [
    "".join(random.Random(size).choices(ALPHABET, k=size)) for size in range(0, 400, 4)
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(plans.tokenizer_file())


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), np.array(
                piece, TOKEN
            ).tobytes()


def count_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer)
    for texts in ([""], RANDOM_TEXTS[:20], RANDOM_TEXTS[10:], RANDOM_TEXTS[:30]):
        encoded = [
            np.frombuffer(ids, TOKEN).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_enumerates_all_exact_fit_patterns_for_observed_lengths():
    histogram = np.bincount([1, 2, 4, 5, 6, 9, 11, 12], minlength=13)
    triples = combinations_with_replacement([12, 11, 9, 6, 5, 4, 2, 1, 0], 3)
    expected = [list(triple) for triple in triples if sum(triple) == 12]
    assert sorted(enumerate_full_patterns(histogram).T.tolist()) == sorted(expected)


def test_pattern_fitting_uses_fewer_sequences_than_best_fit():
    """Best-fit packing alone pairs lengths 51 and 27 and needs 1,100 sequences."""
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    patterns = enumerate_full_patterns(histogram)
    repeats = dict(
        zip(map(tuple, patterns.T.tolist()), fit_repeats(patterns, histogram))
    )
    assert repeats[51, 26, 23] >= 600
    assert (
        sum(pattern.repeats for group in plan_patterns(histogram) for pattern in group)
        <= 950
    )


@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize("typical", [20, 500, 700])
def test_plan_assigns_each_piece_once_with_low_padding(typical, scale):
    rng = np.random.default_rng(1)
    lengths = rng.lognormal(np.log(typical), 0.9, 20_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * scale
    patterns = [pattern for group in plan_patterns(histogram) for pattern in group]
    assigned_counts = Counter()
    for runs, repeats in patterns:
        assert sum(length * count for length, count in runs) <= 2048
        for length, count in runs:
            assigned_counts[length] += count * repeats
    assert [assigned_counts[length] for length in range(2049)] == histogram.tolist()
    assert (
        sum(pattern.repeats for pattern in patterns)
        <= 1.005 * lengths.sum() * scale / 2048 + 1
    )


def test_packing_round_trips_token_ids_for_edge_case_documents(spark, tokenizer):
    rows = [
        *enumerate(RANDOM_TEXTS),
        (None, "no id"),
        (-1, None),
        (-2, " "),
        (-3, "a " * 31),
    ]
    rows += [(-4, "a " * 32), (-5, "long text " * 50_000), *[(-6, "same row")] * 3]
    pieces_df = token_pieces(
        add_conflicting_columns(documents(spark, rows), "ids"),
        plans.tokenizer_file(),
        32,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "offset rank row slice"), 32
    )
    expected = list(expected_pieces(tokenizer, rows, 32))
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert {row["rank"] for row in packed_rows} == {"old rank"}

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_contiguous_sequences(packed_rows, 32)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[4]) for piece in expected])


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            token_pieces(documents(spark, []), plans.tokenizer_file())
        ).collect()
        == []
    )
    pieces_df = table(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)


def test_sample_corpus_packing_is_near_optimal(spark, data_root, tokenizer):
    data_dir = f"{data_root}/sf0.001"
    rows = (
        plans.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(tokenizer, rows, 2048)
    ]
    packed_rows = plans.packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_contiguous_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
