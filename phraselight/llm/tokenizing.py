"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from phraselight.llm.batches import (
    EncodedWords,
    cache_per_worker,
    release_unused_memory,
    split_words,
    text_slices,
)
from phraselight.llm.documents import select_id_and_text
from phraselight.operators.partitioning import spread

TOKEN = np.dtype("<u4")
"""Storage dtype of a token id. Decode an `ids` value with `numpy.frombuffer(ids, TOKEN)`."""

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_LIST = pa.list_(pa.uint32())
_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_PROBE = (
    " It's  A\ttest,\n\nüber 12 34 (Wörter) . . Größe. WHY? so! a: b;\r\n\x0b\x0cend "
)
_LATIN_LETTERS = "".join(
    char for char in map(chr, range(0x250)) if char.lower().isalpha()
)
_LATIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")
_CLOSING_MARKS = ".,:;!?"


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split only sequences longer than `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset within the
    document), `length` and `ids`. Every piece except a document's last has `capacity` tokens.
    A null or empty text yields only `end_id`. Each row is treated as a separate document, even if
    its id is null or duplicated.

    `tokenizer_file` is a JSON file in the `tokenizers` format. It is read only on the driver.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )
    get_encoder = cache_per_worker(
        spark, lambda: Encoder(Tokenizer.from_str(tokenizer_json.value))
    )
    eos_bytes = np.array([end_id], TOKEN).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                encoded = [
                    ids + eos_bytes for ids in get_encoder().encode(batch["text"][rows])
                ]
                yield release_unused_memory(
                    _split_into_pieces(batch["doc_id"][rows], encoded, capacity)
                )

    return spread(select_id_and_text(documents, id_column, text_column)).mapInArrow(
        tokenize_batches, _PIECES
    )


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    If the tokenizer splits on whitespace and discards it, a word's ids do not depend on context.
    Each distinct word is then encoded once and cached, which is several times faster. If the
    tokenizer is also case-insensitive and splits off punctuation, 'Word,' is looked up as 'word'
    and ',', and runs of letters are passed directly to the tokenizer's model. A probe text is
    encoded to detect which of these optimizations apply.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = {
            ord(letter): _normalize_letter(tokenizer, letter)
            for letter in _LATIN_LETTERS
        }
        self._forget()

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE, _LATIN_LETTERS, *added_tokens])
        words, expected = probe.split(), self._ids(probe)
        parts = " ".join(_normalize_words(pa.array(words)).to_pylist()).split()
        self._by_word = expected == [
            token_id for word in words for token_id in self._ids(word)
        ]
        self._by_part = expected == [
            token_id for part in parts for token_id in self._part_ids(part)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as packed bytes."""
        if not self._by_word:
            return [
                np.array(self._ids(text), TOKEN).tobytes() for text in texts.to_pylist()
            ]
        words = split_words(texts)
        parts = split_words(
            _normalize_words(words.distinct) if self._by_part else words.distinct
        )
        encoded = _concat_word_ids(
            words, _concat_word_ids(parts, self._word_ids(parts.distinct))
        )
        ids = encoded.values.to_numpy().astype(TOKEN, copy=False)
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(encoded.offsets.to_pylist())
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _part_ids(self, part: str) -> list[int]:
        if _LATIN_WORD.fullmatch(part):
            return [
                token.id
                for token in self._model.tokenize(part.translate(self._spellings))
            ]
        return self._ids(part)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        words = words.cast(self._known.type)
        # Building the hash table on this batch's words is cheaper than hashing the whole cache.
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        new_ids = map(
            self._part_ids if self._by_part else self._ids, uncached.to_pylist()
        )
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, _ID_LIST)]
        )
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST)


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
    normalized = (
        tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
    )
    if tokenizer.pre_tokenizer is None:
        return normalized
    return "".join(
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split off trailing punctuation: 'Word,' becomes 'word ,'.

    Only words made of Latin letters and at most one trailing punctuation mark are changed.
    """
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    stems = pc.ascii_lower(pc.ascii_rtrim(words, _CLOSING_MARKS))
    normalized = pc.binary_join_element_wise(
        stems, suffixes, pa.scalar(" ", words.type)
    )
    return pc.if_else(
        pc.is_in(suffixes, pa.array(["", *_CLOSING_MARKS])), normalized, words
    )


def _concat_word_ids(words: EncodedWords, ids: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ids of each text's words, given the `ids` of each distinct word."""
    word_ids = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(words.offsets), word_ids.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[bytes], capacity: int
) -> pa.RecordBatch:
    piece_bytes = capacity * TOKEN.itemsize
    row_indices, piece_indices, pieces = zip(
        *(
            (row_index, start // piece_bytes, ids[start : start + piece_bytes])
            for row_index, ids in enumerate(encoded)
            for start in range(0, len(ids), piece_bytes)
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(np.array(row_indices)),
            "piece": np.array(piece_indices, np.int32),
            "start": np.array(piece_indices, np.int64) * capacity,
            "length": [len(piece) // TOKEN.itemsize for piece in pieces],
            "ids": pa.array(pieces, pa.binary()),
        }
    )
