"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are never shuffled. Training sums per-task n-gram counts, and prediction broadcasts the small
log-probability matrix.

Naive Bayes alone is overconfident on any long text, even one in an unseen script. The top
language's probability is therefore penalized if the text's scripts fit it worse than chance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.llm.batches import lengths_to_offsets, text_slices
from phraselight.llm.documents import select_id_and_text, text_or_empty
from phraselight.operators.partitioning import spread

UNDETERMINED = "und"

MAX_MODEL_CELLS = 1 << 25
"""Limit on languages times buckets. Caps the collected and broadcast matrix at 128 MiB."""

_BLOCK_CELLS = 1 << 18
_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Prior log-odds that a text is in a known language. About 15 letters in unseen scripts cancel it.
_CHANCE_MARGIN = 10

# Covers the Basic Multilingual Plane: lowercases letters and marks, and maps the rest to a space.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


@dataclass(frozen=True)
class NgramHasher:
    """Maps the 1- to `max_order`-grams of letters and word boundaries to 2 ** `bits` buckets."""

    max_order: int = 4
    bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    @property
    def blank_buckets(self) -> np.ndarray:
        """The buckets of whitespace-only n-grams, which carry no language signal."""
        return next(self._blocks(np.full(self.max_order, _SPACE, np.uint32), 1))[
            1
        ].ravel()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the occurrences of each bucket across all texts."""
        counts = np.zeros(self.n_buckets, np.int64)
        for rows in text_slices(texts, _SLICE_BYTES):
            for _, buckets in self._blocks(
                self._characters(texts[rows])[0], _BLOCK_CELLS
            ):
                counts += np.bincount(buckets.ravel(), minlength=self.n_buckets)
        counts[self.blank_buckets] = 0
        return counts

    def multiply(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' sparse bucket counts by a dense matrix with one row per bucket."""
        product = np.zeros((len(texts), matrix.shape[1]))
        for rows in text_slices(texts, _SLICE_BYTES):
            characters, text_offsets = self._characters(texts[rows])
            for start, buckets in self._blocks(
                characters, _BLOCK_CELLS // matrix.shape[1] + 1
            ):
                first = text_offsets.searchsorted(start, "right") - 1
                stop = text_offsets.searchsorted(start + buckets.shape[1])
                terms = sum(
                    matrix.take(order_buckets, axis=0) for order_buckets in buckets
                )
                boundaries = (text_offsets[first:stop] - start).clip(0)
                product[rows][first:stop] += np.add.reduceat(
                    terms.astype(np.float64), boundaries
                )
        return product

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, case-folded code points and each text's start offset.

        Texts are padded with spaces so that no n-gram spans two of them.
        """
        padding = " " * self.max_order
        strings = texts.to_pylist()
        codes = np.frombuffer(
            padding.join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )[:-1]
        folded = np.where(
            codes < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(codes, mode="clip"),
            codes,
        )
        return (
            folded,
            lengths_to_offsets([len(text) + len(padding) for text in strings])[:-1],
        )

    def _blocks(
        self, characters: np.ndarray, block_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's start offset and its buckets, indexed by n-gram order and position."""
        n_positions = len(characters) - self.max_order + 1
        for start in range(0, n_positions, block_size):
            state = np.zeros(min(block_size, n_positions - start), np.uint32)
            buckets = np.empty((self.max_order, len(state)), np.intp)
            for order in range(self.max_order):
                state ^= state >> 15
                state += characters[start + order :][: len(state)]
                state *= _HASH_MULTIPLIER
                buckets[order] = state >> (32 - self.bits)
            yield start, buckets


class _ScriptHasher(NgramHasher):
    """Maps each letter to its range of 128 code points, as a proxy for its Unicode script.

    The last bucket holds spaces and all out-of-range code points, such as emoji.
    """

    def _blocks(
        self, characters: np.ndarray, block_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        last_bucket = self.n_buckets - 1
        for start in range(0, len(characters), block_size):
            codes = characters[None, start : start + block_size].astype(np.intp)
            yield start, np.where(
                codes == _SPACE, last_bucket, np.minimum(codes >> 7, last_bucket)
            )


_SCRIPT_HASHER = _ScriptHasher(max_order=1, bits=9)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier. `log_likelihood` has one row per bucket and one column per language.

    `familiarity` has one row per script: the log-ratio of a 50/50 mixture of the language's script
    distribution and a uniform baseline to the baseline alone. A letter in a typical script is thus
    strong evidence for a language, while one in an unseen script is weak evidence against it.
    """

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    familiarity: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        hasher: NgramHasher = NgramHasher(),
        smoothing: float = 0.1,
        label_column: str = "lang",
        text_column: str = "text",
    ) -> LanguageIdentifier:
        """Fit the model on the full text of every labelled row, including duplicate rows.

        A null or empty text only contributes to its language's prior. With no labelled rows, the
        model has no languages. Raises ValueError if languages times buckets exceeds
        `MAX_MODEL_CELLS`.
        """
        label = F.col(label_column).cast("string").alias("lang")
        labelled = documents.select(
            label, text_or_empty(text_column).alias("text")
        ).dropna()
        max_languages = MAX_MODEL_CELLS // hasher.n_buckets
        doc_counts = dict(
            labelled.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"More than {max_languages} languages need a hasher with fewer bits."
            )
        languages = tuple(doc_counts)
        ngram_counts, script_counts = _bucket_counts(
            labelled, languages, [hasher, _SCRIPT_HASHER]
        )

        # Skip buckets unseen in training: they would only favour the language with the least text.
        is_seen = ngram_counts.any(axis=1)
        smoothed = ngram_counts[is_seen] + smoothing
        log_likelihood = np.zeros(ngram_counts.shape, np.float32)
        log_likelihood[is_seen] = np.log(smoothed / smoothed.sum(axis=0))
        log_prior = np.log(
            np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
        )

        ratio_to_uniform = (
            script_counts / script_counts.sum(axis=0).clip(1) * _SCRIPT_HASHER.n_buckets
        )
        script_log_ratio = np.log((ratio_to_uniform + 1) / 2)
        script_log_ratio[_SCRIPT_HASHER.blank_buckets] = 0
        return cls(hasher, languages, log_prior, log_likelihood, script_log_ratio)

    def identify(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, most likely language `lang_pred` and its probability `score`.

        Texts are never truncated. A text that is null or has no letters gets 'und' and a score of
        0, as do all texts if the model has no languages. Ties go to the language that sorts first.
        A text almost entirely in an unseen script still gets a language, but with a score near 0.
        """
        texts = spread(select_id_and_text(documents, id_column, text_column))
        prediction = self.prediction(documents.sparkSession, F.col("text"))
        return texts.select("doc_id", prediction.alias("found")).select(
            "doc_id", "found.*"
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows whose identified language scores at least `min_score`, unchanged."""
        prediction = self.prediction(documents.sparkSession, text_or_empty(text_column))
        scored = documents.select(F.struct("*").alias("row"), prediction.alias("found"))
        is_identified = F.col("found.lang_pred") != UNDETERMINED
        return scored.filter(
            is_identified & (F.col("found.score") >= min_score)
        ).select("row.*")

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score` for a text column; see `identify`."""
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        matrices = spark.sparkContext.broadcast((self.log_likelihood, self.familiarity))
        hasher = self.hasher
        log_prior = self.log_prior
        labels = [*self.languages, UNDETERMINED]

        def predict(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            log_likelihood, script_log_ratio = matrices.value
            log_joint = hasher.multiply(texts, log_likelihood) + log_prior
            best_index, score = _most_likely_language(
                log_joint, _SCRIPT_HASHER.multiply(texts, script_log_ratio)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_index = np.where(has_letter, best_index, len(labels) - 1)
            columns = [pa.array(labels).take(label_index), pa.array(score * has_letter)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return F.arrow_udf(predict, "lang_pred string, score double")(text)


def _most_likely_language(
    log_joint: np.ndarray, script_log_ratio: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's argmax and its posterior, scaled by the script odds if they are below 1."""
    best_index = log_joint.argmax(axis=1)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    log_odds = script_log_ratio[np.arange(len(best_index)), best_index] + _CHANCE_MARGIN
    return best_index, posterior * np.exp(log_odds.clip(max=0))


def _bucket_counts(
    labelled: DataFrame, languages: tuple[str, ...], hashers: list[NgramHasher]
) -> list[np.ndarray]:
    """Return each hasher's bucket counts by language. A task emits each cell at most once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                batch_counts = np.concatenate(
                    [hasher.count(texts) for hasher in hashers]
                )
                totals[language] = totals.get(language, 0) + batch_counts
        for language, total in totals.items():
            buckets = np.flatnonzero(total)
            cells = buckets * len(languages) + languages.index(language)
            yield pa.record_batch({"cell": cells, "n": total[buckets]})

    partial_counts = spread(labelled).mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    end_offsets = np.cumsum([hasher.n_buckets for hasher in hashers])
    counts = np.zeros((end_offsets[-1], len(languages)))
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return np.vsplit(counts, end_offsets[:-1])
