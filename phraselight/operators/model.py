"""Language models: the word and phrase counts of a corpus, computed once and reused.

A model with `keys` holds a separate model for each value of those columns, which serve as join
keys for lookups. A null or unknown key resolves to the empty model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.functions.text import BREAK
from phraselight.operators import ngrams
from phraselight.operators.counts import link_counts
from phraselight.operators.hash_filter import HashFilter
from phraselight.operators.joins import LookupTable, lookup, row_bytes_sql
from phraselight.operators.partitioning import spread
from phraselight.options import DEFAULT_OPTIONS, ScoringOptions, Vocabulary
from phraselight.storage.scratch import materialize_and_aggregate, scratch_folder


class Counts:
    """A table of occurrence counts `n`, with one row per combination of `keys` and `terms`.

    The table is materialized and summarized on first use, in the scratch scope it was created in.
    Set `is_stored` if the DataFrame reads directly from an already materialized table.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        terms: Sequence[str],
        is_stored: bool = False,
        summary: Row | None = None,
    ):
        self.keys = list(keys)
        self.terms = list(terms)
        self._source = df.select(*keys, *terms, "n")
        self._is_stored = is_stored
        self._known_summary = summary
        self._folder = scratch_folder(df.sparkSession)

    @property
    def rows(self) -> DataFrame:
        return self._source if self._is_stored else self._written[0]

    @property
    def table(self) -> LookupTable:
        return LookupTable(self.rows, self._summary.size_bytes)

    def pooled(self, keys: Sequence[str] = ()) -> Counts:
        """Roll up the counts to the given keys, summing over all other keys."""
        aggregated = self._source.groupBy(*keys, *self.terms).agg(F.sum("n").alias("n"))
        return Counts(aggregated, keys, self.terms)

    def recurring(self) -> Counts:
        """Return the counts of terms that occur more than once, a small fraction of all terms."""
        return Counts(
            self.rows.filter(F.col("n") > 1), self.keys, self.terms, is_stored=True
        )

    def attach(
        self,
        df: DataFrame,
        output_col: str,
        terms: Sequence[str] | None = None,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Look up each row's count and add it as `output_col`, defaulting to 0.

        `terms` names the term columns of `df`, and `sample` is passed to `lookup`.
        """
        join_keys = [*self.keys, *(terms or self.terms)]
        return lookup(
            df, self.table.renamed(*join_keys, output_col), join_keys, sample=sample
        ).fillna(0, [output_col])

    def attach_totals(
        self, df: DataFrame, distinct_col: str, total_col: str
    ) -> DataFrame:
        """Add the distinct term count as `distinct_col` and total occurrences as `total_col`."""
        if not self.keys:
            values = {
                distinct_col: self._summary.n_terms,
                total_col: self._summary.n_occurrences,
            }
            return df.withColumns(
                {name: F.lit(n).cast("bigint") for name, n in values.items()}
            )
        totals = self._totals_by_key.renamed(*self.keys, distinct_col, total_col)
        return lookup(df, totals, self.keys).fillna(0, [distinct_col, total_col])

    @property
    def word_lengths(self) -> list[int]:
        """Distinct word lengths in bytes. The list is short: n lengths need n * n / 2 bytes of text."""
        return sorted(set(self._summary.word_lengths))

    @property
    def digest(self) -> int:
        """A checksum of all terms and counts."""
        return self._summary.digest

    @cached_property
    def word_filter(self) -> HashFilter:
        """A membership filter on the `xxhash64` of the words in the terms.

        It is shared across keys, so it grows with the vocabulary and not with the number of models.
        """
        hashes = self.rows.select(F.explode(F.array(*map(F.xxhash64, self.terms))))
        return HashFilter.of(
            hashes, self._summary.n_terms * len(self.terms), self._folder
        )

    @cached_property
    def common(self) -> DataFrame:
        """The most frequent rows, with a broadcast hint. They account for most lookup hits."""
        return self.table.commonest("n")

    def keep_likely(self, df: DataFrame) -> DataFrame:
        """Filter out most rows whose keys and terms are not in this table, without a shuffle."""
        join_keys = [*self.keys, *self.terms]
        # Equal values only have equal hashes if their data types match.
        if df.select(join_keys).dtypes != self.rows.select(join_keys).dtypes:
            return df
        return self._row_filter.keep(df, F.xxhash64(*join_keys))

    @cached_property
    def _row_filter(self) -> HashFilter:
        hashes = self.rows.select(F.xxhash64(*self.keys, *self.terms))
        return HashFilter.approximate(hashes, self._summary.n_terms, self._folder)

    @cached_property
    def _written(self) -> tuple[DataFrame, Row]:
        aggregates = _summary_aggregates(self._source, self.terms)
        return materialize_and_aggregate(self._source, aggregates, self._folder)

    @cached_property
    def _summary(self) -> Row:
        if not self._is_stored:
            return self._written[1]
        df = self._source
        return (
            self._known_summary or df.agg(*_summary_aggregates(df, self.terms)).first()
        )

    @cached_property
    def _totals_by_key(self) -> LookupTable:
        totals = self.rows.groupBy(*self.keys).agg(
            F.count("*").alias("n_terms"), F.sum("n").alias("n_occurrences")
        )
        upper_bound_table = LookupTable(totals, self._summary.size_bytes)
        return (
            upper_bound_table
            if upper_bound_table.is_small
            else LookupTable.of(totals, self._folder)
        )


def _summary_aggregates(counts: DataFrame, terms: Sequence[str]) -> list[Column]:
    """Build the summary statistics for `Counts`, excluding n-grams that end in a BREAK."""

    def null_if_incomplete(value: str) -> str:
        return f"IF({terms[-1]} != '{BREAK}', {value}, NULL)"

    row_hash = f"xxhash64({', '.join(f'`{name}`' for name in counts.columns)})"
    lengths = (
        f"collect_set({null_if_incomplete(f'octet_length({term})')})" for term in terms
    )
    return [
        F.expr(f"count({null_if_incomplete('n')}) AS n_terms"),
        F.expr(f"coalesce(sum({null_if_incomplete('n')}), 0) AS n_occurrences"),
        F.expr(
            f"coalesce(sum({null_if_incomplete(row_bytes_sql(counts))}), 0) AS size_bytes"
        ),
        F.expr(f"concat({', '.join(lengths)}) AS word_lengths"),
        F.expr(f"coalesce(bit_xor({null_if_incomplete(row_hash)}), 0) AS digest"),
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Word counts, phrase counts and the stop list used to compute them.

    Any text scored against a model is processed with that model's stop list.
    """

    words: Counts
    phrases: Counts
    stop_list: StopList

    @classmethod
    def count(
        cls, texts: DataFrame, stop_list: StopList, phrase_size: int = 2
    ) -> LanguageModel:
        """Build a model from `text`, keyed by the other columns. Phrases never span rows."""
        ngram_counts = link_counts(
            ngrams.word_arrays(spread(texts), stop_list), phrase_size
        )
        return cls.from_links(ngram_counts, ngrams.key_columns(texts), stop_list)

    @classmethod
    def from_links(
        cls,
        ngram_counts: DataFrame,
        keys: Sequence[str],
        stop_list: StopList,
        is_stored: bool = False,
    ) -> LanguageModel:
        """Build a model from `link_counts` output, materializing it first unless `is_stored`."""
        terms = [name for name in ngram_counts.columns if name not in (*keys, "n")]
        summary = None
        if not is_stored:
            ngram_counts, summary = materialize_and_aggregate(
                ngram_counts, _summary_aggregates(ngram_counts, terms)
            )
        words = ngram_counts.groupBy(*keys, F.col("w1").alias("word")).agg(
            F.sum("n").alias("n")
        )
        phrases = ngram_counts.filter(ngrams.is_phrase(terms))
        return cls(
            Counts(words, keys, ["word"]),
            Counts(phrases, keys, terms, is_stored=True, summary=summary),
            stop_list,
        )

    @property
    def keys(self) -> list[str]:
        return self.phrases.keys

    def settings(self, options: ScoringOptions = DEFAULT_OPTIONS) -> dict[str, object]:
        """Return all settings that affect scores against this model, for `save_or_validate_settings`."""
        uses_words = options.vocabulary is Vocabulary.WORDS
        return {
            "stop_list": self.stop_list.to_json(),
            "background": [self.phrases.digest, uses_words and self.words.digest],
            "options": options.to_json(),
        }

    def pooled(self, keys: Sequence[str] = ()) -> LanguageModel:
        """Roll up the model to the given keys, without rescanning the texts."""
        return LanguageModel(
            self.words.pooled(keys), self.phrases.pooled(keys), self.stop_list
        )
