"""Filter out rows that cannot match in a join before they are shuffled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.operators.joins import HASH_ROW_BYTES, fits_broadcast
from phraselight.storage.scratch import materialize, materialize_and_aggregate

_BITS_PER_HASH = 16
_WORDS_PER_BLOCK = 64
_MAX_BLOCKS = (64 << 20) // (8 * _WORDS_PER_BLOCK)

# The low 24 bits of a hash select four bits within a 64-bit word; the rest select the word.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))" for i in range(4)
)
_WORD_INDEX_SQL = f"int(pmod(shiftright(_hash, 24), {_WORDS_PER_BLOCK}))"


@dataclass(frozen=True)
class HashFilter:
    """A broadcastable membership filter for any number of 64-bit hashes.

    The filter is exact if the hashes fit within the broadcast limit. Otherwise it is a Bloom filter
    of at most 64 MiB, which allows false positives and must be followed by an exact join.
    """

    _rows: DataFrame
    _n_blocks: int | None = None

    @classmethod
    def of(
        cls, hashes: DataFrame, at_most: int, folder: str | None = None
    ) -> HashFilter:
        """Build a filter from a single-column DataFrame with up to `at_most` distinct values."""
        spark = hashes.sparkSession
        hashes = hashes.toDF("_hash").distinct()
        if not fits_broadcast(spark, at_most * HASH_ROW_BYTES):
            aggregates = [F.count("*").alias("n")]
            hashes, (at_most,) = materialize_and_aggregate(hashes, aggregates, folder)
        if fits_broadcast(spark, at_most * HASH_ROW_BYTES):
            return cls(hashes)
        return cls.approximate(hashes, at_most, folder)

    @classmethod
    def approximate(
        cls, hashes: DataFrame, at_most: int, folder: str | None = None
    ) -> HashFilter:
        """Like `of`, but always build a Bloom filter, which takes a twentieth of the space."""
        hashes = hashes.toDF("_hash")
        n_blocks = min(
            at_most * _BITS_PER_HASH // (64 * _WORDS_PER_BLOCK) + 1, _MAX_BLOCKS
        )
        dense_words_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), i -> coalesce(words[i], 0))"
        blocks = (
            hashes.groupBy(
                _block(n_blocks).alias("_block"), F.expr(f"{_WORD_INDEX_SQL} AS word")
            )
            .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS bits"))
            .groupBy("_block")
            .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
            .selectExpr("_block", f"{dense_words_sql} AS _words")
        )
        return cls(materialize(blocks, folder), n_blocks)

    @property
    def is_exact(self) -> bool:
        return self._n_blocks is None

    def keep(self, df: DataFrame, hash_column: Column) -> DataFrame:
        """Return the rows whose `hash_column` value may be in the set."""
        probes = df.withColumn("_hash", hash_column)
        table = F.broadcast(self._rows)
        if self.is_exact:
            return probes.join(table, "_hash", "semi").drop("_hash")
        joined = probes.withColumn("_block", _block(self._n_blocks)).join(
            table, "_block"
        )
        return joined.filter(
            f"(~_words[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL})) = 0"
        ).select(df.columns)


def _block(n_blocks: int) -> Column:
    return F.expr(f"pmod(shiftright(_hash, 30), {n_blocks})")
