"""Column expressions for scoring and ranking phrases.

Phraseness and informativeness are the pointwise Kullback-Leibler divergences proposed by Tomokiyo
and Hurst (ACL Workshop on Multiword Expressions, 2003).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DIGITS = 9


def add_one_probability(
    count_column: str, vocab_size_column: str, total_column: str
) -> Column:
    """Return the Laplace-smoothed probability of a term."""
    return (F.col(count_column) + 1) / (F.col(vocab_size_column) + F.col(total_column))


def pointwise_kl(p: Column, q: Column) -> Column:
    """Return one outcome's contribution to the KL divergence of model `p` from model `q`."""
    return p * F.log(p / q)


def weighted_score(
    phrase_weight: Column | float, info_weight: Column | float
) -> Column:
    """Return the weighted sum of the `phraseness` and `informativeness` columns."""
    return F.col("phraseness") * phrase_weight + F.col("informativeness") * info_weight


def round_significant(column: str) -> Column:
    """Round a column to RANKING_DIGITS significant digits.

    Rankings compare the rounded value so that floating-point summation order cannot break ties.
    """
    value = F.col(column)
    exponent = F.floor(F.log10(F.abs(value)))
    scale = F.pow(F.lit(10.0), F.least(RANKING_DIGITS - 1 - exponent, F.lit(300)))
    return F.rint(value * scale) / scale


def ranking_order(score_column: str, tiebreaker: str) -> list[Column]:
    """Return sort keys for ranking: rounded score descending, then `tiebreaker` ascending."""
    return [-round_significant(score_column), F.col(tiebreaker)]


def frequency_order(*columns: str) -> list[Column]:
    """Return sort keys for a frequency list: counts descending, then the last column ascending."""
    *counts, tiebreaker = map(F.col, columns)
    return [*(-count for count in counts), tiebreaker]


def first_by(value: Column | str, sort_keys: Sequence[Column]) -> Column:
    """Return an aggregate that takes `value` from the first row ordered by `sort_keys`."""
    return F.min_by(value, F.struct(*sort_keys))
