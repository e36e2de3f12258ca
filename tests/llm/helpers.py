"""DataFrame builders and synthetic text generators for the training-data operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return local_table(spark, rows, schema).repartition(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: F.lit(f"old {name}") for name in column_names.split()})


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `original` with `n_edits` randomly chosen words replaced by new ones."""
    positions = set(rng.sample(range(len(original)), n_edits))
    return [
        f"x{rng.getrandbits(40)}" if i in positions else word
        for i, word in enumerate(original)
    ]


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
