"""Helpers that embed small Python collections in a query plan as literals.

Values are passed as one JSON string, which the optimizer constant-folds. This takes a single JVM
call instead of several per element, and needs no Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Return a literal array column with the given element type."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame of numbers and strings, preserving row order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = array_literal(
        (dict(zip(schema.names, row)) for row in rows), schema.simpleString()
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
