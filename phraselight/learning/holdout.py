"""Deterministic train/test split for documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Match every fifth `id` for the test set. The assignment is stable as the corpus grows."""
    return F.col("id") % 5 == 0
