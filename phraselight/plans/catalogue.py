"""Registry of plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phraselight.plans import (
    counting,
    estimates,
    mining,
    modelling,
    phrases,
    rankings,
    reading,
    scoring,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    scoring,
    reading,
    counting,
    modelling,
    rankings,
    phrases,
    upkeep,
    streams,
    estimates,
    mining,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value) and value.__module__ == module.__name__
        if not name.startswith("_")
    }
