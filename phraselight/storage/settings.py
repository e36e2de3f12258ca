"""Persist the settings used to produce stored data, so a restart cannot use different ones."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from phraselight.storage.filesystem import SharedPath


class SettingsMismatchError(ValueError):
    """Raised when the given settings differ from those used to produce the stored data."""


def read_settings(spark: SparkSession, path: str) -> dict[str, object] | None:
    """Return the settings saved under `path`, or None if there are none yet."""
    settings_file = _settings_path(spark, path)
    return json.loads(settings_file.read_text()) if settings_file.exists() else None


def save_or_validate_settings(
    spark: SparkSession, path: str, settings: Mapping[str, object]
) -> None:
    """Save settings as JSON on first use, and raise SettingsMismatchError if they later differ."""
    stored = read_settings(spark, path)
    if stored is None:
        _settings_path(spark, path).write_text(json.dumps(settings))
    elif stored != settings:
        changed = (
            key for key in stored | settings if stored.get(key) != settings.get(key)
        )
        raise SettingsMismatchError(
            f"{path} was made with other settings: {', '.join(changed)}."
        )


def _settings_path(spark: SparkSession, path: str) -> SharedPath:
    return SharedPath(spark, f"{path}/_settings.json")
