"""Output destination for job results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Output:
    """An output path with a Spark file format, write mode and format options.

    The default mode raises an error if the path already exists.
    """

    path: str
    format: str = "parquet"
    mode: str = "errorifexists"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame and read the output back. Sort order is preserved across files."""
        df.write.save(self.path, self.format, self.mode, **self.options)
        return df.sparkSession.read.load(
            self.path, self.format, df.schema, **self.options
        )
