"""The document table: `id`, `text` and the search `keyword` that found the document."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.operators.joins import filter_by_keys


@dataclass(frozen=True)
class DocumentColumns:
    """Mapping from the standard document columns to a source table's column names."""

    id: str = "id"
    text: str = "text"
    keyword: str = "keyword"

    def resolve(self, df: DataFrame) -> DocumentColumns:
        """Resolve column names case-insensitively. Raises ValueError if any are missing."""
        name_lookup = {name.lower(): name for name in df.columns}
        missing = [name for name in astuple(self) if name.lower() not in name_lookup]
        if missing:
            raise ValueError(
                f"The document table lacks {missing}; it has {df.columns}."
            )
        return DocumentColumns(*(name_lookup[name.lower()] for name in astuple(self)))


DEFAULT_COLUMNS = DocumentColumns()


def project_documents(
    df: DataFrame, columns: DocumentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Select the three document columns with their standard names and types."""
    columns = columns.resolve(df)
    return df.select(
        F.col(columns.id).cast("bigint").alias("id"),
        F.col(columns.text).cast("string").alias("text"),
        F.col(columns.keyword).cast("string").alias("keyword"),
    )


def filter_by_id(documents: DataFrame, ids: int | DataFrame) -> DataFrame:
    """Filter by a single id (pushed down to the scan) or by a single-column DataFrame of ids."""
    if isinstance(ids, DataFrame):
        return filter_by_keys(documents, ids.toDF("id"))
    return documents.filter(F.col("id") == ids)
