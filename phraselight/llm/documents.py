"""Helpers to select document ids and texts, and to join findings back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.operators.joins import LookupTable
from phraselight.operators.partitioning import spread


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with ''."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `doc_id` as a bigint and `text` as a non-null string."""
    doc_id = F.col(id_column).cast("bigint").alias("doc_id")
    return documents.select(doc_id, text_or_empty(text_column).alias("text"))


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `text` and a `document` key that distinguishes texts with null or duplicate ids."""
    texts = spread(select_id_and_text(documents, id_column, text_column))
    return texts.select(_document_key("doc_id", "text"), "text")


def join_findings(
    documents: DataFrame, findings: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Left join `documents` with `findings` on the `document` key.

    The source columns are nested in the `row` struct to avoid name collisions. No text is shuffled
    as long as `findings` is small enough to broadcast.
    """
    rows = documents.select(
        F.struct("*").alias("row"), _document_key(id_column, text_column)
    )
    return rows.join(LookupTable.of(findings).hinted, "document", "left")


def _document_key(id_column: str, text_column: str) -> Column:
    doc_id = F.col(id_column).cast("bigint").alias("doc_id")
    return F.struct(
        doc_id, F.xxhash64(text_or_empty(text_column)).alias("digest")
    ).alias("document")
