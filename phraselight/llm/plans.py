"""Predefined plans that run the operators on a directory of `<name>.parquet` tables.

The tables are `documents` (doc_id, text, lang), `benchmark` (item_id, text), `embeddings` (vec_id,
embedding), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.llm.chats import format_conversations
from phraselight.llm.decontamination import flag_contaminated
from phraselight.llm.html_text import extract_text
from phraselight.llm.jaccard import jaccard_join
from phraselight.llm.language_id import LanguageIdentifier
from phraselight.llm.neighbours import nearest_neighbours
from phraselight.llm.packing import pack_pieces
from phraselight.llm.secret_scan import KINDS, find_secrets
from phraselight.llm.tokenizing import token_pieces
from phraselight.llm.url_filter import ALLOW, BLOCK, build_url_filter

TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the default tokenizer's path in `directory`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; return each piece's position and checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = local_table(spark, URL_RULES, "host string, path string, verdict string")
    return build_url_filter(rules).judge(read_table(spark, data_dir, "pages"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document overlaps a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join(read_table(spark, data_dir, "documents")).groups


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a digest for kinds needing no second match."""
    standalone_kinds = [kind.name for kind in KINDS if not kind.needs]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind([name])).cast("bigint").alias(f"n_{name}")
            for name in standalone_kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(standalone_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation that is not a prefix of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")
