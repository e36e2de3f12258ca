"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the schema of `documents`, including any extra columns. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.llm.decontamination import drop_contaminated
from phraselight.llm.jaccard import drop_near_duplicates
from phraselight.llm.language_id import LanguageIdentifier
from phraselight.llm.packing import pack_pieces
from phraselight.llm.plans import read_table, tokenizer_file
from phraselight.llm.secret_scan import redact_secrets
from phraselight.llm.tokenizing import token_pieces
from phraselight.session import build_session
from phraselight.storage.output import Output
from phraselight.storage.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and drop the documents it cannot classify.

    A document is dropped if its text is null or has no letters, or if its most likely language has
    a probability below 0.5 (e.g. an unseen script). Duplicate rows and rows with a null `lang` are
    classified like any other. If no document has a `lang`, there is no training data and all rows
    are kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    return identifier.keep_identified(docs) if identifier.languages else docs


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are kept once. Documents with no words or no id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. Keeps all rows; updates `n_chars` only if redacted."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into pieces of token `ids` and pack them into 2048-token sequences.

    A null or empty text yields only the EOS id. `assemble_sequences` joins a sequence's pieces.
    """
    packed_pieces = pack_pieces(token_pieces(docs, tokenizer_file()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_overlaps),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    A stage's intermediate tables are deleted once its result is written. Results stay in the shared
    scratch directory until the application ends; the final one goes to `output` instead, if given.
    """
    docs = read_table(spark, sf_dir, "documents")
    paths = [scratch_path(spark, name) for name, _ in STAGES]
    for (_, stage), path in zip(STAGES, [*paths[:-1], output or paths[-1]]):
        with scratch_scope(spark):
            docs = Output(path).write(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
