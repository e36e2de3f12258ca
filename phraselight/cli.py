"""The command line: score a foreground against a background, or run a ready-made plan."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from phraselight.functions.stop_list import StopList, StopMatch
from phraselight.jobs.backgrounds import (
    Background,
    DocumentBackground,
    FolderBackground,
    KeywordBackground,
    TextBackground,
)
from phraselight.jobs.foregrounds import (
    EachFolderForeground,
    FolderForeground,
    Foreground,
    TableForeground,
    TextForeground,
)
from phraselight.jobs.model_store import ModelStore
from phraselight.jobs.scoring import run_phrase_scoring, run_scoring
from phraselight.operators.counts import KEYWORD_COUNT
from phraselight.operators.model import LanguageModel
from phraselight.options import DEFAULT_OPTIONS, Match, ScoringOptions, Vocabulary
from phraselight.plans.catalogue import all_plans
from phraselight.session import build_session
from phraselight.sources.database import DatabaseTable
from phraselight.sources.documents import DocumentColumns, project_documents
from phraselight.sources.stop_lists import bundled_stop_list, read_stop_list
from phraselight.sources.text_files import TextFolder
from phraselight.storage.output import Output
from phraselight.storage.scratch import materialize, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:28} {plan.__doc__}")
        return
    if (
        args.command == "score"
        and _needs_documents(args)
        and not (args.documents or args.jdbc)
    ):
        parser.error("this choice needs a document table: give --documents or --jdbc")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("phraselight").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        if args.command == "score":
            result = _score(spark, args)
        else:
            result = all_plans()[args.name](spark, args.data_dir)
        if args.output:
            options = {"header": "true"} if args.format == "csv" else {}
            Output(args.output, args.format, args.mode, options).write(result)
        else:
            result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    output = ArgumentParser(add_help=False)
    group = output.add_argument_group("output")
    group.add_argument(
        "--output", metavar="PATH", help="write the result instead of showing it"
    )
    group.add_argument("--format", default="parquet", help="a Spark file format")
    group.add_argument("--mode", default="errorifexists", help="a Spark write mode")
    group.add_argument("--show", type=int, default=20, metavar="N", help="rows to show")

    parser = ArgumentParser(prog="phraselight", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    _add_score_arguments(
        commands.add_parser("score", parents=[output], help="score and rank")
    )
    commands.add_parser("plans", help="list the plans")
    run_parser = commands.add_parser(
        "run", parents=[output], help="run a plan on a folder of tables"
    )
    run_parser.add_argument("name", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    return parser


def _add_score_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("background").add_mutually_exclusive_group(
        required=True
    )
    group.add_argument(
        "--background-keywords", type=int, nargs="?", const=KEYWORD_COUNT, metavar="K"
    )
    group.add_argument("--background-id", type=int, metavar="ID")
    group.add_argument("--background-folder", metavar="PATH[,PATH...]")
    group.add_argument("--background-text", metavar="TEXT")
    group.add_argument("--background-model", nargs=2, metavar=("STORE", "FOLDER"))

    group = parser.add_argument_group("foreground").add_mutually_exclusive_group(
        required=True
    )
    group.add_argument("--foreground-table", action="store_true")
    group.add_argument("--foreground-folder", metavar="PATH[,PATH...]")
    group.add_argument("--foreground-each-folder", metavar="ROOT")
    group.add_argument("--foreground-text", metavar="TEXT")

    group = parser.add_argument_group("document table")
    group.add_argument("--documents", metavar="PATH", help="a Parquet table")
    group.add_argument(
        "--jdbc", nargs=2, metavar=("URL", "TABLE"), help="a database table"
    )
    group.add_argument(
        "--jdbc-properties", type=Path, metavar="FILE", help="JSON: user, password"
    )
    group.add_argument(
        "--jdbc-partitions", type=int, default=8, metavar="N", help="id ranges"
    )
    group.add_argument(
        "--columns", nargs=3, default=[], metavar=("ID", "TEXT", "KEYWORD")
    )

    group = parser.add_argument_group("scoring")
    group.add_argument(
        "--phrases", action="store_true", help="list phrases instead of documents"
    )
    group.add_argument("--stop-list", metavar="PATH", help="a text file of stop words")
    group.add_argument(
        "--language", default="german", help="which of Spark's lists to use instead"
    )
    group.add_argument(
        "--exact-stops", action="store_true", help="match stop words whole"
    )
    group.add_argument("--match", choices=[match.value for match in Match])
    group.add_argument(
        "--vocabulary", choices=[vocabulary.value for vocabulary in Vocabulary]
    )
    group.add_argument(
        "--phrase-weight", type=float, default=DEFAULT_OPTIONS.phrase_weight
    )
    group.add_argument("--info-weight", type=float, default=DEFAULT_OPTIONS.info_weight)


def _needs_documents(args: Namespace) -> bool:
    return args.foreground_table or (args.background_keywords, args.background_id) != (
        None,
        None,
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    documents = _documents(spark, args) if _needs_documents(args) else None
    options = ScoringOptions(
        args.phrase_weight,
        args.info_weight,
        Vocabulary(args.vocabulary or DEFAULT_OPTIONS.vocabulary),
        Match(args.match) if args.match else None,
    )
    job = run_phrase_scoring if args.phrases else run_scoring
    background = _background(spark, args, documents)
    foreground = _build_foreground(args, documents)
    return job(spark, background, foreground, _stop_list(spark, args), options=options)


def _documents(spark: SparkSession, args: Namespace) -> DataFrame:
    columns = DocumentColumns(*args.columns)
    if args.documents:
        return project_documents(spark.read.parquet(args.documents), columns)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    # Materialize once so the background and foreground read the same snapshot of a live table.
    table = DatabaseTable(*args.jdbc, columns, properties, args.jdbc_partitions)
    return materialize(table.read(spark))


def _stop_list(spark: SparkSession, args: Namespace) -> StopList:
    match = StopMatch.EXACT if args.exact_stops else StopMatch.SUBSTRING
    if args.stop_list:
        return read_stop_list(spark, args.stop_list, match)
    return bundled_stop_list(args.language, match)


def _background(
    spark: SparkSession, args: Namespace, documents: DataFrame | None
) -> Background | LanguageModel:
    if args.background_keywords is not None:
        return KeywordBackground(documents, args.background_keywords)
    if args.background_id is not None:
        return DocumentBackground(documents, args.background_id)
    if args.background_folder is not None:
        return FolderBackground(TextFolder(args.background_folder))
    if args.background_model is not None:
        store_path, folder = args.background_model
        expected_stop_list = _stop_list(spark, args) if args.stop_list else None
        return ModelStore(spark, store_path).load(folder, expected_stop_list)
    return TextBackground(args.background_text)


def _build_foreground(args: Namespace, documents: DataFrame | None) -> Foreground:
    if args.foreground_table:
        return TableForeground(documents)
    if args.foreground_folder is not None:
        return FolderForeground(TextFolder(args.foreground_folder))
    if args.foreground_each_folder is not None:
        return EachFolderForeground(TextFolder(args.foreground_each_folder))
    return TextForeground(args.foreground_text)
