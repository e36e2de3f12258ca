"""Keyphrase extraction and phrase-based document scoring and ranking on Spark."""

import sys

from pyspark import cloudpickle

from phraselight.functions.stop_list import StopList, StopMatch
from phraselight.jobs.backgrounds import (
    DocumentBackground,
    FolderBackground,
    KeywordBackground,
    RowsBackground,
    TextBackground,
)
from phraselight.jobs.foregrounds import (
    EachFolderForeground,
    FolderForeground,
    TableForeground,
    TextForeground,
)
from phraselight.jobs.scoring import run_phrase_scoring, run_scoring
from phraselight.operators.document_scores import score_documents
from phraselight.operators.model import LanguageModel
from phraselight.options import Match, ScoringOptions, Vocabulary
from phraselight.sources.stop_lists import bundled_stop_list, read_stop_list
from phraselight.sources.text_files import TextFolder
from phraselight.storage.output import Output

# Pickle the package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DocumentBackground",
    "EachFolderForeground",
    "FolderBackground",
    "FolderForeground",
    "KeywordBackground",
    "LanguageModel",
    "Match",
    "Output",
    "RowsBackground",
    "ScoringOptions",
    "StopList",
    "StopMatch",
    "TableForeground",
    "TextBackground",
    "TextFolder",
    "TextForeground",
    "Vocabulary",
    "bundled_stop_list",
    "read_stop_list",
    "run_phrase_scoring",
    "run_scoring",
    "score_documents",
]
