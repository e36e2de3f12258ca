"""Persisted background models, so that counts for a large background are computed only once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.operators.model import Counts, LanguageModel
from phraselight.operators.ngrams import PAIR, line_rows
from phraselight.storage.scratch import scratch_scope
from phraselight.storage.settings import SettingsMismatchError
from phraselight.storage.tables import KeyedTable

_TERM_COLUMNS = {"words": ("word",), "pairs": PAIR}
_TOTAL_COLUMNS = (
    "n_files",
    "distinct_words",
    "total_words",
    "distinct_pairs",
    "total_pairs",
)


class ModelStore:
    """Store of word counts, bigram counts and totals, with one model per folder of text.

    Each save writes a new snapshot (`edition`) of counts, partitioned by folder, then atomically
    points the folders' catalogue rows at it. Readers see either the old model or the new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._catalogue = KeyedTable(spark, f"{path}/catalogue", ["folder"])

    def exists(self) -> bool:
        return self._catalogue.exists()

    def save(self, files: DataFrame, stop_list: StopList) -> None:
        """Build a model per `folder` from whole-file `text` rows, replacing any it already has."""
        snapshot_id = uuid4().hex
        files = files.select("folder", "text")
        entries = files.groupBy("folder").agg(F.count("*").alias("n_files"))
        with scratch_scope(self._spark):
            model = LanguageModel.count(line_rows(files).drop("line_no"), stop_list)
            for kind, counts in (("words", model.words), ("pairs", model.phrases)):
                counts.rows.write.partitionBy("folder").parquet(
                    f"{self._path}/{snapshot_id}/{kind}"
                )
                totals = counts.rows.groupBy("folder").agg(
                    F.count("*").alias(f"distinct_{kind}"),
                    F.sum("n").alias(f"total_{kind}"),
                )
                entries = entries.join(totals, "folder", "left")
            metadata = {
                "edition": F.lit(snapshot_id),
                "stop_list": F.lit(stop_list.to_json()),
            }
            self._catalogue.upsert(entries.fillna(0).withColumns(metadata))

    def totals(self) -> DataFrame:
        """Return the file count and the distinct and total word and bigram counts per `folder`."""
        return self._catalogue.read().select("folder", *_TOTAL_COLUMNS)

    def load(self, folder: str, stop_list: StopList | None = None) -> LanguageModel:
        """Load a folder's model, reading only its partition. Raises KeyError if it is unknown.

        Raises SettingsMismatchError if `stop_list` is given and differs from the model's.
        """
        entry = self._catalogue.read().filter(F.col("folder") == folder).first()
        if entry is None:
            raise KeyError(f"No model of the folder {folder!r} in {self._path}")
        stored_stop_list = StopList.from_json(entry.stop_list)
        if stop_list not in (None, stored_stop_list):
            raise SettingsMismatchError(
                f"The model of {folder!r} was counted with another stop list."
            )

        def read_counts(kind: str) -> Counts:
            terms = _TERM_COLUMNS[kind]
            schema = ", ".join(
                ["folder string", *(f"{term} string" for term in terms), "n bigint"]
            )
            df = self._spark.read.schema(schema).parquet(
                f"{self._path}/{entry.edition}/{kind}"
            )
            # Spark stores an empty partition value as null.
            folder_counts = df.filter(F.col("folder").eqNullSafe(folder or None))
            return Counts(folder_counts, [], terms, is_stored=True)

        return LanguageModel(
            read_counts("words"), read_counts("pairs"), stored_stop_list
        )
