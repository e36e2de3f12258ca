"""A persisted inverted index from phrases to the documents that contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phraselight.functions.stop_list import StopList
from phraselight.functions.text import phrase
from phraselight.operators.ngrams import PAIR, pair_rows
from phraselight.operators.partitioning import repartition_by_document, task_count
from phraselight.storage.scratch import (
    materialize,
    materialize_and_aggregate,
    scratch_scope,
)
from phraselight.storage.settings import save_or_validate_settings, read_settings

_SCHEMA = (
    "phrase string, id bigint, n bigint, first_pos bigint, n_docs bigint, shard int"
)
_SLICES_PER_TASK = 4


class PhraseIndex:
    """Postings of `phrase`, `id`, term frequency `n`, `first_pos` and document frequency `n_docs`.

    Postings are hash-partitioned into shards by phrase, and sorted by phrase within each slice of
    a shard. A lookup scans one shard and reads only the row groups whose min/max range covers the
    phrase. Very frequent phrases are salted across as many slices as needed to avoid skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def build(
        self, documents: DataFrame, stop_list: StopList, n_shards: int = 16
    ) -> None:
        """Build the index from `id` and `text` rows. The index path must not already exist.

        The postings are shuffled and sorted once. Document frequency is computed within each slice,
        except for hot phrases that exceed the slice size, of which there are at most four per task.
        """
        pairs = pair_rows(
            repartition_by_document(documents.select("id", "text"), ["id"]), stop_list
        )
        with scratch_scope(self._spark):
            postings, (n_postings,) = materialize_and_aggregate(
                pairs.groupBy(phrase(*PAIR).alias("phrase"), "id").agg(
                    F.count("*").alias("n"), F.min("pos").alias("first_pos")
                ),
                [F.count("*").alias("total")],
            )
            n_slices = task_count(self._spark) * _SLICES_PER_TASK
            slice_size = n_postings // n_slices + 1
            hot_phrases = materialize(
                postings.groupBy("phrase").count().filter(F.col("count") > slice_size)
            )
            salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / slice_size))
            partition_keys = {
                "shard": _shard_id(F.col("phrase"), n_shards),
                "slice": F.coalesce(
                    -1 - salt, F.pmod(F.hash("phrase"), n_slices // n_shards + 1)
                ),
            }
            slice_doc_count = F.count("*").over(
                Window.partitionBy(*partition_keys, "phrase")
            )
            index = (
                postings.join(F.broadcast(hot_phrases), "phrase", "left")
                .withColumns(partition_keys)
                .repartition(*partition_keys)
                .select(
                    *postings.columns,
                    F.coalesce("count", slice_doc_count).alias("n_docs"),
                    "shard",
                )
            )
            index.write.partitionBy("shard").parquet(self._path)
        save_or_validate_settings(self._spark, self._path, {"shards": n_shards})

    def postings(self, query_phrase: str | None = None) -> DataFrame:
        """Return all postings, or only those for `query_phrase` if given."""
        index = self._spark.read.schema(_SCHEMA).parquet(self._path)
        if query_phrase is not None:
            shard = _shard_id(
                F.lit(query_phrase), read_settings(self._spark, self._path)["shards"]
            )
            index = index.filter(
                (F.col("shard") == shard) & (F.col("phrase") == query_phrase)
            )
        return index.drop("shard")


def _shard_id(text: Column, n_shards: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(n_shards)).cast("int")
