"""Prediction of a document's search keyword from its words and phrases."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.functions.measures import first_by, frequency_order
from phraselight.functions.stop_list import StopList
from phraselight.learning.holdout import is_held_out
from phraselight.operators.counts import explode_distinct_terms, word_and_phrase_arrays
from phraselight.operators.joins import LookupTable, lookup, with_group_aggregates
from phraselight.operators.partitioning import spread
from phraselight.storage.output import Output
from phraselight.storage.scratch import materialize

logger = logging.getLogger(__name__)

_PRIOR_DOCUMENTS = 3
_MIN_SHARE = 0.05
_VOTE_SCALE = 1_000_000


def keyword_label() -> Column:
    """Return `keyword` lowercased and trimmed, or null if the result is empty."""
    return F.nullif(F.trim(F.lower("keyword")), F.lit(""))


@dataclass(frozen=True)
class KeywordClassifier:
    """A sparse linear classifier that sums the per-label weights (`votes`) of a text's terms.

    A term's weight for a label increases with the label's share of the training documents containing
    the term, and with the lift of that share over the label's prior. Terms with no label share of
    at least `_MIN_SHARE` are pruned, so the model stays a narrow table regardless of the number of
    labels. A text with no matching terms falls back to the majority label (`commonest`).
    """

    votes: DataFrame
    commonest: str | None
    stop_list: StopList

    @classmethod
    def fit(cls, examples: DataFrame, stop_list: StopList) -> KeywordClassifier:
        """Train on rows of `label` and `text`."""
        label_counts = LookupTable.of(
            examples.groupBy("label").agg(F.count("*").alias("of_label"))
        )
        majority_label_expr = first_by("label", frequency_order("of_label", "label"))
        majority_label, n_examples = label_counts.rows.agg(
            majority_label_expr, F.sum("of_label")
        ).first()

        terms = _extract_terms(examples.select("label", "text"), stop_list)
        counts = materialize(
            terms.groupBy("term", "label").agg(F.count("*").alias("n"))
        )
        recurring_terms = (
            counts.groupBy("term")
            .agg(F.sum("n").alias("of_term"))
            .filter("of_term > 1")
        )
        share = F.col("n") / (F.col("of_term") + _PRIOR_DOCUMENTS)
        predictive_terms = with_group_aggregates(
            counts, recurring_terms, ["term"]
        ).filter(share >= _MIN_SHARE)

        # Integer sums are order-independent, so identical texts get identical predictions.
        lift = share * (n_examples or 0) / F.col("of_label")
        vote = F.floor(_VOTE_SCALE * share * share * F.log(lift))
        votes = lookup(predictive_terms, label_counts, ["label"]).select(
            "term", "label", vote.alias("vote")
        )
        return cls(votes.filter(F.col("vote") > 0), majority_label, stop_list)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with the `predicted` label. Each row must have a unique `id`."""
        votes = LookupTable.measure(self.votes)
        top_labels = (
            lookup(
                _extract_terms(documents.select("id", "text"), self.stop_list),
                votes,
                ["term"],
                "inner",
            )
            .groupBy("id", "label")
            .agg(F.sum("vote").alias("votes"))
            .groupBy("id")
            .agg(
                first_by("label", frequency_order("votes", "label")).alias("predicted")
            )
        )
        predictions = documents.drop("text").join(top_labels, "id", "left")
        return predictions.withColumn(
            "predicted", F.coalesce("predicted", F.lit(self.commonest))
        )

    def save(self, path: str) -> None:
        self.votes.write.parquet(f"{path}/votes")
        row = (self.commonest, self.stop_list.to_json())
        settings = local_table(
            self.votes.sparkSession, [row], "commonest string, stop_list string"
        )
        settings.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeywordClassifier:
        majority_label, stop_list = spark.read.parquet(f"{path}/settings").first()
        return cls(
            spark.read.parquet(f"{path}/votes"),
            majority_label,
            StopList.from_json(stop_list),
        )


def predict_missing_keywords(
    documents: DataFrame, stop_list: StopList, path: str
) -> DataFrame:
    """Train a classifier and predict keywords for held-out and unlabeled documents.

    Writes the `model`, the `predictions` (`id`, `label`, `predicted`) and a `report` under `path`.
    The report compares held-out accuracy with a majority-class baseline.
    """
    spark = documents.sparkSession
    labeled = documents.select("id", keyword_label().alias("label"), "text")
    is_training = F.isnotnull("label") & ~is_held_out()
    KeywordClassifier.fit(labeled.filter(is_training), stop_list).save(f"{path}/model")

    classifier = KeywordClassifier.load(spark, f"{path}/model")
    predicted = classifier.predict(labeled.filter(~is_training))
    predictions = Output(f"{path}/predictions").write(predicted)
    label = F.col("label")
    report = predictions.agg(
        F.count(label).alias("n_held_out"),
        F.avg((label == F.col("predicted")).cast("int")).alias("accuracy"),
        F.avg((label == F.lit(classifier.commonest)).cast("int")).alias(
            "commonest_accuracy"
        ),
    )
    logger.info(
        "Keyword classifier: %s", Output(f"{path}/report").write(report).first()
    )
    return predictions


def _extract_terms(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return one row per distinct word or bigram (`term`) in each text."""
    return explode_distinct_terms(word_and_phrase_arrays(spread(texts), stop_list))
