"""Prediction of document relevance from word and phrase statistics, trained on raters' grades."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.analysis.evaluation import aggregate_ratings
from phraselight.functions.literals import local_table
from phraselight.functions.stop_list import StopList
from phraselight.functions.text import BREAK, pair_phrases
from phraselight.learning.holdout import is_held_out
from phraselight.operators.counts import document_frequencies
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.ngrams import key_columns, word_arrays
from phraselight.operators.partitioning import spread
from phraselight.storage.output import Output
from phraselight.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Word statistics are stored as fixed-point integers so that their sums are order-independent and
# identical texts get identical grades.
_FIXED_POINT_SCALE = 1_000_000
_WORD_STATISTICS = ("spread", "burstiness", "is_rare", "is_topical")
_RIDGE = 0.005
_SETTINGS_SCHEMA = "stop_list string, weights array<double>, intercept double, lowest double, highest double"


def word_statistics(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Compute corpus frequency statistics per `word`. Topical words are neither rare nor common."""
    tokenized = word_arrays(spread(texts.select("text")), stop_list)
    counts = document_frequencies(
        tokenized.select(F.array_remove("words", BREAK).alias("terms"))
    )
    n_docs = F.col("n_docs")
    doc_fraction = n_docs / max(texts.count(), 1)
    stats = (
        F.log(doc_fraction),
        F.log(F.col("n") / n_docs),
        n_docs < 3,
        doc_fraction.between(0.003, 0.1),
    )
    fixed_point_stats = (
        F.floor(stat.cast("double") * _FIXED_POINT_SCALE) for stat in stats
    )
    return counts.select("term", *fixed_point_stats).toDF("word", *_WORD_STATISTICS)


def extract_text_features(
    documents: DataFrame, word_stats: LookupTable, stop_list: StopList
) -> DataFrame:
    """Replace `text` with `features`: length, lexical diversity and mean word statistics.

    Squared terms are included because, for most features, both extremes indicate low-quality text.
    """
    keys = key_columns(documents)
    count_cols = {
        "n_tokens": F.size("words"),
        "n_words": F.size("kept"),
        "distinct_words": F.size(F.array_distinct("kept")),
        "n_pairs": F.size("pairs"),
        "distinct_pairs": F.size(F.array_distinct("pairs")),
    }
    occurrences = (
        word_arrays(spread(documents), stop_list)
        .withColumns(
            {"kept": F.array_remove("words", BREAK), "pairs": pair_phrases("words")}
        )
        .withColumns(count_cols)
        .select(*keys, *count_cols, F.explode_outer("kept").alias("word"))
    )
    means = (
        F.coalesce(F.avg(name) / _FIXED_POINT_SCALE, F.lit(0.0)).alias(name)
        for name in _WORD_STATISTICS
    )
    doc_stats = (
        lookup(occurrences, word_stats, ["word"])
        .groupBy(*keys, *count_cols)
        .agg(*means)
    )

    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        return (F.col(numerator) + 1) / (F.col(denominator) + 1)

    features = [
        F.log1p("n_words"),
        F.log1p(F.col("n_pairs") - F.col("distinct_pairs")),
        smoothed_ratio("n_words", "n_tokens"),
        smoothed_ratio("n_pairs", "n_words"),
        smoothed_ratio("distinct_words", "n_words"),
        smoothed_ratio("distinct_pairs", "n_pairs"),
        *map(F.col, _WORD_STATISTICS),
    ]
    squares = (feature * feature for feature in features)
    return doc_stats.select(*keys, F.array(*features, *squares).alias("features"))


@dataclass(frozen=True)
class RelevanceModel:
    """A ridge regression on `extract_text_features`, clipped to the range of the training grades.

    With an empty training set, the intercept and bounds are None and every prediction is null.
    """

    words: LookupTable
    stop_list: StopList
    weights: list[float]
    intercept: float | None
    lowest: float | None
    highest: float | None

    @classmethod
    def fit(
        cls, examples: DataFrame, corpus: DataFrame, stop_list: StopList
    ) -> RelevanceModel:
        """Train on rows of `id`, `mean_grade` and `text`, using word statistics from `corpus`."""
        word_stats = LookupTable.of(word_statistics(corpus, stop_list))
        examples = examples.select("id", "mean_grade", "text")
        training = materialize(extract_text_features(examples, word_stats, stop_list))
        min_grade, max_grade = training.agg(
            F.min("mean_grade"), F.max("mean_grade")
        ).first()
        if min_grade == max_grade:
            return cls(word_stats, stop_list, [], min_grade, min_grade, max_grade)
        regression = LinearRegression(
            labelCol="mean_grade", regParam=_RIDGE, solver="normal"
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        weights = model.coefficients.tolist()
        return cls(
            word_stats, stop_list, weights, model.intercept, min_grade, max_grade
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with `predicted_grade`. The other columns must form a unique key."""
        terms = (
            F.col("features")[index] * weight
            for index, weight in enumerate(self.weights)
        )
        grade = sum(terms, F.lit(self.intercept).cast("double"))
        clipped_grade = F.least(
            F.greatest(grade, F.lit(self.lowest)), F.lit(self.highest)
        )
        features = extract_text_features(documents, self.words, self.stop_list)
        return features.withColumn("predicted_grade", clipped_grade).drop("features")

    def save(self, path: str) -> None:
        self.words.rows.write.parquet(f"{path}/words")
        row = (
            self.stop_list.to_json(),
            self.weights,
            self.intercept,
            self.lowest,
            self.highest,
        )
        settings = local_table(self.words.rows.sparkSession, [row], _SETTINGS_SCHEMA)
        settings.write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RelevanceModel:
        stop_list, *model_params = spark.read.parquet(f"{path}/settings").first()
        word_stats = LookupTable.measure(spark.read.parquet(f"{path}/words"))
        return cls(word_stats, StopList.from_json(stop_list), *model_params)


def grade_corpus(
    documents: DataFrame, ratings: DataFrame, stop_list: StopList, path: str
) -> DataFrame:
    """Train on the rated documents that are not held out, and grade every document.

    Writes the `model`, the `grades` (`id`, `role`, `mean_grade`, `predicted_grade`) and a `report`
    under `path`. The report compares test MSE with a baseline that predicts the training mean.
    """
    grade = F.col("mean_grade")
    role = (
        F.when(grade.isNull(), "unrated").when(is_held_out(), "test").otherwise("train")
    )
    dataset = (
        documents.join(aggregate_ratings(ratings), "id", "left")
        .withColumn("mean_grade", F.col("grade_sum") / F.col("n_ratings"))
        .select("id", role.alias("role"), "mean_grade", "text")
    )
    training = dataset.filter(F.col("role") == "train")
    RelevanceModel.fit(training, documents, stop_list).save(f"{path}/model")

    model = RelevanceModel.load(documents.sparkSession, f"{path}/model")
    predicted = dataset.drop("text").join(
        model.predict(documents.select("id", "text")), "id"
    )
    grades = Output(f"{path}/grades").write(predicted)
    training_mean = grades.filter(F.col("role") == "train").agg(F.avg(grade)).first()[0]
    report = grades.filter(F.col("role") == "test").agg(
        F.count("*").alias("n_test"),
        F.avg((grade - F.col("predicted_grade")) ** 2).alias("squared_error"),
        F.avg((grade - F.lit(training_mean)) ** 2).alias("training_mean_squared_error"),
    )
    logger.info("Relevance model: %s", Output(f"{path}/report").write(report).first())
    return grades
