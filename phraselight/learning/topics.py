"""Unsupervised topic modeling on the words and phrases of a corpus.

The model is probabilistic latent semantic analysis (Hofmann, 1999), fitted with a fixed number of EM
iterations over all documents. The term table stays distributed. Terms are hashed into the rows of a
fixed-size matrix, and only that matrix is broadcast or collected, so any vocabulary size is supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.literals import array_literal
from phraselight.functions.measures import ranking_order
from phraselight.functions.stop_list import StopList
from phraselight.operators.counts import document_frequencies, word_and_phrase_arrays
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.ngrams import key_columns
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import repartition_by_document, spread
from phraselight.storage.scratch import materialize

_MIN_DOCUMENTS = 3
_MIN_WEIGHT = 0.01
_SMOOTHING = 1e-3
_STEPS_PER_DOCUMENT = 4
_DOCUMENT_BATCH_SIZE = 500
_PHRASES_PER_TOPIC = 10
_MAX_MODEL_CELLS = 1 << 24


def weighted_terms(texts: DataFrame, stop_list: StopList) -> DataFrame:
    """Return `term`, `n_docs` and `weight` for words and phrases in at least `_MIN_DOCUMENTS` texts.

    Topical terms are bursty: they appear in fewer documents than if they were randomly distributed
    (residual IDF; Church and Gale, 1995). Site boilerplate and general vocabulary are not, so they
    get low weights despite being the most frequent terms in a crawl.
    """
    n_texts = max(texts.count(), 1)
    tokenized = word_and_phrase_arrays(spread(texts.select("text")), stop_list)
    expected_n_docs = n_texts * -F.expm1(-F.col("n") / n_texts)
    burstiness = F.least(
        F.greatest(F.log(expected_n_docs / F.col("n_docs")), F.lit(0)), F.lit(1)
    )
    vocabulary = document_frequencies(tokenized).filter(
        F.col("n_docs") >= _MIN_DOCUMENTS
    )
    return vocabulary.select(
        "term", "n_docs", (burstiness + _MIN_WEIGHT).alias("weight")
    )


@dataclass(frozen=True)
class PhraseTopics:
    """A topic model over `weighted_terms`. `mass` has a row per hash bucket and a column per topic."""

    mass: np.ndarray

    def shares(self, features: pa.ListArray) -> np.ndarray:
        """Return each document's topic distribution, or the corpus-wide one if it has no features."""
        shares = np.tile(self.mass.sum(axis=0) / self.mass.sum(), (len(features), 1))
        for rows, batch_shares, _, _ in self._explained(features):
            shares[rows] = batch_shares
        return shares

    def expected_mass(self, features: pa.ListArray) -> np.ndarray:
        """Return the expected counts these documents contribute to the next iteration's `mass`."""
        mass = np.zeros_like(self.mass)
        for _, _, buckets, expected_counts in self._explained(features):
            np.add.at(mass, buckets, expected_counts)
        return mass

    def _explained(self, features: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the E-step in batches, yielding row indices, topic shares, buckets and expected counts.

        A document's total weight is scaled to its square root so that long documents do not dominate.
        Squaring the shares between steps encourages a sparse topic distribution per document.
        """
        topic_totals = self.mass.sum(axis=0)
        lengths = features.value_lengths().to_numpy()
        for start in range(0, len(features), _DOCUMENT_BATCH_SIZE):
            rows = start + np.flatnonzero(lengths[start : start + _DOCUMENT_BATCH_SIZE])
            buckets, weights = (
                field.to_numpy() for field in features.take(rows).flatten().flatten()
            )
            offsets = np.cumsum(lengths[rows]) - lengths[rows]
            doc_indices = np.repeat(np.arange(len(rows)), lengths[rows])
            weights = weights / np.sqrt(np.add.reduceat(weights, offsets))[doc_indices]
            mass = self.mass[buckets]
            likelihood = (
                mass + _SMOOTHING * mass.sum(axis=1, keepdims=True)
            ) / topic_totals
            shares = np.ones((len(rows), len(topic_totals)))
            for _ in range(_STEPS_PER_DOCUMENT):
                expected_counts = likelihood * (shares**2 + _SMOOTHING**2)[doc_indices]
                expected_counts *= (weights / expected_counts.sum(axis=1))[:, None]
                shares = np.add.reduceat(expected_counts, offsets)
                shares /= shares.sum(axis=1, keepdims=True)
            yield rows, shares, buckets, expected_counts


def topic_shares(
    documents: DataFrame,
    stop_list: StopList,
    n_topics: int = 12,
    n_buckets: int = 1 << 18,
    n_iterations: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Return one row per document and `topic`, replacing `text` with `share` and `topic_phrases`.

    The other columns form the document key. Each document's shares sum to 1. Terms are deduplicated
    per document so that a keyword-stuffed document does not form its own topic. A corpus with no
    recurring terms yields a single topic with empty `topic_phrases`.
    """
    if n_topics * n_buckets > _MAX_MODEL_CELLS:
        raise ValueError(f"Topics times buckets can be at most {_MAX_MODEL_CELLS}.")
    terms = LookupTable.of(
        weighted_terms(documents, stop_list).withColumn(
            "bucket", F.pmod(F.xxhash64("term"), F.lit(n_buckets))
        )
    )
    if terms.rows.isEmpty():
        default_topic = {
            "topic": F.lit(1).cast("bigint"),
            "share": F.lit(1.0),
            "topic_phrases": F.lit(""),
        }
        return documents.drop("text").withColumns(default_topic)

    features = materialize(_extract_features(documents, terms, stop_list))
    # Near-uniform initialization lets the strongest differences in the data emerge first.
    topics = PhraseTopics(
        np.random.default_rng(seed).gamma(1000, size=(n_buckets, n_topics))
    )
    for _ in range(n_iterations):
        topics = _run_em_step(topics, features)

    def infer_shares(batch: pa.Array) -> pa.Array:
        return pa.array(topics.shares(batch).tolist(), pa.list_(pa.float64()))

    exploded_shares = F.posexplode_outer(
        F.arrow_udf(infer_shares, "array<double>")("features")
    )
    keys = key_columns(documents)
    index = F.col("index")
    return features.select(*keys, exploded_shares.alias("index", "share")).select(
        *keys,
        (index + 1).cast("bigint").alias("topic"),
        "share",
        F.get(array_literal(_describe_topics(topics, terms), "string"), index).alias(
            "topic_phrases"
        ),
    )


def _extract_features(
    documents: DataFrame, terms: LookupTable, stop_list: StopList
) -> DataFrame:
    """Replace `text` with `features`: the `bucket` and `weight` of each distinct term."""
    keys = key_columns(documents)
    tokenized = word_and_phrase_arrays(
        repartition_by_document(documents, keys), stop_list
    )
    doc_terms = tokenized.select(
        *keys, F.explode_outer(F.array_distinct("terms")).alias("term")
    )
    feature = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "weight"))
    joined = lookup(doc_terms, terms, ["term"])
    return joined.groupBy(*keys).agg(F.collect_list(feature).alias("features"))


def _run_em_step(topics: PhraseTopics, features: DataFrame) -> PhraseTopics:
    """Run one expectation-maximization step. Each task emits at most one row per bucket."""
    topic_cols = [f"topic_{topic_id}" for topic_id in range(topics.mass.shape[1])]
    broadcast_mass = features.sparkSession.sparkContext.broadcast(topics.mass)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros_like(broadcast_mass.value)
        for batch in batches:
            mass += PhraseTopics(broadcast_mass.value).expected_mass(batch["features"])
        buckets = np.flatnonzero(mass[:, 0])
        yield pa.record_batch(
            [buckets, *mass[buckets].T], names=["bucket", *topic_cols]
        )

    schema = ", ".join(["bucket bigint", *(f"{name} double" for name in topic_cols)])
    sums = (
        features.select("features")
        .mapInArrow(run_e_step, schema)
        .groupBy("bucket")
        .sum(*topic_cols)
    )
    buckets, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    broadcast_mass.destroy()
    mass = np.zeros_like(topics.mass)
    mass[buckets] = np.column_stack(columns)
    return PhraseTopics(mass)


def _describe_topics(topics: PhraseTopics, terms: LookupTable) -> list[str]:
    """Return each topic's most informative phrases relative to the average topic, comma-separated."""

    def find_best_topic(buckets: pa.Array) -> pa.Array:
        mass = topics.mass[buckets.to_numpy()]
        p = mass / mass.sum(axis=1, keepdims=True)
        informativeness = p * np.log(p * topics.mass.sum() / topics.mass.sum(axis=0))
        columns = [informativeness.argmax(axis=1), informativeness.max(axis=1)]
        return pa.StructArray.from_arrays(columns, ["topic", "informativeness"])

    best_topic = F.arrow_udf(find_best_topic, "topic bigint, informativeness double")(
        "bucket"
    )
    scored = (
        terms.rows.filter(F.col("term").contains(" "))
        .withColumn("best", best_topic)
        .selectExpr(
            "best.topic", "term", "n_docs * weight * best.informativeness AS score"
        )
    )
    top_phrases = top_rows(
        scored, ranking_order("score", "term"), _PHRASES_PER_TOPIC, ["topic"]
    )
    rows = sorted(top_phrases.collect(), key=lambda row: row["rank"])
    topic_ids = range(topics.mass.shape[1])
    return [
        ", ".join(row.term for row in rows if row.topic == topic_id)
        for topic_id in topic_ids
    ]
