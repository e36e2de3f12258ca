"""Co-occurrence of a corpus's top phrases, and phrase overlap between its groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.functions.measures import frequency_order
from phraselight.functions.stop_list import StopList
from phraselight.operators.counts import explode_distinct_terms, phrase_arrays
from phraselight.operators.gram import compute_column_products
from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.model import LanguageModel
from phraselight.operators.ngrams import PAIR
from phraselight.operators.ordering import top_rows
from phraselight.operators.partitioning import SAMPLE_WEIGHT, spread
from phraselight.storage.scratch import materialize


def phrase_cooccurrence(documents: DataFrame, stop_list: StopList, k: int) -> DataFrame:
    """Compute pairwise document co-occurrence and lift for the top k phrases by document frequency.

    Returns `phrase_a` < `phrase_b`, `n_both`, `n_a`, `n_b` and `lift`.
    """
    doc_terms = explode_distinct_terms(
        phrase_arrays(spread(documents.select("id", "text")), stop_list)
    )
    top_terms = materialize(
        top_rows(doc_terms.groupBy("term").count(), frequency_order("count", "term"), k)
    )
    term_index = F.broadcast(top_terms.withColumn("column", F.col("rank") - 1))
    by_doc = doc_terms.join(term_index, "term").groupBy("id")
    ones = F.array_repeat(F.lit(1.0), F.count("*").cast("int")).alias("values")
    pairs = compute_column_products(
        by_doc.agg(F.collect_list("column").alias("columns"), ones), k
    )

    for side in ("i", "j"):
        entry = F.struct("term", "count").alias(f"entry_{side}")
        pairs = pairs.join(term_index.select(F.col("column").alias(side), entry), side)
    a = F.least("entry_i", "entry_j")
    b = F.greatest("entry_i", "entry_j")
    marginal_product = a["count"].cast("double") * b["count"]
    return pairs.select(
        a["term"].alias("phrase_a"),
        b["term"].alias("phrase_b"),
        F.col("product").cast("bigint").alias("n_both"),
        a["count"].alias("n_a"),
        b["count"].alias("n_b"),
        (F.col("product") * documents.count() / marginal_product).alias("lift"),
    )


def group_overlaps(group_models: LanguageModel) -> DataFrame:
    """Compute pairwise phrase overlap between models grouped by a single key.

    Returns the keys suffixed `_a` < `_b`, `n_shared` (distinct shared phrases) and `overlap` (the
    sum of each phrase's smaller relative frequency). Pairs with no shared phrase are omitted. The
    self-join pairs only groups containing a phrase, and its output is aggregated before shuffling.
    """
    (key,) = group_models.keys
    key_a, key_b = f"{key}_a", f"{key}_b"
    counts = group_models.phrases.attach_totals(
        group_models.phrases.rows, "distinct", "total"
    )
    shared_phrases = LookupTable.of(
        group_models.phrases.rows.groupBy(*PAIR).count().filter("count > 1")
    )
    shares = LookupTable.of(
        lookup(counts, shared_phrases, PAIR, "semi").selectExpr(
            *PAIR, key, "n / total AS share"
        )
    )
    # Join fan-out is quadratic in a phrase's group count, so use the square to detect hot keys.
    key_weights = shared_phrases.rows.withColumn(SAMPLE_WEIGHT, F.col("count") ** 2)
    left = spread(shares.rows.toDF(*PAIR, key_a, "share_a"))
    return (
        lookup(
            left, shares.renamed(*PAIR, key_b, "share_b"), PAIR, "inner", key_weights
        )
        .filter(F.col(key_a) < F.col(key_b))
        .groupBy(key_a, key_b)
        .agg(
            F.count("*").alias("n_shared"),
            F.sum(F.least("share_a", "share_b")).alias("overlap"),
        )
    )
