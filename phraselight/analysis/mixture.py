"""Mixture model that separates group-specific vocabulary from the background language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.operators.joins import LookupTable, lookup
from phraselight.operators.model import Counts
from phraselight.storage.scratch import materialize


def estimate_group_word_weights(
    counts: DataFrame, mixing_weight: float = 0.2, iterations: int = 10
) -> DataFrame:
    """Add each word's `weight` in the group-specific distribution to per-group `word_counts`.

    Words are assumed to be drawn from the group's distribution with probability `mixing_weight`,
    and otherwise from a background pooled over all groups. Expectation maximisation (EM) shifts
    weight to the words that the background does not explain (Zhai and Lafferty, 2001).

    Within a group, words with equal group and pooled counts get the same weight. EM therefore runs
    on the far fewer equivalence classes, and word-level rows are read only at the start and end.
    """
    group_keys = counts.drop("word", "n").columns
    counts = materialize(counts)
    pooled_counts = Counts(counts, group_keys, ["word"], is_stored=True).pooled()
    word_stats = pooled_counts.attach(counts, "overall")
    class_keys = [*group_keys, "n", "overall"]
    classes = pooled_counts.attach_totals(
        word_stats.groupBy(*class_keys).count(), "n_words", "all_words"
    )
    initial_state = LookupTable.of(
        classes.withColumn("expected", F.col("n").cast("double"))
    )

    def with_weights(state: DataFrame) -> DataFrame:
        totals = state.groupBy(*group_keys).agg(
            F.expr("sum(count * expected) AS total")
        )
        weight = F.col("expected") / F.col("total")
        with_totals = lookup(
            state, LookupTable(totals, initial_state.size_bytes), group_keys
        )
        return with_totals.withColumn("weight", weight)

    group_prob = mixing_weight * F.col("weight")
    expected = (
        F.col("n")
        * group_prob
        / (group_prob + (1 - mixing_weight) * F.col("overall") / F.col("all_words"))
    )
    state = initial_state.rows
    for _ in range(iterations):
        next_state = with_weights(state).withColumn("expected", expected)
        state = materialize(next_state.select(*state.columns))
    weights = LookupTable(
        with_weights(state).select(*class_keys, "weight"), initial_state.size_bytes
    )
    return lookup(word_stats, weights, class_keys).select(
        *group_keys, "word", "n", "weight"
    )
