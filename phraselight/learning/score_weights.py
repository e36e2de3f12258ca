"""Fitting of the phraseness and informativeness weights to raters' accept/reject labels."""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselight.functions.literals import local_table
from phraselight.options import ScoringOptions
from phraselight.storage.scratch import materialize

_MEASURES = ("phraseness", "informativeness")
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ScoreWeights:
    """A logistic regression of phrase acceptance on standardized phraseness and informativeness.

    The coefficients are None unless the training examples contained both classes.
    """

    n_examples: int
    intercept: float | None
    phrase_weight: float | None
    info_weight: float | None
    phrase_mean: float
    info_mean: float
    phrase_deviation: float
    info_deviation: float

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame. Restore it with `ScoreWeights(*row)`."""
        double_fields = (f"{field.name} double" for field in fields(self)[1:])
        return local_table(
            spark, [astuple(self)], ", ".join(["n_examples bigint", *double_fields])
        )

    def scoring_options(self) -> ScoringOptions:
        """Return weights for the unstandardized measures that reproduce the model's ranking."""
        if self.intercept is None:
            raise ValueError(
                "No weights were learned: the examples did not hold both verdicts."
            )
        return ScoringOptions(
            phrase_weight=self.phrase_weight / (self.phrase_deviation or 1.0),
            info_weight=self.info_weight / (self.info_deviation or 1.0),
        )


def fit_score_weights(
    labeled_phrases: DataFrame, penalty: float = 0.005
) -> ScoreWeights:
    """Fit on the output of `evaluation.build_labeled_phrases`, with one example per rater label.

    Minimizes the mean log loss plus an L2 term: `penalty` times the sum of the two squared weights.
    """
    examples = materialize(
        labeled_phrases.select(*_MEASURES, "n_verdicts", "n_accepted")
    )
    n_examples, n_accepted, *means = (
        value or 0
        for value in examples.agg(
            F.sum("n_verdicts"),
            F.sum("n_accepted"),
            *(_weighted_mean(F.col(name)) for name in _MEASURES),
        ).first()
    )
    centered = [F.col(name) - mean for name, mean in zip(_MEASURES, means)]
    raw_stddevs = examples.agg(
        *(F.sqrt(_weighted_mean(value * value)) for value in centered)
    ).first()
    # Rounding error can give a constant measure a tiny standard deviation; treat it as zero.
    stddevs = [
        std if std and std > 1e-12 * abs(mean) else 0.0
        for std, mean in zip(raw_stddevs, means)
    ]

    coefficients = [None] * 3
    if 0 < n_accepted < n_examples:
        standardized = (
            value / std if std else F.lit(0.0) for value, std in zip(centered, stddevs)
        )
        coefficients = _fit_newton(
            examples, [F.lit(1.0), *standardized], penalty
        ).tolist()
    return ScoreWeights(n_examples, *coefficients, *map(float, means), *stddevs)


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("n_verdicts") * value) / F.sum("n_verdicts")


def _fit_newton(
    examples: DataFrame, features: list[Column], penalty: float
) -> np.ndarray:
    """Fit with Newton's method. Three coefficients converge to full precision in a few iterations.

    Each iteration is one aggregation that returns the loss, the gradient and the Hessian.
    """
    n_features = len(features)
    feature_names = [f"x{index}" for index in range(n_features)]
    examples = examples.withColumns(dict(zip(feature_names, features)))
    p = "(1 / (1 + exp(-logit)))"
    acceptance_rate = "(n_accepted / n_verdicts)"
    terms = [
        f"greatest(logit, 0) + log1p(exp(-abs(logit))) - {acceptance_rate} * logit",
        *(f"({p} - {acceptance_rate}) * {x}" for x in feature_names),
        *(f"{p} * (1 - {p}) * {x} * {y}" for x in feature_names for y in feature_names),
    ]
    aggregates = [_weighted_mean(F.expr(term)) for term in terms]

    ridge = np.diag([0.0] + [2 * penalty] * (n_features - 1))
    best_weights = np.zeros(n_features)
    best_loss = np.inf
    step = np.zeros(n_features)
    for _ in range(_MAX_ITERATIONS):
        trial_weights = best_weights - step
        logit = sum(
            F.col(name) * weight
            for name, weight in zip(feature_names, trial_weights.tolist())
        )
        loss, *derivatives = (
            examples.withColumn("logit", logit).agg(*aggregates).first()
        )
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        best_weights, best_loss = trial_weights, loss
        gradient = derivatives[:n_features] + ridge @ best_weights
        step = np.linalg.solve(
            np.reshape(derivatives[n_features:], (n_features, n_features)) + ridge,
            gradient,
        )
        if np.abs(step).max() < _TOLERANCE:
            return best_weights - step
    raise ArithmeticError(f"The weights did not settle in {_MAX_ITERATIONS} passes.")
