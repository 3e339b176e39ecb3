"""Weak supervision for PII: estimate labeler reliabilities, then train a span classifier.

Spark aggregates candidate counts by kind, votes and shape features. The result has at most
``len(KINDS) * 3 * 2 ** (len(LABELERS) - 1 + len(SHAPE_PATTERNS))`` rows (about 34,000). These counts
are sufficient statistics, so training iterates over them without rescanning the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialtone.llm.expressions import literal_array
from dialtone.llm.frames import text_or_empty
from dialtone.llm.pii.kinds import KINDS
from dialtone.llm.pii.labelers import LABELERS, SHAPE_PATTERNS, extract_candidates

# Weight of a labeler's prior reliability, expressed as a pseudo-count of votes.
_PRIOR_VOTES = 50
_RIDGE = 0.01
_TOLERANCE = 1e-9
_MAX_STEPS = 500


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and logistic regression weights for each PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def probability(self, candidate: Column) -> Column:
        """Return the predicted probability that a candidate is PII."""
        kind_weights = literal_array(
            [self.weights[kind.name] for kind in KINDS], "array<double>"
        )
        terms = F.zip_with(
            _features(candidate), kind_weights[candidate.kind], lambda a, b: a * b
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        )


def _features(candidate: Column) -> Column:
    """Build the feature vector: votes, a no-positive-vote flag, shape features and an intercept."""
    no_positive_vote = (F.array_max(candidate.votes) < 1).cast("int")
    return F.concat(
        candidate.votes, F.array(no_positive_vote), candidate.shapes, F.array(F.lit(1))
    )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidates in ``text``. Kinds with no candidates keep their priors."""
    candidates = docs.select(
        F.explode_outer(extract_candidates(text_or_empty())).alias("candidate")
    )
    features = _features(F.col("candidate")).alias("features")
    patterns = (
        candidates.groupBy("candidate.kind", features)
        .agg(F.count("*").alias("seen"))
        .collect()
    )
    model = SpanModel({}, {})
    for kind_index, kind in enumerate(KINDS):
        kind_patterns = sorted(
            pattern for pattern in patterns if pattern.kind == kind_index
        )
        model.reliabilities[kind.name], model.weights[kind.name] = _fit_kind(
            kind_patterns
        )
    return model


def _fit_kind(patterns: list[Row]) -> tuple[dict[str, float], list[float]]:
    num_features = len(LABELERS) + len(SHAPE_PATTERNS) + 2
    features = np.array([pattern.features for pattern in patterns], float).reshape(
        -1, num_features
    )
    counts = np.array([pattern.seen for pattern in patterns], float)
    votes = features[:, : len(LABELERS)]

    priors = np.array([labeler.prior_reliability for labeler in LABELERS])
    reliabilities = estimate_reliabilities(votes, counts, priors)
    labels = np.where((votes > 0).any(axis=1), _posterior(votes, reliabilities), 0.0)
    prior_weights = np.pad(_log_odds(reliabilities), (0, num_features - len(LABELERS)))
    weights = _fit_logistic(features, labels, counts, prior_weights)
    names = [labeler.name for labeler in LABELERS]
    return dict(zip(names, reliabilities.tolist())), weights.tolist()


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation, assuming independent errors.

    ``votes`` has one row per vote pattern, with its frequency in ``counts``. A single vote can be
    neither confirmed nor contradicted, so only patterns with multiple votes contribute.
    """
    multi_vote_counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = multi_vote_counts @ np.abs(votes)
    reliabilities = priors
    for _ in range(_MAX_STEPS):
        posterior = _posterior(votes, reliabilities)[:, None]
        correct_votes = multi_vote_counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        previous = reliabilities
        reliabilities = (correct_votes + _PRIOR_VOTES * priors) / (
            total_votes + _PRIOR_VOTES
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ _log_odds(reliabilities))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels using damped Newton steps.

    An L2 penalty shrinks the weights towards ``prior_weights``.
    """
    weights = prior_weights.copy()
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE * (
            weights - prior_weights
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
