"""Document quality classifier based on Bradley-Terry ranking.

A document's strength is a weighted sum of its features, and the probability that one document is preferred to another
is the logistic function of their strength difference. This defines a ranking but no intercept, so the decision
threshold is set at a quantile of the strengths of the whole corpus.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrays import to_matrix, to_vectors
from hireloom.llm.examples import sample_labelled_examples
from hireloom.llm.quality_features import FEATURE_NAMES, extract_text_features
from hireloom.llm.text import map_texts
from hireloom.runtime import materialize

# Bin width of the strength histogram. Features lie in [0, 1], so the weights bound the number of bins.
_HISTOGRAM_BIN_WIDTH = 2.0**-10
_RIDGE_PENALTY = 1e-6
_PAIRS_PER_EXAMPLE = 4


class QualityModel(NamedTuple):
    """Feature weights and the strength threshold below which a document is rejected."""

    weights: np.ndarray
    threshold: float = 0.0

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength of a text, in log-odds."""
        return map_texts(
            lambda texts: pa.array(
                _compute_strengths(extract_text_features(texts), self.weights)
            ),
            text,
            "double",
        )

    def score(self, strength: Column) -> Column:
        """Return the probability that a document of this strength is preferred to one at the threshold."""
        return 1 / (1 + F.exp(self.threshold - strength))

    def accepts(self, text: Column | str) -> Column:
        """Return whether a text passes the quality filter. Requires no shuffle and works on streaming DataFrames."""
        return self.score(self.strength(text)) >= 0.5


class Ranking(NamedTuple):
    """A fitted model and the scores of the corpus used to calibrate its threshold."""

    model: QualityModel
    scores: DataFrame


def _compute_strengths(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features * weights).sum(axis=1)


def sample_preference_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair positive and negative examples, sampling each class evenly. Return (winner, loser) row indices."""
    if is_positive.all() or not is_positive.any():
        return np.empty(0, int), np.empty(0, int)
    permute = np.random.default_rng(0).permutation
    num_pairs = _PAIRS_PER_EXAMPLE * len(is_positive)
    return permute(np.resize(np.flatnonzero(is_positive), num_pairs)), permute(
        np.resize(np.flatnonzero(~is_positive), num_pairs)
    )


def fit_bradley_terry(
    feature_diffs: np.ndarray, ridge: float = _RIDGE_PENALTY
) -> np.ndarray:
    """Fit weights by Newton's method, minimizing L2-regularized logistic loss on winner-minus-loser features."""
    num_pairs, num_features = feature_diffs.shape
    weights = np.zeros(num_features)

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ candidate).mean()
            + ridge / 2 * candidate @ candidate
        )

    while num_pairs:
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = ridge * weights - error_prob @ feature_diffs / num_pairs
        hessian = (
            feature_diffs.T * (error_prob * (1 - error_prob))
        ) @ feature_diffs / num_pairs + ridge * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _select_threshold(
    strengths_df: DataFrame,
    train_strengths: np.ndarray,
    is_positive: np.ndarray,
    reject_share: float | None,
) -> float:
    """Return the corpus quantile nearest to ``reject_share`` or, if unset, the one that minimizes training errors."""
    histogram = (
        strengths_df.groupBy(
            F.floor(F.col("strength") / _HISTOGRAM_BIN_WIDTH).alias("bin")
        )
        .count()
        .toArrow()
        .sort_by("bin")
    )
    if not histogram.num_rows:
        return 0.0
    bins = histogram["bin"].to_numpy()
    counts = histogram["count"].to_numpy()
    quantiles = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) // 2, bins[-1:] + 2])
        * _HISTOGRAM_BIN_WIDTH
    )
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    if reject_share is not None:
        return float(quantiles[np.abs(cdf - reject_share).argmin()])
    if is_positive.all():
        return float(quantiles[0])
    errors = np.searchsorted(
        np.sort(train_strengths[is_positive]), quantiles
    ) - np.searchsorted(np.sort(train_strengths[~is_positive]), quantiles)
    best_thresholds = quantiles[errors == errors.min()]
    return float(
        best_thresholds[
            np.abs(
                best_thresholds - (best_thresholds[0] + best_thresholds[-1]) / 2
            ).argmin()
        ]
    )


def rank_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    reject_share: float | None = None,
    max_examples: int = 30_000,
) -> Ranking:
    """Fit a ranking model that prefers label 1 to label 0, and score every document.

    The weights are fitted on at most ``max_examples`` labelled documents. The threshold is the ``reject_share``
    quantile of all document strengths; by default, the quantile that minimizes training errors is used.
    ``scores`` has one row (doc_id, strength, score, predicted) per document; ``predicted`` is 1 when score >= 0.5.

    Scores depend only on the text, and null text is scored as empty. Tied and duplicate rows get the same prediction,
    and other columns are ignored. With no negative examples all documents are accepted; with only negative examples
    all are rejected.
    """
    features = map_texts(
        lambda texts: to_vectors(extract_text_features(texts)), "text", "array<double>"
    )
    examples = (
        sample_labelled_examples(docs_df, labels_df, label_column, max_examples)
        .select("doc_id", "positive", features.alias("features"))
        .groupBy("doc_id", "positive")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    train_features = to_matrix(examples["features"]).reshape(-1, len(FEATURE_NAMES))
    is_positive = examples["positive"].to_numpy()
    winners, losers = sample_preference_pairs(is_positive)
    model = QualityModel(
        fit_bradley_terry(train_features[winners] - train_features[losers])
    )

    strengths_df = materialize(
        docs_df.select("doc_id", model.strength("text").alias("strength"))
    )
    model = model._replace(
        threshold=_select_threshold(
            strengths_df,
            _compute_strengths(train_features, model.weights),
            is_positive,
            reject_share,
        )
    )
    scores_df = strengths_df.withColumn("score", model.score(F.col("strength")))
    return Ranking(
        model, scores_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
