"""Document quality classifier based on Bradley-Terry pairwise ranking.

A document's rank score (the ``merit`` column) is linear in its features, and one document is
preferred to another with probability ``sigmoid(difference of their rank scores)``. The weights
minimise the logistic loss on the feature differences of preference pairs. Documents below a
quantile of the corpus rank scores are rejected.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.batches import make_text_udf
from tallybridge.llm.corpus import text_or_empty
from tallybridge.llm.ordering import with_shuffled_offset
from tallybridge.llm.quality_signals import N_SIGNALS, compute_signals
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.plans.storage import staged

register_pickle_by_value(__name__)

# The score at the cutoff. Documents scoring at least this are accepted.
PASS_SCORE = 0.3

MAX_PAIRS = 50_000

_PAIRS_PER_LABEL = 4
_RIDGE = 1.0
_MIN_SPREAD = 0.02

# Rank scores are clipped and binned, so their histogram has at most 12,801 rows.
_MAX_RANK_SCORE = 100.0
_BINS_PER_UNIT = 64


class Ranker(NamedTuple):
    """Mean and smoothed standard deviation of preferred texts' signals, plus feature weights."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class QualityFilter:
    """A ranker, its quantile cutoff, and the corpus rank scores the cutoff was computed from."""

    ranker: Ranker
    merits: DataFrame
    cutoff: float
    slope: float

    def scores(self) -> DataFrame:
        """Return doc_id, ``score`` (0 to 1) and ``accepted`` for each row of the fitted corpus."""
        score = self._score(F.col("merit"))
        return self.merits.select(
            "doc_id", score.alias("score"), (score >= PASS_SCORE).alias("accepted")
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter any documents to the accepted rows, keeping all columns. Requires no shuffle."""
        return docs.filter(self._score(rank_score(self.ranker)) >= PASS_SCORE)

    def _score(self, rank_scores: Column) -> Column:
        return 1 / (
            1 + F.exp(-self.slope * (rank_scores - self.cutoff) - _logit(PASS_SCORE))
        )


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityFilter:
    """Train on ``labels`` (doc_id, quality 0 or 1), rank all ``docs`` and set the cutoff.

    The cutoff is the ``reject_share`` quantile of the rank scores; ties are accepted or rejected
    together. ``reject_share`` defaults to the fraction of the corpus whose calibrated probability
    of a positive label is below ``PASS_SCORE``. ``max_pairs`` caps the training sample size.

    Scores depend only on the text, and null text is treated as empty. Null, conflicting and
    unmatched labels are ignored. If either class is missing, no model can be trained and every
    document is accepted. Duplicate rows and null ids are scored like any other row.
    """
    valid_labels = staged(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "quality"),
        "labels",
    )
    ranker = fit_ranker(docs, preferences_from_labels(valid_labels), max_pairs)
    rank_scores = staged(
        docs.select("doc_id", rank_score(ranker).alias("merit")), "merits"
    )
    if not ranker.weights.any():
        return QualityFilter(ranker, rank_scores, cutoff=_logit(PASS_SCORE), slope=1.0)

    bins, n_docs, n_pos, n_neg = _rank_score_histogram(rank_scores, valid_labels)
    slope, intercept = _calibrate(bins, n_pos, n_neg)
    if reject_share is None:
        reject_share = (
            n_docs[slope * bins + intercept < _logit(PASS_SCORE)].sum() / n_docs.sum()
        )
    return QualityFilter(
        ranker, rank_scores, _quantile(bins, n_docs, reject_share), slope
    )


def preferences_from_labels(labels: DataFrame) -> DataFrame:
    """Pair positive (``winner_id``) and negative (``loser_id``) documents, given one label each.

    Both classes are randomly ordered. Each majority-class document is then paired round-robin with
    a few minority-class documents.
    """
    n_pos, n_neg = labels.agg(
        *[F.count_if(F.col("quality") == q) for q in (1, 0)]
    ).first()
    numbered_df = with_shuffled_offset(
        labels, "quality", F.lit(1), ["doc_id"], "number"
    )
    n_join_keys = max(min(n_pos, n_neg), 1)

    def assign_join_keys(quality: int, id_col: str, n_copies: int) -> DataFrame:
        join_keys = F.array(
            *[(F.col("number") + i) % n_join_keys for i in range(n_copies)]
        )
        class_df = numbered_df.filter(F.col("quality") == quality)
        return class_df.select(
            F.col("doc_id").alias(id_col), F.explode(join_keys).alias("seat")
        )

    pairs_per_doc = min(_PAIRS_PER_LABEL, n_join_keys)
    winners = assign_join_keys(1, "winner_id", pairs_per_doc if n_pos >= n_neg else 1)
    losers = assign_join_keys(0, "loser_id", 1 if n_pos >= n_neg else pairs_per_doc)
    return winners.join(losers, "seat").drop("seat")


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` (``winner_id``, ``loser_id``) pairs, sampled by hash."""
    id_cols = ["winner_id", "loser_id"]
    sample = (
        preferences.select(*id_cols)
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    pairs = sample.toArrow()
    ids = docs.sparkSession.createDataFrame(pairs).select(
        F.explode(F.array(*id_cols)).alias("doc_id")
    )
    signals_udf = make_text_udf(
        lambda texts: pa.array(list(compute_signals(texts))), "array<double>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(ids), "doc_id", "left_semi")
        .select("doc_id", signals_udf(text_or_empty()).alias("signals"))
        .groupBy("doc_id")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
    )
    index_by_id = {doc_id: i for i, doc_id in enumerate(examples["doc_id"].to_pylist())}
    pair_indices = [
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in zip(*pairs.to_pydict().values())
        if winner in index_by_id and loser in index_by_id
    ]
    if not pair_indices:
        return Ranker(
            np.zeros(N_SIGNALS), np.ones(N_SIGNALS), np.zeros(2 * N_SIGNALS + 1)
        )

    signals = (
        examples["signals"].combine_chunks().flatten().to_numpy().reshape(-1, N_SIGNALS)
    )
    winners, losers = signals[np.array(pair_indices).T]
    centre = winners.mean(axis=0)
    spread = winners.std(axis=0) + _MIN_SPREAD
    differences = _build_features(winners, centre, spread) - _build_features(
        losers, centre, spread
    )
    ones = np.ones(len(pair_indices))
    return Ranker(centre, spread, _fit_logistic(differences, ones, ones, _RIDGE))


def rank_score(ranker: Ranker) -> Column:
    """Compute the Bradley-Terry rank score of the ``text`` column."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _build_features(compute_signals(texts), ranker.centre, ranker.spread)
        return pa.array(
            (features * ranker.weights)
            .sum(axis=1)
            .clip(-_MAX_RANK_SCORE, _MAX_RANK_SCORE)
        )

    return make_text_udf(score_batch, "double")(text_or_empty())


def _build_features(
    signals: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return each signal's positive and negative deviation, plus the maximum positive deviation.

    The maximum lets the model penalise defects absent from the training labels, as it does the
    labelled ones.
    """
    deviation = np.arcsinh((signals - centre) / spread / 3)
    above = deviation.clip(0)
    below = (-deviation).clip(0)
    return np.column_stack([above, below, 3 * above[:, :-1].max(axis=1)])


def _fit_logistic(
    x: np.ndarray, successes: np.ndarray, trials: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise logistic loss plus a ridge penalty, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = x @ weights
        return (
            trials @ np.logaddexp(0, margins)
            - successes @ margins
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(x.shape[1])
    while True:
        probs = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (trials * probs - successes) + ridge * weights
        hessian = (x.T * trials * probs * (1 - probs)) @ x + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - loss(weights) < 1e-9:
            return weights


def _rank_score_histogram(rank_scores: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return four rows: sorted bin centres and their document, positive and negative counts."""
    bin_centre = (F.floor(F.col("merit") * _BINS_PER_UNIT) + 0.5) / _BINS_PER_UNIT
    counts = (
        lookup_join(rank_scores, labels, ["doc_id"], row_id="merit")
        .groupBy(bin_centre.cast("double"))
        .agg(
            F.count("*"),
            *[F.count_if(F.col("quality") == quality) for quality in (1, 0)],
        )
    )
    return np.array(sorted(counts.collect())).T


def _calibrate(
    bins: np.ndarray, n_pos: np.ndarray, n_neg: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the positive-label log odds, with Platt's smoothed targets."""
    successes = n_pos * (1 - 1 / (n_pos.sum() + 2)) + n_neg / (n_neg.sum() + 2)
    x = np.column_stack([bins, np.ones(len(bins))])
    slope, intercept = _fit_logistic(x, successes, n_pos + n_neg, ridge=1e-3)
    return max(float(slope), 1e-3), float(intercept)


def _quantile(bins: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the midpoint between non-empty bins where the CDF is closest to ``fraction``."""
    cutoffs = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 1]]
    )
    cdf = np.concatenate([[0], counts.cumsum()]) / counts.sum()
    return float(cutoffs[np.abs(cdf - fraction).argmin()])


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
